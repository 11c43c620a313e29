"""Tests for request validation. The invalid request bodies are synthetic."""

import json
import random
import re
import uuid
from datetime import datetime

import pytest

from shoptally.events import CLICK, KINDS, PURCHASE, VIEW
from shoptally.operators.requests import check_requests, parse_requests
from tests.compare import rows
from tests.samples import make_df, make_request_body, uid

VIEW_BODY = json.dumps(make_request_body(VIEW), separators=(",", ":"))


def changed(name: str, raw: str, kind=VIEW) -> str:
    """Build a valid request body, then replace one field's value with raw JSON text."""
    event = make_request_body(kind)
    (event["metadata"] if name in event["metadata"] else event)[name] = "HOLE"
    return json.dumps(event).replace('"HOLE"', raw)


VALID_BODIES = [
    VIEW_BODY,
    f" \t\r\n{json.dumps(make_request_body(VIEW), indent=2, sort_keys=True)}\n",
    VIEW_BODY.replace("user_id", "user\\u005fid"),
    VIEW_BODY[:-1]
    + ',"x":1,"x":{"a":1,"a":[null,-0,1e999]},"order_id":5,"order_id":6}',
    VIEW_BODY[:-2]
    + ',"quantity":9223372036854775807,"price_cents":9,"position":1,"position":2}}',
    changed("extra", "9" * 2000),
    changed("note", r'"\ud83d"'),
    VIEW_BODY[:-2] + r',"\udc00":["a\"\ud83d\ud83d"]}}',
    changed("source", r'"?\u003f"'),
    changed("extra", "[" * 900 + "]" * 900),
    changed("source", '" "'),
    changed("source", '"|"'),
    changed("source", r'"12|\":-0,\\"'),
    changed("referrer", json.dumps('\\"' * 20_000)),
    changed("referrer", r'"\ud83d\ude00 \\ud800 \u0000"'),
    changed("duration_ms", "0"),
    changed("duration_ms", str(2**63 - 1)),
    changed("timestamp", '"2024-02-29t23:59:59.1234567891234z"'),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    f"[{VIEW_BODY}]",
    json.dumps(VIEW_BODY),
    VIEW_BODY[:-1],
    VIEW_BODY[:-3],
    VIEW_BODY[:-1] + ",}",
    VIEW_BODY.replace('"', "'"),
    "\ufeff" + VIEW_BODY,
    *(
        VIEW_BODY + suffix
        for suffix in (" x", "}", "]", "\x0b", ",{}", VIEW_BODY, ',{"end":""}]}')
    ),
    VIEW_BODY[:-1] + f',"user\\u005fid":"{uid(2)}"}}',
    VIEW_BODY[:-1] + ',"metadata":null}',
    VIEW_BODY[:-2] + ',"source":"web"}}',
    *(
        changed("duration_ms", raw)
        for raw in ("01", "+1", "1.", ".5", "1 2", "NaN", "-Infinity", "0x1")
    ),
    *(
        changed("source", raw)
        for raw in ('"a\tb"', r'"\x"', r'"\ud800"', r'"|a\udc00b"', "web")
    ),
    changed("note", r'"\ud8zz"'),
    changed("extra", "{12:1}"),
    changed("extra", "[" * 100_000),
    changed("extra", '"' + '\\"' * 200_000),
    changed("extra", "{" + "1" * 200_000 + ":1}"),
]
INVALID_FIELD_CASES = [
    ("{}", "metadata,product_id,session_id,timestamp,user_id"),
    (VIEW_BODY.replace("user_id", "User_Id"), "user_id"),
    (changed("metadata", "{}"), "duration_ms,referrer,source"),
    *((changed("metadata", raw), "metadata") for raw in ("null", "[]")),
    (
        changed(
            "metadata", json.dumps(json.dumps(make_request_body(VIEW)["metadata"]))
        ),
        "metadata",
    ),
    *(
        (changed("source", raw), "source")
        for raw in ('""', "5", "true", "null", '["x"]', '{"a":1,"a":2}')
    ),
    *(
        (changed("duration_ms", raw), "duration_ms")
        for raw in ("-1", "-0", "1.0", "1e3", '"7"', '"7|"', str(2**63))
    ),
    *(
        (changed("user_id", raw), "user_id")
        for raw in (
            "1" * 32,
            f'"{uid(1)}\\n"',
            f'"URN:UUID:{uid(1)}"',
            f'"{{{"a" * 32}}}"',
            f'"{{{uid(1)}"',
        )
    ),
    *(
        (changed("timestamp", f'"{timestamp}"'), "timestamp")
        for timestamp in (
            "2024-01-01",
            "2024-01-01T00:00:00",
            "2023-02-29T00:00:00Z",
            "2024-01-01T24:00:00Z",
            "2016-12-31T23:59:60Z",
            "2024-01-01T00:00:00.Z",
            "2024-01-01T00:00:00+0300",
            "2024-01-01T00:00:00+24:00",
        )
    ),
]
CASES = [
    *((body, None, None) for body in VALID_BODIES),
    *((body, "malformed", None) for body in MALFORMED_BODIES),
    *(
        (body, "bad_fields", invalid_fields)
        for body, invalid_fields in INVALID_FIELD_CASES
    ),
]


def make_requests_df(spark, bodies, kinds=None):
    paths = [kind.url_path for kind in kinds or [VIEW] * len(bodies)]
    records = [
        {"request_id": i, "url_path": paths[i], "body": body}
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, "ingest_requests", records)


def collect_validation_results(requests) -> list[tuple]:
    return [
        row[1:]
        for row in rows(check_requests(requests), "request_id", "reason", "faults")
    ]


@pytest.fixture(scope="module")
def verdicts(spark):
    return collect_validation_results(
        make_requests_df(spark, [body for body, _, _ in CASES])
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_validation_result(verdicts, number):
    body, *expected = CASES[number]
    assert list(verdicts[number]) == expected, body


def test_validation_checks_path_first_and_overflow_last(spark):
    overflow_fields = {"quantity": 2**32, "price_cents": 2**31}
    records = [
        {"url_path": VIEW.url_path + "/", "body": None},
        {
            "url_path": PURCHASE.url_path,
            "body": json.dumps(make_request_body(PURCHASE, overflow_fields)),
        },
        {
            "url_path": PURCHASE.url_path,
            "body": json.dumps(
                make_request_body(PURCHASE, overflow_fields | {"currency": ""})
            ),
        },
        {"url_path": CLICK.url_path, "body": VIEW_BODY},
    ]
    requests = make_df(
        spark,
        "ingest_requests",
        [row | {"request_id": i} for i, row in enumerate(records)],
    )
    assert collect_validation_results(requests) == [
        ("unknown_path", None),
        ("overflow", None),
        ("bad_fields", "currency"),
        ("bad_fields", "category,position"),
    ]


def test_uuid_formats_are_normalized(spark):
    raw_ids = [
        uid(10).upper(),
        uid(10).replace("-", ""),
        f"{{{uid(10)}}}",
        f"urn:uuid:{uid(10).upper()}",
    ]
    requests = make_requests_df(
        spark, [changed("product_id", f'"{raw_id}"') for raw_id in raw_ids]
    )
    assert rows(parse_requests(requests, VIEW), "product_id") == [(uid(10),)] * 4


def test_timestamps_are_converted_to_utc_and_truncated_to_microseconds(spark):
    cases = {
        "1969-12-31T23:59:59.9999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "2024-01-01T03:00:00+03:00": datetime(2024, 1, 1),
        "2024-01-01 00:00:00.5-23:59": datetime(2024, 1, 1, 23, 59, 0, 500000),
    }
    requests = make_requests_df(
        spark, [changed("timestamp", f'"{timestamp}"') for timestamp in cases]
    )
    assert rows(parse_requests(requests, VIEW), "event_time") == [
        (timestamp,) for timestamp in cases.values()
    ]


class JsonObjectPairs(list):
    """The key-value pairs of a JSON object, including duplicate keys."""


def reject_constant(name):
    raise ValueError(name)


def is_time(value) -> bool:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:[0-5]\d)", value
    ):
        return False
    try:
        return bool(datetime.fromisoformat(value.upper()))
    except ValueError:
        return False


def is_id(value) -> bool:
    try:
        parsed = uuid.UUID(value)
    except ValueError:
        return False
    return value.lower() in (str(parsed), parsed.hex, parsed.urn, f"{{{parsed}}}")


def brute_force_verdict(kind, body: str) -> tuple:
    try:
        root = json.loads(
            body,
            object_pairs_hook=JsonObjectPairs,
            parse_int=str.encode,
            parse_constant=reject_constant,
        )
    except ValueError:
        return "malformed", None
    if not isinstance(root, JsonObjectPairs):
        return "malformed", None
    objects = [
        (
            root,
            {
                **{field.name: (str, is_id) for field in kind.ids},
                "timestamp": (str, is_time),
            },
        )
    ]
    objects[0][1]["metadata"] = JsonObjectPairs, lambda _: True
    if isinstance(dict(root).get("metadata"), JsonObjectPairs):
        rules = {
            field.name: (bytes, bytes.isdigit) if field.is_number else (str, len)
            for field in kind.metadata
        }
        objects.append((dict(root)["metadata"], rules))
    invalid_fields = []
    for pairs, rules in objects:
        for name, (json_type, is_valid) in rules.items():
            values = [value for key, value in pairs if key == name]
            if len(values) > 1:
                return "malformed", None
            if not (
                values and isinstance(values[0], json_type) and is_valid(values[0])
            ):
                invalid_fields.append(name)
    return (
        ("bad_fields", ",".join(sorted(invalid_fields)))
        if invalid_fields
        else (None, None)
    )


def test_validation_of_fuzzed_bodies_matches_strict_parser(spark):
    rng = random.Random(1)
    fragments = [
        *'{}[]":,\\|-+.e019 \nxZ',
        "",
        "",
        "null",
        '"x":1,',
        '"source":"s",',
        '\\"',
        "\u00e9",
    ]
    kinds = [rng.choice(KINDS) for _ in range(6000)]
    bodies = []
    for kind in kinds:
        body = json.dumps(make_request_body(kind), sort_keys=rng.random() < 0.3)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(body) + 1)
            body = body[:pos] + rng.choice(fragments) + body[pos + rng.choice([0, 1]) :]
        bodies.append(body)
    expected = list(map(brute_force_verdict, kinds, bodies))
    assert {reason for reason, _ in expected} == {None, "malformed", "bad_fields"}
    actual = collect_validation_results(
        make_requests_df(spark, bodies, kinds).repartition(4)
    )
    assert [
        body
        for body, *results in zip(bodies, actual, expected, strict=True)
        if results[0] != results[1]
    ] == []
