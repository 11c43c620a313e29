"""Small test tables. All IDs, addresses and malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptally.events import KINDS, EventKind
from shoptally.functions.ids import NIL_ID
from shoptally.operators import monitoring
from shoptally.plans.defaults import AS_OF
from shoptally.sources.tables import SCHEMAS
from tests import wire

NOW = AS_OF.replace(tzinfo=None)
EPOCH = datetime(1970, 1, 1)
MAX_TIMESTAMP = datetime(2106, 2, 7, 6, 28, 15)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def uid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-00000000000f"


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)


_DEFAULTS = {
    **{
        column: uid(1) for column in ("user_id", "product_id", "session_id", "order_id")
    },
    **dict.fromkeys(
        (
            "event_time",
            "stored_at",
            "received_at",
            "record_time",
            "appended_at",
            "finished_at",
        ),
        NOW,
    ),
    **dict.fromkeys(("list_position", "quantity", "view_count", "request_id"), 1),
    "source": "web",
    "duration_ms": 1000,
    "referrer": "https://shop.test",
    "category": "teas",
    "price_cents": 500,
    "currency": "USD",
    "payment_method": "card",
    "url_path": "/api/v1/events/view",
    "topic": "events.views",
    "partition_no": 0,
    "record_offset": 0,
    "metric": monitoring.REQUESTS_METRIC,
    "job": monitoring.INTAKE_JOB,
    "instance": "a",
    "http_method": "POST",
}


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build a source table from partial records, applying column defaults. Naive datetimes are treated as UTC."""
    columns = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    return pa.Table.from_pylist([_DEFAULTS | record for record in records], schema)


def make_df(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, records))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_request_body(kind: EventKind, fact: dict | None = None) -> dict:
    """Build the JSON request body that a client would POST for a fact."""
    fact = _DEFAULTS | (fact or {})
    entries = {field.number: (field.name, fact[field.column]) for field in kind.ids}
    entries[kind.timestamp_number] = "timestamp", fact["event_time"].isoformat() + "Z"
    entries[kind.metadata_number] = "metadata", {
        field.name: fact[field.column] for field in kind.metadata
    }
    return dict(entry for _, entry in sorted(entries.items()))


def payload(kind: EventKind, fact: dict | None = None, nanos: int = 0) -> bytes:
    fact = _DEFAULTS | (fact or {})
    return wire.encode(
        kind,
        fact,
        int(fact["event_time"].replace(microsecond=0, tzinfo=UTC).timestamp()),
        nanos,
    )


def make_edge_case_facts(count: int, seed: int) -> list[dict]:
    """Generate facts with hot keys, nil IDs, ties, duplicates, clock skew, unusual strings and boundary timestamps."""
    choice = random.Random(seed).choice

    def random_id(cardinality: int) -> str:
        return choice(
            [NIL_ID, *[uid(0)] * (cardinality // 2), *map(uid, range(1, cardinality))]
        )

    facts = []
    while len(facts) < count:
        boundary = ago(
            hours=choice([0, 1, 2, 3, 6, 12, 24, 25, 36, 96, 200]),
            minutes=choice([0, 0, 1, 30]),
        )
        event_time = choice(
            [
                EPOCH,
                MAX_TIMESTAMP,
                *[boundary - timedelta(seconds=choice([0, 29, 30, 30, 31]))] * 30,
            ]
        )
        fact = {
            "user_id": random_id(6),
            "product_id": random_id(choice([3, 30])),
            "session_id": random_id(12),
            "order_id": random_id(40),
            "event_time": event_time,
            "source": choice(
                ["web", "Web", "", "t\u00e9l\u00e9", "\uff5e", "\U0001f4f1"]
            ),
            "category": choice(["teas", "Teas", " ", "", "\uff5e", "\U0001f375"]),
            "referrer": choice(
                [
                    "",
                    "(none)",
                    " http://a.test",
                    "HTTP://A.Test:80/x@y",
                    "x+y://u:p@q@B\u00dc.test:?z",
                    "file:///x",
                    "http://a.test:80\n",
                    "http://[::1]:8#",
                ]
            ),
            "duration_ms": choice([0, 1, 900, 900, 2**18 - 1, 2**18, 2**40]),
            "list_position": choice([0, 1, 1, 2, 2**33]),
            "quantity": choice([0, 1, 3]),
            "price_cents": choice([0, 250, 2**35]),
            "currency": choice(["USD", "usd", ""]),
            "payment_method": choice(["card", ""]),
        }
        for _ in range(choice([1, 1, 1, 3])):
            delay = timedelta(seconds=choice([-1, 0, 59, 60, 600, 86400, 86401]))
            facts.append(
                fact
                | {
                    "stored_at": (
                        event_time if EPOCH < event_time < MAX_TIMESTAMP else NOW
                    )
                    + delay
                }
            )
    return facts


def make_edge_case_request_log(count: int, seed: int) -> list[dict]:
    """Generate requests with null labels, durations on bucket boundaries, and timestamps at or adjacent to ticks."""
    choice = random.Random(seed).choice
    return [
        {
            "finished_at": ago(
                seconds=15 * choice([*range(-1, 70), 6000]),
                microseconds=choice([-1, 0, 0, 1]),
            ),
            "job": choice([*monitoring.SERVICES, "other"]),
            "instance": choice("ab"),
            "endpoint": choice(["/x", "/x", None]),
            "status": choice([*[200] * 8, 500, None]),
            "duration_s": choice(
                [
                    *[None, 0.0, 0.005, 0.00501, 0.1, 0.1001] * 3,
                    0.1002,
                    1.0,
                    10.0,
                    30.0,
                    31.0,
                ]
            ),
        }
        for _ in range(count)
    ]


def make_edge_case_metric_samples(seed: int) -> list[dict]:
    """Generate metric samples with counter resets, flat periods, gaps, nulls, duplicates and incomplete histograms."""
    choice = random.Random(seed).choice
    series = [
        *(
            {"metric": monitoring.REQUESTS_METRIC, "status": status}
            for status in (200, 404, 503, None)
        ),
        *(
            {"metric": monitoring.DURATION_BUCKET_METRIC, "le": le}
            for le in ("0.5", "2.5", "10", "+Inf")
        ),
        {"metric": monitoring.PROCESSED_METRIC},
        *(
            {"metric": monitoring.UP_METRIC, "http_method": method}
            for method in (None, "GET")
        ),
    ]
    samples = []
    intake_job, query_job = monitoring.SERVICES
    for job, instance, endpoint in [
        (intake_job, "a", "/x"),
        (intake_job, "b", "/x"),
        (query_job, "a", None),
    ]:
        offsets = [*range(-15, 1400, 15), *range(43_170, 43_320, 15)]
        scrape_times = sorted(
            ago(seconds=offset, milliseconds=choice([0, 0, 700])) for offset in offsets
        )
        for labels in series:
            value = 0
            for scraped_at in scrape_times:
                value = (
                    choice([0, 1])
                    if labels["metric"] == "up"
                    else choice([0, *[value] * 15]) + choice([0, 0, 7, 31])
                )
                row = {
                    "job": job,
                    "instance": instance,
                    "endpoint": endpoint,
                    "scraped_at": scraped_at,
                    **labels,
                }
                samples += [
                    row | {"sample_value": choice([None, *[value] * 12])}
                ] * choice([0, 1, 1, 1, 1, 2])
    return samples


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate small sets of edge-case records, keyed by source table name."""
    choice = random.Random(0).choice
    facts = {kind: make_edge_case_facts(400, seed) for seed, kind in enumerate(KINDS)}
    requests, records, offset = [], [], 2**18 - 200
    for kind in KINDS:
        for fact in facts[kind][:90]:
            overrides = [
                {"user_id": fact["user_id"].upper()},
                {"product_id": "sku"},
                {"quantity": 2**62},
            ]
            event = fact | choice([{}, {}, *overrides])
            event |= choice(
                [*[{}] * 9, {"event_time": datetime(1969, 12, 31, 23, 59, 59, 500000)}]
            )
            body = json.dumps(
                make_request_body(kind, event), sort_keys=choice([False, True])
            )
            message = payload(kind, event)
            received_at = ago(
                hours=choice([0, 12, 30]), seconds=choice([0, 30, 31, 900])
            )
            offset += choice([1, 1, 1, 5])
            requests.append(
                {
                    "request_id": len(requests),
                    "received_at": received_at,
                    "url_path": choice([*[kind.url_path] * 15, "/other"]),
                    "body": choice([*[body] * 12, None, body[:-3], body + "}"]),
                }
            )
            records.append(
                {
                    "topic": choice(
                        [*[kind.topic] * 15, "events.views", "events.other"]
                    ),
                    "partition_no": choice([0, 0, 0, 4]),
                    "record_offset": offset,
                    "record_key": choice([None, b"", b"\xffkey"]),
                    "payload": choice([*[message] * 12, None, b"", message[:-1]]),
                    "record_time": fact["event_time"],
                    "appended_at": received_at,
                }
            )
    minute_rows = [
        fact | {"minute_start": fact["event_time"].replace(second=0)}
        for fact in make_edge_case_facts(500, 7)
    ]
    ranking_requests = [
        {
            "request_id": request_id,
            "requested_at": ago(
                minutes=choice([0, 1, 29]),
                seconds=choice([0, 29, 30]),
                microseconds=choice([0, 1, -1]),
            ),
            "limit_text": choice(
                [
                    *["20", "+007", "100"] * 4,
                    "0",
                    "101",
                    " 5",
                    "5\n",
                    "\u0665",
                    "",
                    "9" * 30,
                    None,
                ]
            ),
            "period_text": choice(
                [
                    *["1h", "+02h", "24h"] * 5,
                    "0h",
                    "25h",
                    "h",
                    "1H",
                    "4294967295h",
                    "4294967296h",
                    None,
                ]
            ),
            "metric_text": choice([*["views"] * 8, "Views", None]),
        }
        for request_id in range(300)
    ]
    return {
        **{f"{kind.name}_events": rows for kind, rows in facts.items()},
        "ingest_requests": requests,
        "topic_records": records,
        "view_partials": [
            row | {"view_count": choice([1, 2, 2**33])} for row in minute_rows
        ],
        "revenue_partials": [
            row | {"revenue_cents": choice([0, 0, 90])} for row in minute_rows[:60]
        ],
        "conversion_partials": [
            row | {"click_count": choice([0, 2]), "purchase_count": choice([0, 1])}
            for row in minute_rows[50:90]
        ],
        "ranking_requests": ranking_requests,
        "request_log": make_edge_case_request_log(700, 8),
        "metric_samples": make_edge_case_metric_samples(9),
    }
