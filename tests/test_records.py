"""Tests for the protobuf wire format and the topic log. The corrupt payloads are synthetic."""

import random
import re
import time
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from shoptally.events import EVENT_COLUMNS, KINDS, PURCHASE, VIEW
from shoptally.functions.ids import NIL_ID
from shoptally.operators.records import (
    decode_records,
    encode_events,
    facts_as_events,
    flatten_records,
    with_unsigned_numbers,
)
from shoptally.plans.intake import ingest_requests_to_topics
from shoptally.plans.intake_sql import STORED_REQUESTS
from shoptally.plans.log import republish_facts_to_topics
from shoptally.sources.topics import FileLog, from_kafka_rows, to_kafka_rows
from shoptally.streaming.intake import get_quarantined_requests
from tests import wire
from tests.compare import assert_rows_equal, connect_duckdb, rows
from tests.samples import (
    EPOCH,
    MAX_TIMESTAMP,
    make_edge_case_facts,
    make_df,
    payload,
    uid,
    write_tables,
)


def make_records_df(spark, payloads, kinds=None):
    topics = [kind.topic for kind in kinds or [VIEW] * len(payloads)]
    records = [
        {"topic": topics[i], "record_offset": i, "payload": data}
        for i, data in enumerate(payloads)
    ]
    return make_df(spark, "topic_records", records)


def test_flatten_records_fills_defaults_and_wraps_timestamps(spark):
    payloads = [
        "0a01751201701a04083c10052201732a0b0a0377656210e8071a0172",
        "",
        "1a0b08ffffffffffffffffff01",
        "1a06088080808010",
        "0a05",
    ]
    records = make_records_df(spark, [*map(bytes.fromhex, payloads), None])
    nil_ids = (NIL_ID,) * 3
    assert rows(flatten_records(records, VIEW)) == [
        (0, 0, *nil_ids, datetime(1970, 1, 1, 0, 1), "web", 1000, "r"),
        (0, 1, *nil_ids, EPOCH, "", 0, ""),
        (0, 2, *nil_ids, MAX_TIMESTAMP, "", 0, ""),
        (0, 3, *nil_ids, EPOCH, "", 0, ""),
    ]


def test_wire_format_edge_cases(spark):
    cases = {
        "0a01610a0162": (None, "b", None, None),
        "2a030a01612a021007": (None, "", "a", 7),
        "2a00": (None, "", "", 0),
        "4801"
        "490000000000000000"
        "4a01ff"
        "4d00000000"
        "0a0161": (None, "a", None, None),
        "4b" "0801" "53" "0a0178" "54" "4c" "0a0161": (None, "a", None, None),
        "2a0b1080808080808080808001": ("overflow", "", "", -(2**63)),
    }
    corrupt_payloads = [
        "0801",
        "2801",
        "0a01ff0a0161",
        "0a03eda080",
        "0a02c080",
        "2a010a2a020161",
        "4b",
        "4c",
        "4b54",
        "4e",
        "0000",
        "48",
        "4880808080808080808002",
        "4affffffffffffffffff01",
        "808080801000",
    ]
    cases |= dict.fromkeys(corrupt_payloads, ("corrupt", None, None, None))
    decoded = decode_records(make_records_df(spark, list(map(bytes.fromhex, cases))))
    actual = rows(
        decoded, "record_offset", "reason", "user_id", "source", "duration_ms"
    )
    assert dict(zip(cases, (row[1:] for row in actual), strict=True)) == cases


def test_line_revenue_exceeding_bigint_is_flagged_as_overflow(spark):
    payloads = [
        payload(PURCHASE, {"quantity": 2**32, "price_cents": 2**31 - delta})
        for delta in (0, 1)
    ]
    decoded = decode_records(make_records_df(spark, payloads, [PURCHASE] * 2))
    assert rows(decoded, "record_offset", "reason") == [(0, "overflow"), (1, None)]


def test_decoding_fuzzed_payloads_matches_protobuf_library(spark):
    rng = random.Random(2)
    short_ids = dict.fromkeys(
        ("user_id", "product_id", "session_id", "order_id"), "i\u00e9"
    )
    kinds, payloads = [], []
    for fact in make_edge_case_facts(6000, 3):
        kind = rng.choice(KINDS)
        data = bytearray(payload(kind, fact | short_ids, nanos=rng.choice([0, -1, 5])))
        data += rng.choice(
            [
                b"",
                b"",
                payload(kind, short_ids | {"duration_ms": 2**64 - 1, "source": ""}),
            ]
        )
        pos = rng.randrange(len(data))
        data[pos : pos + rng.choice([0, 1, 1, 500])] = rng.randbytes(
            rng.choice([0, 1, 1])
        )
        # The protobuf library truncates varints over 64 bits; we flag them as corrupt (test_wire_format_edge_cases).
        if not re.search(rb"[\x80-\xff]{9}[\x02-\x7f]", data):
            kinds.append(kind)
            payloads.append(bytes(data))
    events = enumerate(map(wire.decode, kinds, payloads))
    expected = [(offset, *event.values()) for offset, event in events if event]
    assert 1000 < len(expected) < 5000
    decoded = decode_records(make_records_df(spark, payloads, kinds)).filter(
        "NOT reason <=> 'corrupt'"
    )
    assert_rows_equal(
        rows(with_unsigned_numbers(decoded), "record_offset", *EVENT_COLUMNS), expected
    )


def test_encoding_matches_protobuf_library_at_varint_boundaries(spark):
    durations = [2**bits - delta for bits in range(0, 63, 7) for delta in (0, 1)] + [
        2**63 - 1
    ]
    facts = [{"duration_ms": duration} for duration in durations]
    facts += [
        {"referrer": "\u00e9" * size, "event_time": EPOCH}
        for size in (0, 55, 63, 64, 8191, 8192, 2**20)
    ]
    facts += [
        {
            "event_time": datetime(1969, 7, 20),
            "source": "",
            "referrer": "",
            "duration_ms": 0,
        }
    ]
    encoded = encode_events(facts_as_events(make_df(spark, "view_events", facts), VIEW))
    assert rows(encoded, "payload") == sorted((payload(VIEW, fact),) for fact in facts)


def test_republish_preserves_facts_and_balances_partitions_despite_key_skew(
    spark, tmp_path
):
    facts = {
        kind: make_edge_case_facts(200, 4) + [make_edge_case_facts(1, 5)[0]] * 1000
        for kind in KINDS
    }
    data_dir = write_tables(
        tmp_path,
        {f"{kind.name}_events": kind_facts for kind, kind_facts in facts.items()},
    )
    published = rows(republish_facts_to_topics(spark, data_dir))
    assert sorted((topic, *rest) for topic, _, *rest in published) == sorted(
        (kind.topic, fact["user_id"], fact["event_time"], payload(kind, fact).hex())
        for kind, kind_facts in facts.items()
        for fact in kind_facts
    )
    partition_sizes = Counter(row[:2] for row in published)
    assert len(partition_sizes) == 9
    assert all(
        0.25 <= size / len(facts[VIEW]) <= 0.42 for size in partition_sizes.values()
    )


def test_intake_publishes_valid_requests_and_quarantines_invalid_ones(
    spark, data_dir, tmp_path
):
    with connect_duckdb(data_dir) as connection:
        stored = connection.sql(
            f"SELECT *, rpad(sent.fraction, 9, '0')::INTEGER AS nanos FROM {STORED_REQUESTS}"
        )
        valid = {
            row[0]: dict(zip(stored.columns, row, strict=True))
            for row in stored.fetchall()
        }
        received = connection.sql(
            "SELECT request_id, url_path, body FROM ingest_requests"
        ).fetchall()
    kinds_by_name = {kind.name: kind for kind in KINDS}
    expected = [
        (
            request_id,
            kinds_by_name[event["kind"]].topic,
            event["user_id"],
            event["seconds"] * 10**6 + event["nanos"] // 1000,
            wire.encode(
                kinds_by_name[event["kind"]], event, event["seconds"], event["nanos"]
            ).hex(),
        )
        for request_id, event in valid.items()
    ]
    published = ingest_requests_to_topics(spark, data_dir, str(tmp_path))
    columns = (
        "request_id",
        "topic",
        "record_key",
        "unix_micros(record_time)",
        "payload_hex",
    )
    assert_rows_equal(rows(published.selectExpr(*columns)), expected)
    quarantined = get_quarantined_requests(FileLog(spark, tmp_path / "log").read())
    assert_rows_equal(
        rows(quarantined, "request_id", "url_path", "body"),
        [row for row in received if row[0] not in valid],
    )
    assert quarantined.filter("reason IS NULL").isEmpty()
    with pytest.raises(ValueError, match="written by a stream"):
        FileLog(spark, tmp_path / "log").append(make_records_df(spark, [b""]))


def test_records_round_trip_through_kafka_schema(spark):
    records = make_df(
        spark,
        "topic_records",
        [{"record_key": uid(1).encode(), "payload": payload(VIEW)}],
    )
    kafka_rows = to_kafka_rows(records).selectExpr(
        "*", "0L AS offset", "current_timestamp() AS timestamp"
    )
    assert from_kafka_rows(kafka_rows).dtypes == records.dtypes
    assert rows(from_kafka_rows(kafka_rows))[0][:5] == rows(records)[0][:5]
