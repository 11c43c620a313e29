"""Test that streaming jobs match their batch results regardless of arrival order or mid-commit restarts."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptally.events import CLICK, PURCHASE, VIEW
from shoptally.operators.rollups import minute_overview
from shoptally.plans import log_sql, streams_sql
from shoptally.sources.replay import Replay
from shoptally.sources.store import Change, Store, Table
from shoptally.sources.tables import SCHEMAS
from shoptally.sources.topics import FileLog, subscribe
from shoptally.sources.upkeep import compact_files
from shoptally.sources.warehouse import ROLLUPS, control_totals
from shoptally.streaming import batches
from shoptally.streaming.alerts import ALERTS, raise_error_alerts
from shoptally.streaming.backfill import REJECTED_REQUESTS, backfill
from shoptally.streaming.batches import checkpoint_of, commit_batches
from shoptally.streaming.billing import UNIQUE_PURCHASES, keep_unique_purchases
from shoptally.streaming.intake import publish_requests
from shoptally.streaming.leaderboard import LEADERBOARD, consume_with_leaderboard
from shoptally.streaming.matches import click_outcomes, match_clicks
from shoptally.streaming.rollups import (
    maintain_rollups,
    track_late_views,
    view_revisions,
)
from shoptally.streaming.visits import VISITS, current_visits, track_visits
from shoptally.streaming.worker import DEAD_LETTERS, count_processed_views
from tests.compare import assert_matches_sql, run_checks_concurrently, rows
from tests.samples import (
    NOW,
    ago,
    make_arrow_table,
    make_edge_case_tables,
    make_df,
    make_request_body,
    uid,
)


class StreamInputFolder:
    """A file stream source directory that receives one table's rows, one Parquet file at a time."""

    def __init__(self, spark, root: Path, name: str):
        self.name, self.folder = name, root / name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self.folder))

    def receive(self, records: list[dict]) -> None:
        temp_file = self.folder / ".draft"
        pq.write_table(make_arrow_table(self.name, records), temp_file)
        temp_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def uncommit_last_batch(checkpoint: Path) -> None:
    """Delete the checkpoint's last commit marker to simulate a crash between writing and committing a batch."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


STREAMS = {
    "worker": (
        ["topic_records"],
        lambda records, store: consume_with_leaderboard(records, store, as_of=NOW),
        {
            log_sql.CONSUME_TOPICS_TO_STORE: control_totals,
            log_sql.STREAM_TOP_PRODUCTS: lambda store: store.read(LEADERBOARD),
            log_sql.STREAM_VIEWS_PROCESSED_COUNTER: lambda store: count_processed_views(
                store, NOW
            ),
            f"SELECT record_offset, reason FROM ({log_sql.DEAD_LETTER_RECORDS})": (
                lambda store: store.read(DEAD_LETTERS).select("record_offset", "reason")
            ),
        },
    ),
    "rollups": (
        ["view_events", "click_events", "purchase_events"],
        lambda views, clicks, purchases, store: maintain_rollups(
            {VIEW: views, CLICK: clicks, PURCHASE: purchases}, store
        ),
        {
            streams_sql.MAINTAIN_ROLLUPS_STREAM: lambda store: minute_overview(
                *map(store.read, ROLLUPS)
            )
        },
    ),
    "late views": (
        ["view_events"],
        track_late_views,
        {streams_sql.STREAM_LATE_VIEWS: view_revisions},
    ),
    "billing": (
        ["purchase_events"],
        keep_unique_purchases,
        {
            streams_sql.STREAM_UNIQUE_PURCHASES: lambda store: store.read(
                UNIQUE_PURCHASES
            ).select(*PURCHASE.columns)
        },
    ),
    "matches": (
        ["click_events", "purchase_events"],
        match_clicks,
        {streams_sql.STREAM_CLICK_PURCHASE_MATCHES: click_outcomes},
    ),
    "visits": (
        ["view_events"],
        track_visits,
        {streams_sql.STREAM_USER_VISITS: current_visits},
    ),
    "alerts": (
        ["request_log"],
        raise_error_alerts,
        {streams_sql.STREAM_ERROR_ALERTS: lambda store: store.read(ALERTS)},
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    tables = make_edge_case_tables()
    root = tmp_path_factory.mktemp("streams")

    def check_job(job):
        table_names, start_job, readers_by_sql = STREAMS[job]
        job_dir = root / job.replace(" ", "-")
        job_dir.mkdir()
        sources = [StreamInputFolder(spark, job_dir, name) for name in table_names]
        for batch in range(3):
            for source in sources:
                source.receive(
                    random.Random(1).sample(
                        tables[source.name], len(tables[source.name])
                    )[batch::3]
                )
            start_job(
                *(source.stream for source in sources), Store(spark, job_dir / "store")
            ).awaitTermination()
            if batch == 1:
                uncommit_last_batch(*(job_dir / "store" / "_checkpoints").iterdir())
        for expected_sql, read_result in readers_by_sql.items():
            assert_matches_sql(
                read_result(Store(spark, job_dir / "store")), awkward_dir, expected_sql
            )

    yield from run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_input_restarts_and_replay(
    outcomes, request, job
):
    outcomes[request.node].result()


def test_ingestion_publishes_requests_exactly_once_across_restart(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "ingest_requests")
    log = FileLog(spark, tmp_path / "log")
    for first_id in (0, 2):
        source.receive(
            [
                {"request_id": first_id, "body": json.dumps(make_request_body(VIEW))},
                {"request_id": first_id + 1},
            ]
        )
        publish_requests(
            source.stream, log, str(tmp_path / "progress")
        ).awaitTermination()
        uncommit_last_batch(tmp_path / "progress")
    assert rows(log.read(), "record_offset", "topic") == list(
        enumerate(["events.views", "requests.rejected"] * 2)
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [("latest", "earliest", [1, 2]), ("earliest", "latest", [0, 1, 2])],
)
def test_checkpoint_overrides_starting_offsets(
    spark, store, tmp_path, first, second, expected
):
    source = StreamInputFolder(spark, tmp_path, "topic_records")
    offsets_table = Table("offsets", {"record_offset": "bigint"})
    for offset, starting_offsets in enumerate([first, first, second]):
        source.receive([{"record_offset": offset}, {"topic": "events.other"}])
        records_df = subscribe(
            source.stream, checkpoint_of(store, "reader"), starting_offsets
        )
        commit_batches(
            records_df,
            store,
            "reader",
            lambda batch_df: [Change(offsets_table, batch_df)],
        ).awaitTermination()
    assert rows(store.read(offsets_table)) == [(offset,) for offset in expected]


def test_job_with_new_checkpoint_is_not_treated_as_replay(
    spark, store, tmp_path, monkeypatch
):
    source = StreamInputFolder(spark, tmp_path, "topic_records")
    offsets_table = Table("offsets", {"record_offset": "bigint"})
    source.receive([{}])
    for checkpoint_name in ("first", "second"):
        monkeypatch.setattr(
            batches,
            "checkpoint_of",
            lambda *_, name=checkpoint_name: str(tmp_path / name),
        )
        commit_batches(
            source.stream,
            store,
            "reader",
            lambda batch_df: [Change(offsets_table, batch_df)],
        ).awaitTermination()
    assert store.read(offsets_table).count() == 2


def test_replay_preserves_arrival_order_without_empty_batches_despite_timestamp_skew(
    spark, tmp_path
):
    times = [ago(seconds=2), ago(seconds=1), NOW]
    views_df = make_df(
        spark, "view_events", [{"stored_at": time} for time in times + [NOW] * 200]
    )
    times_per_batch = []

    def start_job(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: times_per_batch.append(set(rows(batch_df, "stored_at")))
        )
        return batches.start_query(writer, str(tmp_path))

    Replay.in_parts([views_df], "stored_at", 3).run(start_job)
    assert times_per_batch == [{(time,)} for time in times]


def test_backfill_loads_each_file_once_and_quarantines_malformed_lines(store, tmp_path):
    archive = tmp_path / "archive"
    archive.mkdir()
    line = json.dumps(
        {
            "request_id": 1,
            "received_at": f"{NOW.isoformat()}Z",
            "url_path": VIEW.url_path,
            "body": json.dumps(make_request_body(VIEW)),
        }
    )
    # The second line is intentionally truncated.
    (archive / "first.json").write_text(f"{line}\n{line[:60]}\n")
    backfill(str(archive), store)
    uncommit_last_batch(*Path(store.path("_checkpoints")).iterdir())
    (archive / "second.json").write_text(line)
    backfill(f"{archive}/", store)
    backfill(f"{archive.as_uri()}/../archive", store)
    assert rows(control_totals(store), "fact_rows", "rollup_events") == [(2, 2)]
    assert rows(store.read(REJECTED_REQUESTS), "body") == [(line[:60],)]


def test_late_view_merges_visits_across_days_in_running_stream(spark, store, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "view_events")
    source.receive(
        [{"event_time": ago(minutes=30 * step)} for step in range(150) if step != 2]
    )
    query = track_visits(source.stream, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(current_visits(store), "view_count") == [(2,), (147,)]
        source.receive([{"event_time": ago(minutes=60)}])
        query.processAllAvailable()
    finally:
        query.stop()
    compact_files(store, VISITS)
    assert rows(current_visits(store)) == [
        (uid(1), ago(minutes=30 * 149), NOW, 150, 150_000)
    ]
    assert rows(store.read(VISITS), "copies") == [(1,)] * 4


def test_late_requests_split_and_retract_alerts(spark, store, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "request_log")
    steps = [
        (
            [
                {"finished_at": ago(minutes=minute), "status": 500}
                for minute in range(3)
            ],
            [3],
        ),
        ([{"finished_at": ago(minutes=1), "status": 200}] * 19, [1, 1]),
        ([{"finished_at": ago(minutes=minute)} for minute in (0, 2)] * 19, []),
    ]
    for requests, expected_failed_counts in steps:
        source.receive(requests)
        raise_error_alerts(source.stream, store).awaitTermination()
        assert [
            count for (count,) in rows(store.read(ALERTS), "failed_count")
        ] == expected_failed_counts


def test_multi_day_alert_is_extended_without_affecting_other_alerts(
    spark, store, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "request_log")
    midnight = ago(hours=12, seconds=30)
    for minutes in ([*range(-3000, 0), -3002, -9000], [0]):
        source.receive(
            [
                {"finished_at": midnight + timedelta(minutes=minute), "status": 500}
                for minute in minutes
            ]
        )
        raise_error_alerts(source.stream, store).awaitTermination()
    assert rows(store.read(ALERTS), "failed_count") == [(1,), (1,), (3001,)]
