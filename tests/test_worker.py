"""Test the worker's maintenance, bounded fetches, leaderboard and metrics against hand-computed results."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptally.events import CLICK, PURCHASE, VIEW
from shoptally.plans import intake, log, models, monitoring, rankings
from shoptally.plans.defaults import AS_OF
from shoptally.sources.store import Store
from shoptally.sources.topics import FileLog, KafkaLog
from shoptally.sources.upkeep import compact_rollups
from shoptally.sources.warehouse import (
    CONVERSION_ROLLUP,
    FACT_TABLES,
    ROLLUPS,
    VIEW_ROLLUP,
    load_facts,
    read_aggregated,
)
from shoptally.streaming.backlog import PROGRESS, drain_backlog
from shoptally.streaming.leaderboard import SlidingTotals
from shoptally.streaming.metrics import METRIC_SAMPLES, record_request_metrics
from shoptally.streaming.unattended import (
    LOG_CLOCK,
    consume_with_maintenance,
    run_unattended,
    run_store_maintenance,
)
from shoptally.streaming.worker import DEAD_LETTERS, PERMANENT_TABLES
from tests.compare import assert_rows_equal, input_sizes, rows
from tests.samples import NOW, ago, make_df, payload, uid, write_tables
from tests.test_streaming import StreamInputFolder, uncommit_last_batch


def view(offset: int, appended_at=NOW, **overrides) -> dict:
    return {
        "record_offset": offset,
        "appended_at": appended_at,
        "payload": payload(VIEW, overrides),
    }


def test_maintenance_bounds_folder_count_and_expires_rollups_by_log_append_time(
    spark, store, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "topic_records")
    folder_counts = []
    times = [NOW, ago(hours=23), ago(days=3), ago(days=-400)]
    for batch in range(4):
        source.receive(
            [view(10 * batch + i, event_time=time) for i, time in enumerate(times)]
        )
        consume_with_maintenance(
            source.stream, store, upkeep_batches=2
        ).awaitTermination()
        manifest = json.loads(
            max(Path(store.path("_manifests")).glob("*[0-9]/manifest.json")).read_text()
        )
        folder_counts.append(sum(map(len, manifest["folders"].values())))
    assert folder_counts[0] > folder_counts[1] == folder_counts[3]
    assert rows(store.read(VIEW_ROLLUP), "view_count") == [(4,)] * 3
    uncommit_last_batch(*Path(store.path("_checkpoints")).iterdir())
    empty_record = {"record_offset": 99, "appended_at": ago(hours=-2)}
    source.receive([empty_record, {"topic": "other", "appended_at": ago(days=-9)}])
    run_unattended(FileLog(spark, source.folder), store, upkeep_batches=100)
    buckets = rows(store.read(VIEW_ROLLUP), "minute_start", "view_count")
    assert buckets == [(ago(seconds=30), 4), (ago(days=-400, seconds=30), 4)]
    assert store.read(FACT_TABLES[VIEW]).count() == 16


def test_maintenance_does_not_rescan_partition_for_late_record(spark, store, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "topic_records")
    latest_append_time = ago(seconds=29, microseconds=1)
    oldest_retained = ago(hours=24, seconds=30)
    for offsets in (range(3000), [3000]):
        source.receive(
            [
                view(
                    offset,
                    latest_append_time,
                    user_id=uid(offset),
                    event_time=oldest_retained,
                )
                for offset in offsets
            ]
        )
        consume_with_maintenance(
            source.stream, store, upkeep_batches=100
        ).awaitTermination()
    with input_sizes(spark) as input_counts:
        run_store_maintenance(store)
    assert sum(input_counts) < 100
    assert rows(store.read(VIEW_ROLLUP), "minute_start", "view_count") == [
        (oldest_retained, 3001)
    ]
    assert (rows(store.read(LOG_CLOCK)), store.read(FACT_TABLES[VIEW]).count()) == (
        [(latest_append_time,)],
        3001,
    )


def test_backlog_drains_in_bounded_batches_across_restart(spark, store, tmp_path):
    def fail_after_commit(load_id):
        raise OSError(f"stopped after batch {load_id.number}")

    backlog = FileLog(spark, tmp_path / "log")
    # The payload at offset 9 is intentionally corrupt.
    records = [
        view(3),
        {"record_offset": 4},
        {"record_offset": 9, "payload": b"\xff"},
        view(2**18),
        view(2**40),
    ]
    backlog.append(
        make_df(
            spark,
            "topic_records",
            [*records, view(0) | {"partition_no": 5}, {"topic": "other"}],
        )
    )
    with pytest.raises(StreamingQueryException, match="stopped after batch 0"):
        drain_backlog(backlog, store, fetch=2, after_commit=fail_after_commit)
    drain_backlog(backlog, store, fetch=2, upkeep_batches=3)
    assert len(store.folders(PROGRESS)) == len(store.folders(VIEW_ROLLUP)) == 1
    assert rows(store.read(PROGRESS).drop("topic")) == [
        (1, 0, 3, 4, 2, 1, 3),
        (1, 5, 0, 0, 1, 1, 0),
        (2, 0, 9, 2**18, 2, 1, 1),
        (3, 0, 2**40, 2**40, 1, 1, 0),
    ]
    assert rows(read_aggregated(store, VIEW_ROLLUP), "view_count") == [(4,)]
    assert rows(store.read(DEAD_LETTERS), "record_offset") == [(9,)]


def test_batch_skips_tables_with_no_matching_rows(spark, store, tmp_path):
    backlog = FileLog(spark, tmp_path / "log")
    click = {"topic": CLICK.topic, "payload": payload(CLICK)}
    # The purchase payload is intentionally corrupt. The last batch contains only a record with no payload.
    records = [
        view(0),
        view(0),
        {"record_offset": 1},
        click,
        {"topic": PURCHASE.topic, "payload": b"\xff"},
    ]
    backlog.append(make_df(spark, "topic_records", records))
    drain_backlog(backlog, store, fetch=1)
    assert store.table_names() == sorted(
        table.name for table in (*PERMANENT_TABLES, *ROLLUPS, PROGRESS)
    )
    assert rows(
        store.read(PROGRESS), "batch_no", "topic", "stored_count", "lag_records"
    ) == [
        (1, CLICK.topic, 1, 0),
        (1, PURCHASE.topic, 0, 0),
        (1, VIEW.topic, 1, 2),
        (2, VIEW.topic, 1, 1),
        (3, VIEW.topic, 0, 0),
    ]
    assert rows(store.read(CONVERSION_ROLLUP), "click_count", "purchase_count") == [
        (1, 0)
    ]
    assert rows(store.read(DEAD_LETTERS), "topic") == [(PURCHASE.topic,)]
    write_counts = {
        name: len(list(Path(store.path(name)).glob("write_id=*")))
        for name in store.table_names()
    }
    assert write_counts == {
        **dict.fromkeys(["purchases", "revenue_by_minute"], 0),
        **dict.fromkeys(["clicks", "conversions_per_minute", "dead_letters"], 1),
        **dict.fromkeys(["views", "views_per_minute", "processed_views"], 2),
        "backlog_progress": 3,
    }


def test_drain_cleans_up_committed_batches_and_can_replay_last_batch(
    spark, store, tmp_path
):
    def record_folder_count(load_id):
        folder_counts.append(len(list(Path(store.path("_backlog/fetched")).iterdir())))

    backlog = FileLog(spark, tmp_path / "log")
    folder_counts = []
    backlog.append(
        make_df(spark, "topic_records", [view(offset) for offset in range(11)])
    )
    drain_backlog(backlog, store, fetch=1, after_commit=record_folder_count)
    uncommit_last_batch(*Path(store.path("_checkpoints")).iterdir())
    backlog.append(make_df(spark, "topic_records", [view(11)]))
    drain_backlog(backlog, store, fetch=1, after_commit=record_folder_count)
    assert (len(folder_counts), max(folder_counts)) == (13, 1)
    assert rows(store.read(PROGRESS), "batch_no", "last_offset") == list(
        enumerate(range(12), 1)
    )
    assert rows(store.read(FACT_TABLES[VIEW]), "record_offset") == [
        (offset,) for offset in range(12)
    ]


def test_sliding_totals_reflect_appends_cutoff_changes_and_compaction(spark, store):
    def load_views(*minutes: int) -> None:
        views = [
            {"product_id": uid(minute), "event_time": ago(minutes=minute)}
            for minute in minutes
        ]
        load_facts(store, {VIEW: make_df(spark, "view_events", views)})

    def get_totals_since(minutes_ago: int) -> list[tuple]:
        return rows(
            totals.since(AS_OF.replace(hour=11, minute=60 - minutes_ago, second=0))
        )

    totals = SlidingTotals(store)
    load_views(1, 5, 9, 10)
    assert get_totals_since(9) == [(uid(1), 1), (uid(5), 1), (uid(9), 1)]
    load_views(1, 9)
    assert get_totals_since(5) == [(uid(1), 2), (uid(5), 1)]
    compact_rollups(store, NOW)
    assert get_totals_since(4) == [(uid(1), 2)]


def test_processed_rate_panel_is_computed_from_worker_counter(spark, tmp_path):
    arrival_times = [ago(days=2)] * 10 + [ago(seconds=15)] * 9 + [ago(microseconds=-1)]
    data_dir = write_tables(
        tmp_path,
        {"topic_records": [view(*record) for record in enumerate(arrival_times)]},
    )
    idle_samples = [(ago(seconds=15 * tick), 10.0, 0.0) for tick in range(2, 60)]
    actual = rows(
        log.topics_to_processed_rate(spark, data_dir),
        "tick_time",
        "sample_value",
        "rate",
    )
    assert_rows_equal(
        actual, [*idle_samples, (ago(seconds=15), 19.0, 9 / 45), (NOW, 19.0, 9 / 45)]
    )


def test_kafka_consumer_fetches_bounded_batches(spark):
    options = KafkaLog(spark, "broker.test:9092").reader_options("latest", ["a", "b"])
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "latest")
    assert int(options["maxOffsetsPerTrigger"]) > 0
    custom_log = KafkaLog(spark, "broker.test:9092", {"maxOffsetsPerTrigger": "7"})
    assert custom_log.reader_options("latest", ["a"])["maxOffsetsPerTrigger"] == "7"


@pytest.mark.parametrize(
    "job",
    [
        intake.validate_requests,
        log.republish_facts_to_topics,
        models.purchase_propensity,
        monitoring.request_log_to_dashboard,
        rankings.answer_ranking_requests,
        rankings.top_products,
    ],
)
def test_rerun_with_same_output_dir_returns_same_result(spark, data_dir, tmp_path, job):
    first, second = (
        rows(job(spark, data_dir, str(tmp_path)).drop("partition_no")) for _ in range(2)
    )
    assert first
    assert_rows_equal(second, first)
    if job is log.republish_facts_to_topics:
        assert FileLog(spark, tmp_path).read().select(
            "record_offset"
        ).distinct().count() == 2 * len(first)
    if job is monitoring.request_log_to_dashboard:
        samples_df = Store(spark, tmp_path).read(METRIC_SAMPLES).drop("sample_value")
        assert samples_df.count() == samples_df.distinct().count()


def test_metric_samples_from_many_instances_are_not_sorted_in_single_task(spark, store):
    template_df = make_df(
        spark, "request_log", [{"finished_at": ago(hours=2), "duration_s": 0.2}]
    ).drop("instance")
    requests_df = template_df.selectExpr(
        "*",
        "explode(transform(sequence(1, 200), server -> string(server))) AS instance",
    )
    record_request_metrics(requests_df, store, NOW)
    files_df = store.read(METRIC_SAMPLES).selectExpr("input_file_name() AS file")
    rows_per_file = [count for _, count in rows(files_df.groupBy("file").count())]
    assert sum(rows_per_file) == 200 * 13 * 240
    assert max(rows_per_file) <= 500_000
