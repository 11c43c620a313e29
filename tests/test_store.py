from concurrent.futures import ThreadPoolExecutor
from itertools import compress, pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException

from shoptally.events import CLICK, KINDS, PURCHASE, VIEW
from shoptally.functions.ids import NIL_ID
from shoptally.operators.relational import BROADCAST_ROWS
from shoptally.plans import tables_sql
from shoptally.plans.facts import compact_fact_files, purge_users_from_store
from shoptally.sources.files import Folder
from shoptally.sources.store import Change, ConflictError, Load, Store, Table
from shoptally.sources.upkeep import (
    compact_files,
    compact_rollups,
    count_files_per_day,
    merge_into_rollup,
    compact_recent_loads,
    purge_users,
    rebuild_rollups,
)
from shoptally.sources.warehouse import (
    CONVERSION_ROLLUP,
    FACT_TABLES,
    REVENUE_ROLLUP,
    ROLLUPS,
    VIEW_ROLLUP,
    build_fact_changes,
    load_facts,
    open_warehouse,
    read_near_event_times,
    read_aggregated,
    recent_views,
)
from tests.compare import assert_matches_sql, input_sizes, rows, shuffle_sizes
from tests.samples import NOW, ago, make_edge_case_facts, make_df, uid, write_tables

NUMBERS = Table("numbers", {"id": "bigint"})
VIEWS = FACT_TABLES[VIEW]
NOON = ago(seconds=30)


def load(store, kind, *records, name=None):
    return load_facts(
        store, {kind: make_df(store.spark, f"{kind.name}_events", list(records))}, name
    )


def read_sort_keys_per_file(store, table, days=None) -> list[list[tuple]]:
    """Return the sort keys of each data file's rows, in stored order."""
    paths = [
        urlparse(path).path
        for path in store.read(table, store.folders(table, days)).inputFiles()
    ]
    files = [pq.ParquetFile(path).read().to_pylist() for path in paths]
    return [
        [tuple(row[column] for column in table.sort_by) for row in file]
        for file in files
    ]


def test_reopening_warehouse_preserves_rows(spark, tmp_path):
    store = open_warehouse(spark, tmp_path)
    assert len(store.table_names()) == 6
    assert store.read(VIEWS).count() == 0
    load(store, VIEW, {})
    assert open_warehouse(spark, tmp_path).read(VIEWS).count() == 1


def test_commit_rejects_schema_change(spark, store):
    store.create(NUMBERS)
    with pytest.raises(ValueError, match="other columns"):
        store.commit([Change(Table("numbers", {"id": "string"}), spark.range(1))])


def test_load_is_idempotent_by_load_id_but_keeps_duplicate_events(store):
    assert load(store, VIEW, {}, {}, name=Load("feed", 0))
    assert not load(store, VIEW, {}, {}, name=Load("feed", 0))
    assert load(store, VIEW, {}, name=Load("other feed", 0))
    assert rows(read_aggregated(store, VIEW_ROLLUP)) == [(NOON, uid(1), 3)]


def test_bigint_overflow_fails_load_atomically(store):
    with pytest.raises(ArithmeticException):
        load(store, PURCHASE, *[{"price_cents": 2**62}] * 2, name=Load("feed"))
    assert store.read(FACT_TABLES[PURCHASE]).count() == 0
    assert not store.has_applied(Load("feed"))
    assert store.unused_folders(FACT_TABLES[PURCHASE])


def test_concurrent_writers_commit_each_load_exactly_once(spark, tmp_path):
    def write(number):
        return Store(spark, tmp_path).commit(
            [Change(NUMBERS, spark.range(number, number + 1))], Load(f"w{number}")
        )

    with ThreadPoolExecutor(6) as pool:
        assert sum(pool.map(write, [0, 0, 1, 1, 2, 3])) == 4
    assert rows(Store(spark, tmp_path).read(NUMBERS)) == [(0,), (1,), (2,), (3,)]


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with ThreadPoolExecutor(8) as pool:
        for name in (f"{trial}/winner" for trial in range(30)):
            created = list(pool.map(folder.create_text, [name] * 8, "abcdefgh"))
            assert list(compress("abcdefgh", created)) == [folder.read_text(name)]


def test_rewriting_stale_folders_raises_conflict(spark, store):
    store.replace(NUMBERS, spark.range(1))
    stale_folders = store.folders(NUMBERS)
    store.replace(NUMBERS, spark.range(2))
    with pytest.raises(ConflictError):
        store.commit([Change(NUMBERS, spark.range(3), stale_folders)])
    assert store.read(NUMBERS).count() == 2


def test_truncate_preserves_schema_rollup_and_earlier_snapshots(store):
    load(store, VIEW, {}, {})
    snapshot_df = store.read(VIEWS)
    store.truncate(VIEWS)
    assert (snapshot_df.count(), store.read(VIEWS).count()) == (2, 0)
    assert store.read(VIEWS).dtypes == snapshot_df.dtypes
    load(store, VIEW, {})
    assert store.read(VIEWS).count() == 1
    assert rows(read_aggregated(store, VIEW_ROLLUP), "view_count") == [(3,)]


@pytest.mark.parametrize("compacted", [False, True])
def test_files_are_sorted_by_table_sort_key(spark, store, compacted):
    load_facts(
        store,
        {
            kind: make_df(spark, f"{kind.name}_events", make_edge_case_facts(200, 1))
            for kind in KINDS
        },
    )
    if compacted:
        load(store, VIEW, *make_edge_case_facts(200, 2))
        compact_files(store, VIEWS)
        compact_rollups(store, NOW)
    for table in (*FACT_TABLES.values(), *ROLLUPS):
        keys_per_file = read_sort_keys_per_file(store, table)
        assert keys_per_file
        assert all(keys == sorted(keys) for keys in keys_per_file)


def test_compaction_aggregates_by_key_drops_zeros_and_expires_only_rollups(store):
    load(
        store,
        VIEW,
        {"event_time": ago(hours=24)},
        {"event_time": ago(hours=24, minutes=1)},
    )
    load(store, VIEW, {"event_time": ago(hours=24)})
    load(store, PURCHASE, {"quantity": 0})
    for _ in range(2):
        compact_rollups(store, NOON)
        assert rows(store.read(VIEW_ROLLUP), "minute_start", "view_count") == [
            (ago(hours=24, seconds=30), 2)
        ]
    assert store.read(REVENUE_ROLLUP).count() == 0
    assert rows(store.read(CONVERSION_ROLLUP), *CONVERSION_ROLLUP.measures) == [(0, 1)]
    assert store.read(VIEWS).count() == 3


MAINTENANCE_OPERATIONS = [
    pytest.param(lambda store: compact_rollups(store, NOW), id="compact rollups"),
    pytest.param(lambda store: compact_files(store, VIEWS), id="compact files"),
    pytest.param(
        lambda store: rebuild_rollups(store, NOON, ago(seconds=-30)), id="rebuild"
    ),
]


@pytest.mark.parametrize("upkeep", MAINTENANCE_OPERATIONS)
def test_maintenance_survives_failed_commit_and_preserves_concurrent_appends(
    spark, store, monkeypatch, upkeep
):
    def fail(*_):
        raise OSError("stopped before the commit")

    def append_then_commit(changes):
        load(Store(spark, store.path("")), VIEW, {})
        return Store.commit(store, changes)

    def read_totals():
        return store.read(VIEWS).count(), rows(
            read_aggregated(store, VIEW_ROLLUP), "view_count"
        )

    load(store, VIEW, {})
    load(store, VIEW, {})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", fail)
        upkeep(store)
    assert read_totals() == (2, [(2,)])
    monkeypatch.setattr(store, "commit", append_then_commit)
    upkeep(store)
    assert read_totals() == (3, [(3,)])


def test_rollup_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, store):
    load(store, VIEW, {}, {"event_time": ago(days=2)})
    unaffected_folders = store.folders(VIEW_ROLLUP, {20250315})
    partials_df = make_df(
        spark, "view_partials", [{"minute_start": NOON, "view_count": 4}]
    )
    assert merge_into_rollup(store, VIEW_ROLLUP, partials_df, Load("late views"))
    assert not merge_into_rollup(store, VIEW_ROLLUP, partials_df, Load("late views"))
    assert rows(store.read(VIEW_ROLLUP), "day_key", "view_count") == [
        (20250315, 1),
        (20250317, 5),
    ]
    assert store.folders(VIEW_ROLLUP, {20250315}) == unaffected_folders


def test_rebuild_recomputes_rollups_from_facts_only_within_range(store):
    load(
        store, CLICK, {"event_time": ago(minutes=1)}, {"event_time": ago(minutes=2)}, {}
    )
    store.truncate(FACT_TABLES[CLICK])
    load(store, CLICK, {"event_time": ago(minutes=2)})
    rebuild_rollups(store, ago(minutes=2, seconds=30), NOON)
    assert rows(read_aggregated(store, CONVERSION_ROLLUP)) == [
        (ago(minutes=2, seconds=30), 1, 0),
        (NOON, 1, 0),
    ]
    with pytest.raises(ValueError, match="whole minutes"):
        rebuild_rollups(store, NOON, NOW)


def test_file_compaction_range_partitions_large_days_and_skips_compact_days(store):
    for batch in range(3):
        today_views = [
            {"event_time": ago(seconds=second)} for second in range(batch, 200, 3)
        ] + [{}] * 70
        load(
            store,
            VIEW,
            *today_views,
            {"event_time": ago(days=1)},
            {"event_time": ago(days=2 + batch)},
        )
    rows_before = rows(store.read(VIEWS))
    unaffected_folders = store.folders(VIEWS, range(20250316))
    assert compact_files(store, VIEWS, rows_per_file=100) == {20250316, 20250317}
    assert rows(store.read(VIEWS)) == rows_before
    assert store.folders(VIEWS, range(20250316)) == unaffected_folders
    assert count_files_per_day(store, VIEWS)[20250316] == 1
    key_ranges = sorted(read_sort_keys_per_file(store, VIEWS, {20250317}))
    assert max(map(len, key_ranges)) < 130
    assert all(keys == sorted(keys) for keys in key_ranges)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(key_ranges))
    assert compact_files(store, VIEWS, rows_per_file=100) == set()


def test_compaction_writes_each_day_in_a_separate_task(store):
    for _ in range(2):
        load(store, VIEW, *({"event_time": ago(days=day)} for day in range(14)))
    rows_before = rows(store.read(VIEWS))
    assert len(compact_files(store, VIEWS)) == 14
    assert rows(store.read(VIEWS)) == rows_before
    assert (
        len(
            {
                path.rpartition("/part-")[2][:5]
                for path in store.read(VIEWS).inputFiles()
            }
        )
        == 14
    )


def test_large_partition_compaction_depends_on_file_count_not_load_count(spark, store):
    (view_change,) = build_fact_changes(
        {
            VIEW: make_df(
                spark,
                "view_events",
                [{"event_time": ago(seconds=n)} for n in range(101)],
            )
        }
    )
    store.commit([Change(VIEWS, view_change.rows.repartition(20), arranged=True)])
    assert compact_files(store, VIEWS, rows_per_file=100) == {20250317}
    load(store, VIEW, {})
    assert compact_files(store, VIEWS, rows_per_file=100) == set()
    assert (count_files_per_day(store, VIEWS), store.read(VIEWS).count()) == (
        {20250317: 3},
        102,
    )


@pytest.mark.parametrize("day_of", ["time", None])
def test_compaction_skips_large_folder_until_other_loads_reach_comparable_size(
    spark, store, day_of
):
    table = Table("notes", {"time": "timestamp", "note": "string"}, day_of)

    def append_rows(count: int, note_expr: str = "sha(string(id))") -> None:
        store.commit(
            [
                Change(
                    table,
                    spark.range(0, count, 1, 1).selectExpr(
                        "timestamp(0) AS time", f"{note_expr} AS note"
                    ),
                )
            ]
        )

    append_rows(5000)
    (large_folder,) = store.folders(table)
    for _ in range(2):
        append_rows(2, "NULL")
        append_rows(2, "''")
        rows_before = rows(store.read(table))
        with input_sizes(spark) as input_counts:
            compact_recent_loads(store, [table])
        assert sum(input_counts) < 100
        assert large_folder in store.folders(table) and len(store.folders(table)) == 2
        assert rows(store.read(table)) == rows_before
    append_rows(3000)
    compact_recent_loads(store, [table])
    assert (len(store.folders(table)), store.read(table).count()) == (1, 8008)


def test_purge_is_idempotent_and_skips_unaffected_partitions_and_expired_buckets(
    spark, store
):
    crawler = {"user_id": uid(9)}
    nil_user = {"user_id": NIL_ID}
    load(
        store,
        VIEW,
        {},
        nil_user,
        crawler,
        crawler | {"product_id": uid(2)},
        crawler | {"event_time": ago(days=2)},
    )
    load(store, VIEW, {"event_time": ago(days=4)})
    load(store, PURCHASE, crawler, {"price_cents": 70})
    compact_rollups(store, NOW)
    unaffected_folders = store.folders(VIEWS, {20250313})
    for _ in range(2):
        purge_users(
            store, make_df(spark, "visitor_reviews", [crawler, crawler, nil_user])
        )
        assert rows(store.read(VIEWS), "user_id") == [(NIL_ID,), (uid(1),), (uid(1),)]
        rollup_rows = [rows(store.read(table), *table.columns) for table in ROLLUPS]
        assert rollup_rows == [[(NOON, uid(1), 2)], [(NOON, 70)], [(NOON, 0, 1)]]
    assert store.folders(VIEWS, {20250313}) == unaffected_folders


@pytest.mark.parametrize("strangers", [0, 1_000_000])
def test_purge_shuffles_few_retained_facts_regardless_of_user_list_size(
    spark, store, monkeypatch, strangers
):
    template_df = make_df(spark, "view_events", [{}]).drop("user_id")
    views_df = template_df.selectExpr("*", "explode(sequence(0, 19999)) AS user_id")
    load_facts(store, {VIEW: views_df})
    users_df = spark.range(-strangers, 100).selectExpr("string(id) AS user_id")
    changes = []
    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", changes.extend)
        purge_users(store, users_df)
    with shuffle_sizes(spark) as shuffle_counts:
        store.commit(changes)
    assert rows(store.read(VIEWS), "user_id") == sorted(
        (str(user),) for user in range(100, 20_000)
    )
    assert rows(store.read(VIEW_ROLLUP), "view_count") == [(19_900,)]
    assert max(set(shuffle_counts) - {users_df.count()}) < 1000


def test_purge_scans_facts_once_for_lookup_and_once_for_rewrite(spark, store):
    template_df = make_df(spark, "view_events", [{}]).drop("user_id")
    load_facts(
        store,
        {VIEW: template_df.selectExpr("*", "explode(sequence(1, 5000)) AS user_id")},
    )
    with input_sizes(spark) as input_counts:
        purge_users(store, spark.range(1, 11).selectExpr("string(id) AS user_id"))
    assert sum(input_counts) // 5000 == 2
    assert (
        rows(store.read(VIEW_ROLLUP), "view_count")
        == [(store.read(VIEWS).count(),)]
        == [(4990,)]
    )


@pytest.mark.parametrize("strangers", [0, BROADCAST_ROWS])
def test_purge_handles_nulls_duplicates_and_event_kinds_on_different_days(
    spark, store, strangers
):
    crawler = {"user_id": uid(9)}
    null_user = {"user_id": None}
    earlier = {"event_time": ago(days=2)}
    load(
        store,
        VIEW,
        crawler,
        crawler,
        null_user,
        crawler | {"product_id": None},
        {"product_id": None},
    )
    load(store, CLICK, crawler | earlier, earlier, {})
    load(
        store,
        PURCHASE,
        crawler | {"price_cents": 0},
        crawler | {"price_cents": None},
        {"price_cents": 70},
    )
    users_df = make_df(spark, "visitor_reviews", [crawler, crawler, null_user]).select(
        "user_id"
    )
    purge_users(store, users_df.union(spark.range(strangers).selectExpr("string(id)")))
    remaining_users = [
        rows(store.read(FACT_TABLES[kind]), "user_id")
        for kind in (VIEW, CLICK, PURCHASE)
    ]
    assert remaining_users == [[(None,), (uid(1),)], [(uid(1),)] * 2, [(uid(1),)]]
    assert [rows(store.read(table), *table.columns) for table in ROLLUPS] == [
        [(NOON, None, 1), (NOON, uid(1), 1)],
        [(NOON, 70)],
        [(ago(days=2, seconds=30), 1, 0), (NOON, 1, 1)],
    ]


def test_purge_report_scans_each_rollup_once_and_includes_emptied_days(spark, tmp_path):
    crawler = {"user_id": uid(9)}
    tables = {
        "view_events": [{}, {}, crawler, crawler | {"event_time": ago(days=1)}],
        "gateway_views": [{"product_id": uid(2)}],
        "click_events": [{}],
        "gateway_clicks": [],
        "purchase_events": [crawler],
        "gateway_purchases": [],
        "visitor_reviews": [crawler | {"looks_automated": True}],
    }
    report_df = purge_users_from_store(spark, write_tables(tmp_path, tables))
    plan = report_df._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert [
        sum(measure in scan for scan in scans)
        for measure in ("view_count", "click_count")
    ] == [1, 1]
    assert rows(report_df) == [
        ("click", 20250317, 0, 1, 1, 1, None),
        ("purchase", 20250317, 1, 0, 0, 0, 0),
        ("view", 20250316, 1, 0, 0, 0, None),
        ("view", 20250317, 1, 3, 3, 2, None),
    ]


@pytest.mark.parametrize(("days", "files"), [(2, 4), (50, 1)])
def test_bulk_load_shuffles_facts_only_when_tasks_span_many_days(
    spark, store, days, files
):
    template_df = (
        make_df(spark, "view_events", [{}]).drop("event_time").hint("broadcast")
    )
    times_df = spark.range(0, 400, 1, 4).selectExpr(
        f"timestamp_seconds(id % {days} * 86400 + 400 - id) AS event_time"
    )
    load_facts(store, {VIEW: times_df.crossJoin(template_df)}, bulk=True)
    assert list(count_files_per_day(store, VIEWS).values()) == [files] * days
    assert rows(store.read(VIEWS), "event_time") == rows(times_df)
    assert all(keys == sorted(keys) for keys in read_sort_keys_per_file(store, VIEWS))


def test_time_window_reads_prune_partitions_without_missing_rows(spark, store):
    times = [ago(minutes=7 * step) for step in range(1500)]
    load(store, VIEW, *({"event_time": time} for time in times))
    input_files = recent_views(store, 24, NOW).inputFiles()
    assert {path.split("day_key=")[1][:8] for path in input_files} == {
        "20250316",
        "20250317",
    }
    events_df = make_df(
        spark, "view_events", [{"event_time": time} for time in times[:800:20]]
    )
    nearby_df = read_near_event_times(
        store, VIEWS, events_df, 7 * 60, "event_time", "event_time"
    )
    assert {
        (time,) for i, time in enumerate(times[:790]) if i % 20 in (19, 0, 1)
    } <= set(rows(nearby_df, "event_time"))
    assert nearby_df.count() < 400


def test_daily_loads_compact_to_one_file_per_day(spark, awkward_dir):
    expected_sql = f"""
        SELECT {tables_sql.day_key("event_time")} AS day_key, count(*) AS fact_rows,
            count(DISTINCT stored_at::DATE) AS load_days, sum(duration_ms) AS duration_total_ms,
            load_days AS files_before, 1 AS files_after
        FROM {tables_sql.VIEWS} GROUP BY day_key
    """
    assert_matches_sql(
        compact_fact_files(spark, awkward_dir), awkward_dir, expected_sql
    )
