"""Store maintenance: rollup upserts and rebuilds, user purges and compaction.

Each job rewrites only the affected day partitions and swaps them in with one atomic commit. An interrupted
job leaves the existing data intact, and concurrently appended rows are preserved.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.events import EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import as_utc, to_day_key, in_time_range
from shoptally.operators.relational import (
    BROADCAST_ROWS,
    broadcast_if_small,
    lookup,
    union_all,
)
from shoptally.operators.rollups import (
    RETENTION_HOURS,
    buckets_since,
    period_cutoff,
    sum_partials,
)
from shoptally.session import materialize, run_concurrently
from shoptally.sources.store import Change, Load, Store, Table, parse_partition_day
from shoptally.sources.warehouse import (
    FACT_TABLES,
    ROLLUPS,
    collect_days_around,
    get_day_keys_from,
    build_rollup_changes,
)

ROWS_PER_FILE = 2_000_000

_OVERSIZED_FILE_RATIO = 1.25
_COMPACTION_SKIP_RATIO = 2

# A Bloom filter stored as a table that is always small enough to broadcast: each user sets three bits in one word.
_BLOOM_WORD_EXPR = f"pmod(xxhash64(user_id), {BROADCAST_ROWS}) AS word"
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, pmod(hash({seed}, user_id), 64))" for seed in range(3)
)


def merge_into_rollup(
    store: Store, table: Table, partials_df: DataFrame, load_id: Load
) -> bool:
    """Upsert partial aggregates, adding to existing keys. Return False if the load was already committed."""
    if store.has_applied(load_id):
        return False
    folders = store.folders(table, collect_days_around(partials_df, table.day_of))
    merged_df = sum_partials(
        union_all([store.read(table, folders), partials_df]), table.keys, table.measures
    )
    return store.commit([Change(table, merged_df, folders)], load_id)


def compact_rollups(store: Store, as_of: datetime | None = None) -> None:
    """Aggregate the three rollups to one row per key, dropping all-zero rows and buckets past retention."""
    cutoff = period_cutoff(RETENTION_HOURS, as_of)
    changes = []
    for table, folders in store.snapshot(ROLLUPS).items():
        retained_folders = [
            folder
            for folder in folders
            if parse_partition_day(folder) in get_day_keys_from(cutoff)
        ]
        retained_df = buckets_since(store.read(table, retained_folders), cutoff)
        changes.append(
            Change(
                table, sum_partials(retained_df, table.keys, table.measures), folders
            )
        )
    store.commit(changes)


def rebuild_rollups(
    store: Store,
    start: datetime,
    end: datetime,
    facts: Mapping[EventKind, DataFrame] | None = None,
) -> None:
    """Recompute the rollups' minute buckets in ``[start, end)`` from ``facts``, defaulting to the stored facts."""
    start, end = as_utc(start), as_utc(end)
    if start >= end or any(bound.second or bound.microsecond for bound in (start, end)):
        raise ValueError("the range must run forward between whole minutes")
    days = range(to_day_key(start), to_day_key(end - timedelta(minutes=1)) + 1)
    snapshot = store.snapshot([*FACT_TABLES.values(), *ROLLUPS], days)
    if facts is None:
        facts = {
            kind: store.read(table, snapshot[table])
            for kind, table in FACT_TABLES.items()
        }
    facts_in_range = {
        kind: df.filter(in_time_range("event_time", start, end))
        for kind, df in facts.items()
    }
    changes = []
    for table, rebuilt_df, *_ in build_rollup_changes(facts_in_range):
        unchanged_df = store.read(table, snapshot[table]).filter(
            f"NOT {in_time_range('minute_start', start, end)}"
        )
        changes.append(
            Change(table, union_all([unchanged_df, rebuilt_df]), snapshot[table])
        )
    store.commit(changes)


def purge_users(store: Store, users_df: DataFrame) -> None:
    """Delete all facts for the given ``user_id`` values and subtract their contributions from the rollups.

    Facts and rollups change in one commit, so the purge is idempotent. Expired buckets are not
    recreated. The nil ID is shared by many users and is never purged.

    The users' rollup contributions are aggregated first. They determine both which day partitions to rewrite
    and what to subtract, which avoids rescanning the facts for either.
    """
    select_users, exclude_users = _build_user_filters(users_df)
    snapshot = store.snapshot([*FACT_TABLES.values(), *ROLLUPS])

    def get_folders_for_days(days: set[int], table: Table) -> list[str]:
        return [
            folder for folder in snapshot[table] if parse_partition_day(folder) in days
        ]

    changes = []
    contributions = defaultdict(list)
    affected_days = defaultdict(set)
    for kind, table in FACT_TABLES.items():
        purged_df = select_users(store.read(table, snapshot[table]))
        aggregates = {
            rollup: materialize(df)
            for rollup, df, *_ in build_rollup_changes({kind: purged_df})
        }
        days = collect_days_around(union_all(aggregates.values()), "minute_start")
        if folders := get_folders_for_days(days, table):
            changes.append(
                Change(
                    table,
                    exclude_users(store.read(table, folders)),
                    folders,
                    arranged=True,
                )
            )
            for rollup, df in aggregates.items():
                contributions[rollup].append(df)
                affected_days[rollup] |= days
    for table, dfs in contributions.items():
        folders = get_folders_for_days(affected_days[table], table)
        negated_df = union_all(dfs).selectExpr(
            *table.keys, *(f"-{measure} AS {measure}" for measure in table.measures)
        )
        partials_df = union_all(
            [store.read(table, folders), negated_df]
        ).repartitionByRange(*table.keys)
        net_df = sum_partials(partials_df, table.keys, table.measures)
        net_df = net_df.selectExpr(
            *table.keys,
            *(f"greatest({measure}, 0) AS {measure}" for measure in table.measures),
        )
        net_df = net_df.filter(
            " OR ".join(f"{measure} > 0" for measure in table.measures)
        )
        changes.append(Change(table, net_df, folders, arranged=True))
    store.commit(changes)


def compact_recent_loads(store: Store, tables: Iterable[Table]) -> None:
    """Compact only the day partitions written by multiple loads. An unpartitioned table counts as one partition.

    Compaction is size-tiered: a folder much larger than the rest of its partition is skipped until the rest grows.
    This avoids rereading rows on every run, and a partition gains only about one folder each time its size triples.
    """

    def compact_table(table: Table) -> None:
        folders = store.folders(table)
        folders_by_day = defaultdict(list)
        for folder in folders:
            folders_by_day[
                parse_partition_day(folder) if table.day_of else None
            ].append(folder)
        days = {day for day in folders_by_day if len(folders_by_day[day]) > 1}
        to_skip = {
            folder
            for day in days
            for folder in _find_folders_to_skip(store, folders_by_day[day])
        }
        if table.day_of:
            compact_files(store, table, days=days, skip=to_skip)
        elif days and (
            to_compact := [folder for folder in folders if folder not in to_skip]
        ):
            store.commit(
                [
                    Change(
                        table,
                        store.read(table, to_compact).hint("rebalance"),
                        to_compact,
                    )
                ]
            )

    run_concurrently(store.spark, compact_table, tables)


def count_files_per_day(
    store: Store,
    table: Table,
    days: Container[int] | None = None,
    skip: Container[str] = (),
) -> Counter[int]:
    """Count the data files in each day partition, excluding the folders in ``skip``."""
    file_counts = Counter()
    for folder in store.folders(table, days):
        if folder not in skip:
            file_counts[parse_partition_day(folder)] += store.file_count(folder)
    return file_counts


def compact_files(
    store: Store,
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    days: Container[int] | None = None,
    skip: Container[str] = (),
) -> set[int]:
    """Rewrite multi-file partitions with oversized files or at least twice the target file count; return their days.

    A partition that fits in one file gets exactly one, and a late row does not trigger a large partition's rewrite.
    Large days are range-partitioned on the sort key, with a salt to handle skew. Partial aggregates are summed
    during the rewrite; rows of other tables are unchanged. Folders in ``skip`` are neither counted nor read.
    """
    file_counts = count_files_per_day(store, table, days, skip)
    multi_file_days = {day for day in file_counts if file_counts[day] > 1}
    candidate_folders = [
        folder for folder in store.folders(table, multi_file_days) if folder not in skip
    ]
    if not candidate_folders:
        return set()
    row_counts = (
        store.read(table, candidate_folders).groupBy("day_key").count().collect()
    )
    target_files = {day: math.ceil(n / rows_per_file) for day, n in row_counts}
    oversized_days = {
        day
        for day, n in row_counts
        if n > _OVERSIZED_FILE_RATIO * rows_per_file * file_counts[day]
    }
    days_to_rewrite = {
        day for day in target_files if file_counts[day] >= 2 * target_files[day]
    } | oversized_days
    small_days = {day for day in days_to_rewrite if target_files[day] == 1}
    changes = []
    for group in filter(None, (small_days, days_to_rewrite - small_days)):
        folders = [
            folder
            for folder in candidate_folders
            if parse_partition_day(folder) in group
        ]
        df = store.read(table, folders)
        if table.measures:
            df = sum_partials(df, ["day_key", *table.keys], table.measures)
        if group is small_days:
            # Hash partitioning would send several days to the same task and leave other tasks idle.
            position_expr = (
                f"array_position(array({', '.join(map(str, sorted(group)))}), day_key)"
            )
            df = df.repartitionById(len(group), F.expr(f"int({position_expr}) - 1"))
        else:
            salted_df = df.selectExpr(
                "*", f"{0 if table.measures else 'rand(0)'} AS salt"
            )
            df = salted_df.repartitionByRange(
                sum(target_files[day] for day in group),
                "day_key",
                *table.sort_by,
                "salt",
            )
        changes.append(Change(table, df, folders, arranged=True))
    store.commit(changes)
    return days_to_rewrite


def _find_folders_to_skip(store: Store, folders: Iterable[str]) -> list[str]:
    """Select folders, largest first, while each exceeds ``_COMPACTION_SKIP_RATIO`` times the total size of the rest."""
    sizes = {folder: store.byte_count(folder) for folder in folders}
    to_skip, remaining_bytes = [], sum(sizes.values())
    for folder in sorted(sizes, key=sizes.get, reverse=True):
        remaining_bytes -= sizes[folder]
        if sizes[folder] <= _COMPACTION_SKIP_RATIO * remaining_bytes:
            break
        to_skip.append(folder)
    return to_skip


def _build_user_filters(
    users_df: DataFrame,
) -> tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]:
    """Return semi-join and anti-join filters that select and exclude the given users' facts with minimal shuffling.

    A small user list is broadcast. A larger one is joined only with the facts that pass its Bloom filter, which
    costs a second scan of the retained facts but avoids shuffling them.
    """
    users_df = materialize(
        users_df.filter(known("user_id")).select("user_id").distinct()
    )
    lookup_df = broadcast_if_small(users_df)
    select_users = partial(lookup, other=lookup_df, keys=["user_id"], how="semi")
    exclude_users = partial(lookup, other=lookup_df, keys=["user_id"], how="anti")
    is_broadcast = lookup_df is not users_df
    if is_broadcast:
        return select_users, exclude_users
    bloom_df = materialize(
        users_df.groupBy(*exprs(_BLOOM_WORD_EXPR)).agg(
            *exprs(f"bit_or({_BLOOM_MASK_EXPR}) AS bits")
        )
    )

    def apply_bloom_filter(df: DataFrame, is_hit: bool) -> DataFrame:
        joined_df = lookup(
            df.selectExpr("*", _BLOOM_WORD_EXPR),
            bloom_df.hint("broadcast"),
            ["word"],
            "left",
        )
        return joined_df.filter(
            f"coalesce((bits | {_BLOOM_MASK_EXPR}) = bits, false) = {is_hit}"
        ).select(*df.columns)

    def select_users_with_bloom(df: DataFrame) -> DataFrame:
        return select_users(apply_bloom_filter(df, is_hit=True))

    def exclude_users_with_bloom(df: DataFrame) -> DataFrame:
        false_positives_df = exclude_users(apply_bloom_filter(df, is_hit=True)).hint(
            "rebalance", "day_key"
        )
        return union_all([apply_bloom_filter(df, is_hit=False), false_positives_df])

    return select_users_with_bloom, exclude_users_with_bloom
