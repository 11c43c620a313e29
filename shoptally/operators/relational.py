"""General-purpose relational operators that handle key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.sql import exprs
from shoptally.session import materialize

# Maximum rows sorted together when a key's rows are ordered by a unique integer.
VALUES_PER_CHUNK = 2**18

# Broadcast threshold: tens of megabytes for rows with an ID and a few numeric columns.
BROADCAST_ROWS = 200_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def over(
    keys: Sequence[str], order_by: str | None = None, running: bool = False
) -> str:
    """Build an ``OVER`` clause. ``running`` sets the window frame from the first row to the current row."""
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    frame_clause = " ROWS UNBOUNDED PRECEDING" if running else ""
    return (
        f"OVER (PARTITION BY {', '.join(keys) or 'true'}{order_clause}{frame_clause})"
    )


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that adaptive query execution can split skewed partitions.

    Spark optimizes a skewed join only if both sides come directly from a shuffle. A side that was just
    grouped by the join keys normally skips that shuffle; null-safe keys hash differently and force it.
    """
    key_aliases = {key: f"other_side_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {other_key}" for key, other_key in key_aliases.items()
    )
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(f"{condition} AND ({where})"), how
    )
    return joined.drop(*key_aliases.values())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input is small. Triggers a count; expects narrow, already materialized rows."""
    return rows.hint("broadcast") if rows.count() <= BROADCAST_ROWS else rows


def build_id_mapping(rows: DataFrame, column: str) -> DataFrame:
    """Map each distinct ``id`` in a column to a surrogate key, ``number``. Keys preserve ID order but have gaps.

    Steps that fan out rows can shuffle and break ties on these keys, which are much smaller than the string IDs.
    """
    ids = rows.selectExpr(f"{column} AS id").distinct().orderBy("id")
    return materialize(ids.selectExpr("id", "monotonically_increasing_id() AS number"))


def encode_ids(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """Replace IDs in ``columns`` with surrogate keys from ``build_id_mapping``, dropping rows with unmapped IDs."""
    return _apply_mapping(rows, numbers.select("id", "number"), columns)


def to_ids(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """Map surrogate keys back to their original IDs. This is the inverse of ``encode_ids``."""
    return _apply_mapping(rows, numbers.select("number", "id"), columns)


def split_large_groups(
    rows: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``limit`` rows, and the rest with their group ``size`` (None if empty).

    Groups are counted eagerly, reading only the key column, so that normal-sized groups can use a cheaper plan.
    """
    large_groups = materialize(
        rows.groupBy(key).agg(*exprs("count(*) AS size")).filter(f"size > {limit}")
    )
    if large_groups.isEmpty():
        return rows, None
    large_groups = broadcast_if_small(large_groups)
    return lookup(rows, large_groups, [key], "anti"), lookup(rows, large_groups, [key])


def top_rows(
    rows: DataFrame, measure: str, tie_break: str, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows by ``measure``, overall or per group, with their rank in ``place``.

    In both cases each task applies the limit locally first, so no group is shuffled in full, and the
    global ranking window processes only the remaining ``limit`` rows.
    """
    if not per:
        rows = rows.orderBy(F.desc(measure), tie_break).limit(limit)
    rank_expr = f"row_number() {over(per, f'{measure} DESC, {tie_break}')} AS place"
    return rows.selectExpr("*", rank_expr).filter(f"place <= {limit}")


def top_rows_per_step(
    spans: DataFrame, measure: str, tie_break: str, limit: int
) -> DataFrame:
    """Return the top rows for each ``step``, given rows that are valid from ``first_step`` through ``last_step``.

    Rows with the same span have the same relative order at every step, so they are pruned before the explode.
    """
    candidates = top_rows(
        spans, measure, tie_break, limit, per=["first_step", "last_step"]
    ).drop("place")
    exploded = candidates.selectExpr(
        "*", "explode(sequence(first_step, last_step)) AS step"
    )
    return top_rows(exploded, measure, tie_break, limit, per=["step"])


def repeat_rows(
    rows: DataFrame, count_col: str, number: str | None = None
) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, optionally adding a 1-based index column named by ``number``.

    Copies are generated in chunks to bound the array size, and a row's chunks are distributed across tasks.
    """
    indices_expr = (
        f"sequence(run_start, least(run_start + {VALUES_PER_CHUNK - 1}, {count_col}))"
    )
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1, {count_col}, {VALUES_PER_CHUNK})) AS run_start"
    )
    repartitioned = chunks.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *chunks.columns
    )
    copies = repartitioned.selectExpr("*", f"explode({indices_expr}) AS copy_no").drop(
        count_col, "run_start"
    )
    return (
        copies.withColumnRenamed("copy_no", number)
        if number
        else copies.drop("copy_no")
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk_expr: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add lagged ``previous_<column>`` values and ``is_last``, without sorting all of a key's rows in one task.

    ``chunk_expr`` must be non-decreasing in ``order_by`` order. Each chunk of a key is sorted separately,
    and only its first and last rows share a window partition with those of the key's other chunks.
    """
    chunk_window = over([*keys, "chunk"], order_by)
    lagged = rows.withColumn("chunk", F.expr(chunk_expr)).selectExpr(
        "*",
        f"row_number() {chunk_window} AS chunk_row",
        f"lead(false, 1, true) {chunk_window} AS ends_chunk",
        *(f"lag({column}) {chunk_window} AS previous_{column}" for column in columns),
    )
    with_boundaries = lagged.withColumn(
        "lane", F.expr("IF(chunk_row = 1 OR ends_chunk, NULL, chunk)")
    )
    boundary_window = over([*keys, "lane"], "chunk, chunk_row")
    return with_boundaries.selectExpr(
        *rows.columns,
        *(
            f"IF(chunk_row = 1, lag({column}) {boundary_window}, previous_{column}) AS previous_{column}"
            for column in columns
        ),
        f"ends_chunk AND lead(false, 1, true) {boundary_window} AS is_last",
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order_by: str, chunk_expr: str, value_col: str
) -> DataFrame:
    """Add ``running_total`` and ``grand_total`` of ``value_col``, without sorting all of a key's rows in one task.

    ``chunk_expr`` must be non-decreasing in ``order_by`` order. Each chunk is seeded with a row holding
    the sum of the preceding chunks, and is then accumulated independently.
    """
    chunked = rows.withColumn("chunk", F.expr(chunk_expr))
    chunk_offsets = (
        chunked.groupBy(*keys, "chunk")
        .agg(*exprs(f"sum({value_col}) AS chunk_total"))
        .selectExpr(
            *keys,
            "chunk",
            f"sum(chunk_total) {over(keys, 'chunk', running=True)} - chunk_total AS {value_col}",
            f"sum(chunk_total) {over(keys)} AS carried_total",
        )
    )
    chunk_window = over(
        [*keys, "chunk"], f"carried_total IS NULL, {order_by}", running=True
    )
    return (
        union_all([chunked, chunk_offsets])
        .selectExpr(
            "*",
            f"sum({value_col}) {chunk_window} AS running_total",
            f"max(carried_total) {chunk_window} AS grand_total",
        )
        .filter("carried_total IS NULL")
        .drop("chunk", "carried_total")
    )


def _apply_mapping(
    rows: DataFrame, mapping: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for column in columns:
        joined = lookup(rows, mapping.toDF(column, "translation"), [column])
        rows = joined.withColumn(column, F.col("translation")).drop("translation")
    return rows
