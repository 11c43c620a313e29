"""Parquet table store with atomic multi-table commits.

Spark writes each change to a new folder, ``<table>/write_id=<id>/part_no=0/day_key=<day>``. A versioned
manifest then lists each table's active folders and the loads committed so far. Readers use the latest
manifest, so partial writes are never visible and retried loads are idempotent.
Nothing is overwritten or deleted; ``unused_folders`` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.sql import ddl
from shoptally.functions.times import day_key
from shoptally.session import configure, run_concurrently
from shoptally.sources.files import Folder


@dataclass(frozen=True)
class Table:
    """Schema and physical layout of a stored table.

    ``day_of`` is the timestamp column whose UTC day partitions the table, and ``sort_by`` orders each file.
    Rows with the same key (all columns except ``measures``) are partial aggregates that readers must sum.
    """

    name: str
    columns: dict[str, str] = field(hash=False)
    day_of: str | None = None
    sort_by: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return [column for column in self.columns if column not in self.measures]


class Change(NamedTuple):
    """Rows to add to a table, and the existing folders they replace.

    Set ``arranged`` to skip rebalancing when the rows already have the desired output partitioning. ``part``
    is an integer SQL expression that partitions rows into separate folders, as if they were separate loads.
    """

    table: Table
    rows: DataFrame | None = None
    replaces: Sequence[str] = ()
    arranged: bool = False
    part: str | None = None


class Load(NamedTuple):
    """Idempotency key for a write. ``number`` must be strictly increasing for each writer."""

    writer: str
    number: int = 0


class ConflictError(RuntimeError):
    """A concurrent writer already replaced the same folders. Nothing was committed; retry the job."""


def parse_partition_day(folder: str) -> int:
    """Extract the ``day_key`` value from a partition path."""
    return int(folder.rpartition("day_key=")[2])


class Store:
    """Manages the tables under one root folder.

    Concurrent writers are supported on file systems with atomic folder renames, such as HDFS or a
    local disk. On S3, use a single writer process.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self._root = Folder(spark, root)
        self._last_seen = 0, {"schemas": {}, "folders": {}, "loads": {}}

    def path(self, rel_path: str) -> str:
        """Resolve a path relative to the store root."""
        return f"{self._root.path}/{rel_path}"

    def create(self, *tables: Table) -> None:
        """Create any tables that do not exist, leaving existing tables unchanged."""
        existing = self.table_names()
        self.commit([Change(table) for table in tables if table.name not in existing])

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._latest()[1]["schemas"])

    def has_applied(self, load_id: Load) -> bool:
        """Return whether this load, or a later one from the same writer, has been committed."""
        return _is_load_committed(self._latest()[1], load_id)

    def folders(self, table: Table, days: Container[int] | None = None) -> list[str]:
        """Return the table's active folders, optionally filtered to ``days``."""
        return self.snapshot([table], days)[table]

    def snapshot(
        self, tables: Iterable[Table], days: Container[int] | None = None
    ) -> dict[Table, list[str]]:
        """Return each table's active folders, all as of the same commit."""
        active = self._latest()[1]["folders"]
        return {
            table: [
                folder
                for folder in active.get(table.name, [])
                if days is None or parse_partition_day(folder) in days
            ]
            for table in tables
        }

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, or only the given folders. Later commits do not affect the result."""
        folders = self.folders(table) if folders is None else folders
        columns = table.columns | ({"day_key": "int"} if table.day_of else {})
        if not folders:
            null_exprs = (
                f"cast(NULL AS {sql_type}) AS {name}"
                for name, sql_type in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(f"{ddl(columns)}, write_id string, part_no int")
        return (
            reader.option("basePath", self.path(table.name))
            .parquet(*map(self.path, folders))
            .select(*columns)
        )

    def file_count(self, folder: str) -> int:
        """Count the data files in a folder of a partitioned table."""
        return self._root.file_count(folder)

    def byte_count(self, folder: str) -> int:
        """Return the total size in bytes of the data files in a table folder."""
        return self._root.byte_count(folder)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temp view under its own name, all as of the same commit."""
        for table, folders in self.snapshot(tables).items():
            self.read(table, folders).createOrReplaceTempView(table.name)

    def replace(self, table: Table, df: DataFrame | None) -> None:
        """Replace the table's entire contents with ``df``."""
        self.commit([Change(table, df, self.folders(table))])

    def truncate(self, table: Table) -> None:
        """Remove all rows from a table, preserving its schema and any rollups derived from it."""
        self.replace(table, None)

    def commit(self, changes: Iterable[Change], load_id: Load | None = None) -> bool:
        """Commit all changes atomically. Return False if there are none or the load was already committed."""
        changes = list(changes)
        if not changes or _is_load_committed(self._latest()[1], load_id):
            return False
        new_folders = run_concurrently(self.spark, self._write, changes)
        while True:
            version, manifest = self._latest()
            if _is_load_committed(manifest, load_id):
                return False
            manifest_json = json.dumps(
                _apply_changes(manifest, changes, new_folders, load_id)
            )
            if self._root.create_text(_manifest_name(version + 1), manifest_json):
                return True

    def unused_folders(self, table: Table) -> list[str]:
        """List unreferenced folders: those that were replaced or never committed.

        They are safe to delete once all reads and writes in flight during this call have finished,
        provided that a second call still lists them.
        """
        all_folders = self._folders_in(table, f"{table.name}/write_id=*")
        return [
            self.path(folder)
            for folder in sorted(set(all_folders) - set(self.folders(table)))
        ]

    def _write(self, change: Change) -> list[str]:
        """Write the change's rows to new folders. Rebalancing splits large partitions and coalesces small ones."""
        table = change.table
        if change.rows is None:
            return []
        cast_exprs = [
            f"cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        ]
        write_path = f"{table.name}/write_id={uuid.uuid4().hex}"
        partition_cols = {"part_no": change.part} if change.part else {}
        partition_cols |= {"day_key": day_key(table.day_of)} if table.day_of else {}
        df = change.rows.selectExpr(
            *cast_exprs, *(f"{expr} AS {name}" for name, expr in partition_cols.items())
        )
        if partition_cols and not change.arranged:
            df = df.hint("rebalance", *partition_cols)
        if partition_cols or table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df.write.partitionBy(*partition_cols).parquet(
            self.path(write_path if change.part else f"{write_path}/part_no=0")
        )
        return self._folders_in(table, write_path)

    def _folders_in(self, table: Table, write_path: str) -> list[str]:
        return self._root.glob(
            f"{write_path}/part_no=*" + ("/day_key=*" if table.day_of else "")
        )

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, using exponential search to avoid listing all manifests."""
        cached_version, manifest = self._last_seen
        latest_version, step = cached_version, 1
        while step:
            if self._root.exists(_manifest_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != cached_version:
            manifest = json.loads(self._root.read_text(_manifest_name(latest_version)))
            self._last_seen = latest_version, manifest
        return latest_version, manifest


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}/manifest.json"


def _is_load_committed(manifest: dict, load_id: Load | None) -> bool:
    return (
        load_id is not None
        and manifest["loads"].get(load_id.writer, -1) >= load_id.number
    )


def _apply_changes(
    manifest: dict,
    changes: list[Change],
    new_folders: list[list[str]],
    load_id: Load | None,
) -> dict:
    """Return a new manifest with the changes applied, preserving folders appended by concurrent writers."""
    schemas = dict(manifest["schemas"])
    folders = dict(manifest["folders"])
    for (table, _, replaced, *_), added in zip(changes, new_folders, strict=True):
        if schemas.setdefault(table.name, table.columns) != table.columns:
            raise ValueError(
                f"{table.name} is stored with other columns: {ddl(schemas[table.name])}"
            )
        active = set(folders.get(table.name, []))
        if not active.issuperset(replaced):
            raise ConflictError(f"{table.name} was rewritten by another job")
        folders[table.name] = sorted(active.difference(replaced).union(added))
    loads = manifest["loads"] | ({load_id.writer: load_id.number} if load_id else {})
    return {"schemas": schemas, "folders": folders, "loads": loads}
