"""Replay stored rows as streams in their original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.times import EPOCH, timestamp_literal
from shoptally.operators.relational import union_all
from shoptally.session import run_concurrently, scratch_folder
from shoptally.sources.files import Folder, file_stream


class Replay:
    """Splits tables into batches at arrival-time boundaries. A batch is visible to ``streams`` once delivered."""

    def __init__(
        self, dfs: Sequence[DataFrame], arrival_col: str, boundaries: Sequence[datetime]
    ):
        spark = dfs[0].sparkSession
        self._folder = Folder(spark, scratch_folder(spark, "replay"))
        self._waiting = list(range(len(boundaries) + 1))
        batch_id_expr = " + ".join(
            [
                "0",
                *(
                    f"int({arrival_col} >= {timestamp_literal(ts)})"
                    for ts in boundaries
                ),
            ]
        )

        def stage_table(table_index: int) -> DataFrame:
            df = dfs[table_index].selectExpr("*", f"{batch_id_expr} AS delivery")
            df.write.partitionBy("delivery").parquet(
                f"{self._folder.path}/waiting/{table_index}"
            )
            self._folder.make(f"delivered/{table_index}")
            reader = file_stream(spark, dfs[table_index].schema)
            return reader.parquet(
                f"{self._folder.path}/delivered/{table_index}", recursiveFileLookup=True
            )

        self.streams = run_concurrently(spark, stage_table, range(len(dfs)))

    @classmethod
    def in_parts(
        cls, dfs: Sequence[DataFrame], arrival_col: str, num_batches: int
    ) -> Replay:
        """Create a replay whose batches have roughly equal numbers of distinct arrival times."""
        times_df = union_all(
            df.selectExpr(f"unix_micros({arrival_col}) AS micros") for df in dfs
        ).distinct()
        quantiles = times_df.approxQuantile(
            "micros", [i / num_batches for i in range(1, num_batches)], 0.001
        )
        return cls(
            dfs,
            arrival_col,
            [EPOCH + timedelta(microseconds=int(micros) + 1) for micros in quantiles],
        )

    def deliver(self) -> None:
        """Move each table's next batch into its stream's input folder."""
        batch_id = self._waiting.pop(0)
        for table_index in range(len(self.streams)):
            staged_path = f"waiting/{table_index}/delivery={batch_id}"
            if self._folder.exists(staged_path):
                self._folder.move(staged_path, f"delivered/{table_index}/{batch_id}")

    def run(self, start_query: Callable[..., StreamingQuery]) -> None:
        """Deliver the remaining batches one at a time, running the streaming query to completion after each."""
        while self._waiting:
            self.deliver()
            start_query(*self.streams).awaitTermination()
