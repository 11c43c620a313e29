"""Exactly-once streaming writes to the store."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptally.sources.store import Change, Load, Store


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, such as ``"10 seconds"``, or ``availableNow`` if unset."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.start(checkpointLocation=checkpoint)


def checkpoint_of(store: Store, job: str) -> str:
    """Return a job's checkpoint location, which is inside the store so that the two always move together."""
    return store.path(f"_checkpoints/{job}")


def commit_batches(
    stream: DataFrame,
    store: Store,
    job: str,
    build_changes: Callable[..., Iterable[Change]],
    every: str | None = None,
    after_commit: Callable[[Load], None] | None = None,
    output_mode: str = "append",
    count_by: Sequence[str] = (),
) -> StreamingQuery:
    """Commit each micro-batch's changes idempotently, keyed by query ID and batch ID.

    Spark replays a batch that was written but not yet checkpointed; the store then skips it.
    ``after_commit`` also runs on replays, since the query may have stopped just before calling it.

    ``build_changes`` receives the batch. If ``count_by`` is set, it also receives the batch's row counts grouped
    by those columns, as rows with a ``count`` field. The columns must have low cardinality.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = Load(
            f"{job}-{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
            batch_id,
        )
        batch.persist()
        try:
            # Counting materializes the cache shared by all writes, and advances streaming state even on a replay.
            counts = batch.groupBy(*count_by).count().collect()
            if any(row["count"] for row in counts) and not store.has_applied(load_id):
                store.commit(
                    build_changes(batch, counts) if count_by else build_changes(batch),
                    load_id,
                )
        finally:
            batch.unpersist()
        if after_commit:
            after_commit(load_id)

    return start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        checkpoint_of(store, job),
        every,
    )
