"""Backfill archived requests directly into the store, bypassing the log."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from shoptally.events import KINDS
from shoptally.operators.records import events_as_facts
from shoptally.operators.requests import check_requests
from shoptally.sources.archive import stream_archive
from shoptally.sources.files import Folder
from shoptally.sources.store import Change, Store, Table
from shoptally.sources.warehouse import build_fact_changes, build_rollup_changes
from shoptally.streaming.batches import commit_batches

REJECTED_REQUESTS = Table(
    "rejected_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        **dict.fromkeys(("url_path", "body", "reason", "faults"), "string"),
    },
    day_of="received_at",
)


def backfill(archive_path: str, store: Store) -> None:
    """Load an archive's valid requests as facts and rollup rows, and quarantine the invalid ones.

    The archive is processed in bounded, checkpointed batches, so a rerun loads only unprocessed or
    newly added files. The path is normalized, so equivalent paths share a checkpoint.
    """
    archive_path = Folder(store.spark, archive_path).qualified_path
    validated = check_requests(stream_archive(store.spark, archive_path)).selectExpr(
        "* EXCEPT (body)", "IF(reason IS NULL, NULL, body) AS body"
    )

    def build_changes(batch: DataFrame) -> list[Change]:
        facts = {
            kind: events_as_facts(batch, kind, "received_at AS stored_at")
            for kind in KINDS
        }
        quarantine_change = Change(
            REJECTED_REQUESTS, batch.filter("reason IS NOT NULL")
        )
        return [
            *build_fact_changes(facts),
            *build_rollup_changes(facts),
            quarantine_change,
        ]

    job = f"backfill-{hashlib.sha256(archive_path.encode()).hexdigest()[:16]}"
    commit_batches(validated, store, job, build_changes).awaitTermination()
