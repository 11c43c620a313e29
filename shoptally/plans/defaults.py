"""Default settings and output locations for the built-in jobs."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shoptally.session import scratch_folder
from shoptally.sources.store import Store

# The built-in jobs use a fixed reference time so that their reports are reproducible.
AS_OF = datetime(2025, 3, 17, 12, 0, 30, tzinfo=UTC)
TODAY = AS_OF.replace(hour=0, minute=0, second=0)

LEADERBOARD_SIZE = 20


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder in the cluster's shared folder."""
    return str(output) if output else scratch_folder(spark, "output")


def run_folder(spark: SparkSession, output: str | None) -> str:
    """Return a unique output subfolder for one run's files. Names sort chronologically and earlier runs are kept."""
    return f"{output_folder(spark, output)}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def output_store(spark: SparkSession, output: str | None) -> Store:
    """Return a store rooted at the job's output folder."""
    return Store(spark, output_folder(spark, output))
