"""Shop event analytics on Spark: ingestion, storage, rollups, rankings and service monitoring."""

__version__ = "0.1.0"
