"""Streaming jobs that replay captured tables in arrival order, restarting the query after each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptally.events import CLICK, PURCHASE, VIEW
from shoptally.operators.rollups import minute_overview
from shoptally.session import scratch_folder
from shoptally.sources.replay import Replay
from shoptally.sources.store import Store
from shoptally.sources.tables import read_table, read_tables
from shoptally.sources.warehouse import ROLLUPS
from shoptally.streaming.alerts import ALERTS, raise_error_alerts
from shoptally.streaming.billing import UNIQUE_PURCHASES, keep_unique_purchases
from shoptally.streaming.matches import click_outcomes, match_clicks
from shoptally.streaming.rollups import (
    maintain_rollups,
    track_late_views,
    view_revisions,
)
from shoptally.streaming.visits import current_visits, track_visits


def maintain_rollups_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Incrementally update the three rollups from the fact streams and return the per-minute overview."""
    views, clicks, purchases = read_tables(
        spark, data_dir, "view_events", "click_events", "purchase_events"
    )
    tables = [
        views.select("event_time", "product_id", "stored_at"),
        clicks.select("event_time", "stored_at"),
        purchases.select("event_time", "quantity", "price_cents", "stored_at"),
    ]

    def start_query(
        views: DataFrame, clicks: DataFrame, purchases: DataFrame, store: Store
    ) -> StreamingQuery:
        return maintain_rollups(
            {VIEW: views, CLICK: clicks, PURCHASE: purchases}, store
        )

    store = _run_with_replay(start_query, tables, "stored_at", deliveries)
    return minute_overview(*map(store.read, ROLLUPS))


def stream_late_views(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Build the view rollup with a count of views that arrived at least ten minutes after their bucket started."""
    views = read_table(spark, data_dir, "view_events").select(
        "event_time", "product_id", "stored_at"
    )
    return view_revisions(
        _run_with_replay(track_late_views, [views], "stored_at", deliveries)
    )


def stream_unique_purchases(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Deduplicate purchase events, regardless of how often or how late they are resent."""
    purchases = read_table(spark, data_dir, "purchase_events")
    return (
        _run_with_replay(keep_unique_purchases, [purchases], "stored_at", deliveries)
        .read(UNIQUE_PURCHASES)
        .drop("day_key")
    )


def stream_click_purchase_matches(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Join each click to purchases made in the following 30 minutes, keeping unmatched clicks."""
    clicks, purchases = read_tables(spark, data_dir, "click_events", "purchase_events")
    common_cols = ["user_id", "product_id", "event_time", "stored_at"]
    tables = [
        clicks.select(*common_cols, "list_position"),
        purchases.select(*common_cols, "order_id", "quantity", "price_cents"),
    ]
    return click_outcomes(
        _run_with_replay(match_clicks, tables, "stored_at", deliveries)
    )


def stream_user_visits(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Sessionize each user's views into visits using a 30-minute inactivity gap."""
    views = read_table(spark, data_dir, "view_events").select(
        "user_id", "event_time", "duration_ms", "stored_at"
    )
    return current_visits(
        _run_with_replay(track_visits, [views], "stored_at", deliveries)
    )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Emit one alert per run of consecutive minutes in which an endpoint's failure rate exceeds 5%."""
    requests = read_table(spark, data_dir, "request_log").select(
        "finished_at", "job", "endpoint", "status"
    )
    return _run_with_replay(
        raise_error_alerts, [requests], "finished_at", deliveries
    ).read(ALERTS)


def _run_with_replay(
    start: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    arrival_col: str,
    deliveries: int,
) -> Store:
    """Replay ``tables`` through a job that takes one stream per table and a store, and return the populated store."""
    spark = tables[0].sparkSession
    store = Store(spark, scratch_folder(spark, "store"))
    Replay.in_parts(tables, arrival_col, deliveries).run(
        lambda *streams: start(*streams, store)
    )
    return store
