"""Model training and scoring jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.times import timestamp_literal
from shoptally.models import (
    automation,
    embeddings,
    forecast,
    propensity,
    recommendations,
    reviews,
    segments,
)
from shoptally.plans.defaults import TODAY, output_store, run_folder
from shoptally.session import materialize
from shoptally.sources.store import Table
from shoptally.sources.tables import (
    read_facts,
    read_facts_from_both_gateways,
    read_table,
    read_tables,
)

# The most recent days are held out of training for model evaluation.
TRAIN_UNTIL = TODAY - timedelta(days=3)

RECOMMENDATIONS = Table(
    "recommendations",
    {"user_id": "string", "place": "int", "product_id": "string", "score": "double"},
    sort_by=("user_id", "place"),
)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Fit and save a purchase propensity model on sessions before ``train_until``, then score the held-out sessions."""
    facts = read_tables(
        spark, data_dir, "view_events", "click_events", "purchase_events"
    )
    sessions_df = materialize(propensity.session_features(*facts))
    is_training = f"first_view_at < {timestamp_literal(train_until)}"
    model_path = run_folder(spark, output)
    propensity.fit_propensity(sessions_df.filter(is_training), model_path)
    return propensity.score_propensity(
        sessions_df.filter(f"NOT {is_training}"), model_path
    ).drop("first_view_at")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Write ten recommendations per user, excluding products they interacted with in the training data."""
    facts = read_facts(spark, data_dir)
    training_facts = {
        kind: df.filter(f"event_time < {timestamp_literal(train_until)}")
        for kind, df in facts.items()
    }
    store = output_store(spark, output)
    store.replace(RECOMMENDATIONS, recommendations.recommend_products(training_facts))
    return store.read(RECOMMENDATIONS)


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into five segments and save the centroids for assigning new users."""
    activity_df = materialize(segments.user_activity(read_facts(spark, data_dir)))
    store = output_store(spark, output)
    segments.fit_segments(activity_df, store)
    return segments.assign_segments(activity_df, store)


def hourly_view_forecast(
    spark: SparkSession,
    data_dir: str,
    day: datetime = TODAY - timedelta(days=1),
    history_days: int = 13,
) -> DataFrame:
    """Forecast a day's hourly views per client type from the preceding days and return them with the actuals."""
    return forecast.forecast_hourly_views(
        read_table(spark, data_dir, "view_events"), day, history_days
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each product, for use in similarity search and as model features."""
    return embeddings.product_embeddings(read_table(spark, data_dir, "view_events"))


def automated_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's automation score and the behavioural features it is based on."""
    return automation.automation_scores(read_facts(spark, data_dir))


def learned_automation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewer labels and predict each user's automation probability; 20% of users are ``held_out``."""
    features_df = materialize(
        reviews.behaviour_features(read_facts_from_both_gateways(spark, data_dir))
    )
    labels_df = reviews.review_verdicts(read_table(spark, data_dir, "visitor_reviews"))
    is_held_out = "crc32(user_id) % 5 = 0"
    scored_df = reviews.predict_automation(
        features_df, labels_df.filter(f"NOT {is_held_out}")
    )
    return scored_df.join(labels_df, "user_id", "left").selectExpr(
        "*", f"{is_held_out} AS held_out"
    )
