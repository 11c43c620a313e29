"""Session-level purchase propensity model, using only view and click features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.operators.relational import union_all

FEATURES = (
    "ln(1 + click_count)",
    "ln(view_count)",
    "click_count / (click_count + view_count)",
    "mean_log_duration",
    "ln(1 + longest_ms)",
)

# Probabilities are clipped by this margin so that they are never exactly 0 or 1.
_MARGIN = 1e-6


def session_features(
    views: DataFrame, clicks: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return ``first_view_at``, ``click_count``, ``features`` and the ``purchased`` label per session with a view."""
    events = union_all(
        [
            views.selectExpr("session_id", "event_time AS viewed_at", "duration_ms"),
            clicks.selectExpr("session_id", "true AS clicked"),
            purchases.selectExpr("session_id", "true AS bought"),
        ]
    )
    return (
        events.filter(known("session_id"))
        .groupBy("session_id")
        .agg(
            *exprs(
                "min(viewed_at) AS first_view_at",
                "count(viewed_at) AS view_count",
                "count(clicked) AS click_count",
                "avg(log1p(duration_ms)) AS mean_log_duration",
                "double(max(duration_ms)) AS longest_ms",
                "count(bought) > 0 AS purchased",
            )
        )
        .filter("view_count > 0")
        .selectExpr(
            "session_id",
            "first_view_at",
            "click_count",
            "purchased",
            f"array({', '.join(FEATURES)}) AS features",
        )
    )


def fit_propensity(sessions: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it.

    One synthetic session with all-zero features is added per class as a prior, which keeps the
    coefficients finite when there are no purchases yet.
    """
    prior = sessions.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS purchased", f"array_repeat(0D, {len(FEATURES)}) AS features"
    )
    examples = union_all([sessions, prior]).select(
        array_to_vector("features").alias("features"),
        *exprs("double(purchased) AS label"),
    )
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples).save(model_path)


def score_propensity(sessions: DataFrame, model_path: str) -> DataFrame:
    """Add each session's purchase ``probability``, as predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        sessions.withColumn("features", array_to_vector("features"))
    )
    return scored.withColumn("odds", vector_to_array("probability")).selectExpr(
        *sessions.drop("features").columns,
        f"least(greatest(odds[1], {_MARGIN}D), 1 - {_MARGIN}D) AS probability",
    )
