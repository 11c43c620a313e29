"""Labels from staff account reviews, and an automation classifier trained on them to score all users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from shoptally.events import EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.models.automation import SIGNAL_RANGES, automation_scores
from shoptally.operators.journeys import union_facts
from shoptally.operators.relational import union_all

_PRODUCT_AGGREGATES = (
    "count(*) AS events",
    "count(duration_ms) AS views",
    "count(list_position) AS clicks",
    "sum(log1p(quantity)) AS bulk",
    "sum(log1p(list_position)) AS depth",
    "sum(log1p(duration_ms)) AS dwell",
    "sum(pow(log1p(duration_ms), 2)) AS squared_dwell",
)
_BEHAVIOUR_AGGREGATES = {
    "products": "count(*)",
    "events_per_product": "avg(events)",
    "favourite_share": "max(events) / sum(events)",
    "click_share": "sum(clicks) / sum(events)",
    "bulk_per_event": "sum(bulk) / sum(events)",
    "mean_depth": "try_divide(sum(depth), sum(clicks))",
    "mean_dwell": "try_divide(sum(dwell), sum(views))",
    "dwell_variance": "try_divide(sum(squared_dwell), sum(views)) - pow(try_divide(sum(dwell), sum(views)), 2)",
}
_FEATURES = ("view_count", *SIGNAL_RANGES, *_BEHAVIOUR_AGGREGATES)


def review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each user's latest non-null review ``verdict``, breaking ties by the highest ``review_id``."""
    latest_verdict = "max(struct(reviewed_at, review_id, looks_automated)).looks_automated AS verdict"
    return (
        reviews.filter("looks_automated IS NOT NULL")
        .groupBy("user_id")
        .agg(*exprs(latest_verdict))
    )


def behaviour_features(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Return each known user's ``features`` and rule-based automation score (``rule_score``)."""
    interactions = (
        union_facts(facts)
        .filter(known("user_id"))
        .groupBy("user_id", "product_id")
        .agg(*exprs(*_PRODUCT_AGGREGATES))
    )
    behaviour_metrics = interactions.groupBy("user_id").agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in _BEHAVIOUR_AGGREGATES.items()))
    )
    features = ", ".join(f"double(zeroifnull({name}))" for name in _FEATURES)
    user_metrics = automation_scores(facts).join(behaviour_metrics, "user_id")
    return user_metrics.selectExpr(
        "user_id", "score AS rule_score", f"array({features}) AS features"
    )


def predict_automation(users: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Predict the ``probability`` that staff would label each user from ``behaviour_features`` as automated.

    A random forest can distinguish several kinds of bot, such as price scrapers and bulk buyers, which no single rule
    can. One synthetic user with all-zero features is added per class, so a model can be fitted before any review exists.
    """
    prior = users.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS verdict", f"array_repeat(0D, {len(_FEATURES)}) AS features"
    )
    examples = union_all([users.join(verdicts, "user_id"), prior]).selectExpr(
        "features", "double(verdict) AS label"
    )
    examples, user_vectors = (
        df.withColumn("features", array_to_vector("features"))
        for df in (examples, users)
    )
    model = RandomForestClassifier(
        numTrees=40, maxDepth=7, minInstancesPerNode=3, seed=0
    ).fit(examples)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(user_vectors).select("user_id", "rule_score", probability)
