"""User segmentation based on views, clicks, purchases and active days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.events import EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import DAY, slot
from shoptally.operators.journeys import union_facts
from shoptally.sources.store import Store, Table

ACTIVITY = ("view_count", "click_count", "purchase_count", "active_days")
SEGMENT_CENTRES = Table(
    "segment_centres", {"segment": "int", "centre": "array<double>"}
)

_COORDINATES = tuple(f"log1p({measure})" for measure in ACTIVITY)


def user_activity(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Count views, clicks, purchase lines and active days for each known user."""
    return (
        union_facts(facts)
        .filter(known("user_id"))
        .groupBy("user_id")
        .agg(
            *exprs(
                *(
                    f"count_if(kind = '{kind}') AS {kind}_count"
                    for kind in ("view", "click", "purchase")
                ),
                f"count(DISTINCT {slot('event_time', DAY)}) AS active_days",
            )
        )
    )


def fit_segments(
    activity: DataFrame, store: Store, num_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means on log-transformed user activity and save the cluster centres, least active first.

    Many users have identical counts, so the model is fitted on distinct points weighted by user count.
    """
    if activity.isEmpty():
        store.truncate(SEGMENT_CENTRES)
        return
    features = array_to_vector(F.array(*exprs(*_COORDINATES)))
    points = (
        activity.groupBy(*ACTIVITY).count().withColumn("features", features).persist()
    )
    try:
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, tol=0.01, solver="row"
        ).fit(points)
    finally:
        points.unpersist()
    centres = F.lit(
        sorted((centre.tolist() for centre in model.clusterCenters()), key=sum)
    )
    one_row = store.spark.range(1, numPartitions=1)
    store.replace(
        SEGMENT_CENTRES,
        one_row.select(F.posexplode(centres).alias("segment", "centre")),
    )


def assign_segments(activity: DataFrame, store: Store) -> DataFrame:
    """Assign each user the ``segment`` of the nearest saved centre, including users not seen in training."""
    distance_structs = ["(double('inf') AS distance, int(NULL) AS segment)"]
    for segment, centre in store.read(SEGMENT_CENTRES).collect():
        squared_diffs = (
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_COORDINATES, centre, strict=True)
        )
        distance_structs.append(
            f"({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"
        )
    return activity.selectExpr(
        "*", f"array_min(array({', '.join(distance_structs)})).segment AS segment"
    )
