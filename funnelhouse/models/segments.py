"""Behavioural visitor segmentation using weighted k-means.

Visitors with identical counts are aggregated into one weighted point, reducing billions of rows to a small table.
MLlib's k-means ignores weights during initialisation, so it wastes centroids on rare bots, and its Python API
does not accept initial centroids. Here each k-means++ step and Lloyd iteration is a single aggregation over all
points, shared by several independent restarts.
"""

import json
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import (
    CHECKOUT,
    LEAD_FORM,
    PAGE_VIEW,
    PURCHASE,
    SESSION_START,
    VISITOR_ID,
    has_visitor,
    has_event_name,
)
from funnelhouse.session import materialise

# Column -> the event that it counts.
EVENT_COUNT_COLUMNS = {
    "sessions": SESSION_START,
    "page_views": PAGE_VIEW,
    "lead_forms": LEAD_FORM,
    "checkouts": CHECKOUT,
    "purchases": PURCHASE,
}

NUM_RESTARTS = 4
MAX_ITERATIONS = 100

# A restart has converged once no centroid moves more than this along any axis.
CONVERGENCE_TOLERANCE = 0.01

Centroids = list[list[float]]


def segment_visitors(
    events: DataFrame, k: int = 6, seed: int = 0, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each visitor's event counts and ``segment``. Segments are numbered from least to most active."""
    counts = [
        F.count_if(has_event_name(event)).alias(name)
        for name, event in EVENT_COUNT_COLUMNS.items()
    ]
    visitors = materialise(
        events.filter(has_visitor()).groupBy(VISITOR_ID).agg(*counts), "visitor-counts"
    )
    features = visitors.withColumn("point", F.array(*map(F.log1p, EVENT_COUNT_COLUMNS)))
    points = materialise(features.groupBy("point").count(), "visitor-points")
    centroids = sorted(fit_centroids(points, k, seed, max_passes), key=sum)
    return _with_nearest_centroid(features, [centroids]).select(
        *visitors.columns, "segment"
    )


def fit_centroids(
    points: DataFrame, k: int, seed: int = 0, max_passes: int = MAX_ITERATIONS
) -> Centroids:
    """Return the best restart's centroids for distinct ``point``s weighted by ``count``. Warn if not converged."""
    restarts = _init_centroids(points, k, seed)
    if not restarts[0]:
        return []
    axes = range(len(restarts[0][0]))
    mean = F.array(
        *(
            F.round(F.sum(F.col("point")[axis] * F.col("count")) / F.sum("count"), 9)
            for axis in axes
        )
    )
    cost = F.round(F.sum(F.col("distance") * F.col("count")), 6)
    for _ in range(max_passes):
        previous, restarts, costs = (
            restarts,
            [[] for _ in restarts],
            np.zeros(NUM_RESTARTS),
        )
        cluster_stats = (
            _with_nearest_centroid(points, previous)
            .groupBy("attempt", "segment")
            .agg(mean, cost)
        )
        # Empty clusters are dropped.
        for restart, _, centroid, cluster_cost in sorted(cluster_stats.collect()):
            restarts[restart].append(centroid)
            costs[restart] += cluster_cost
        new = restarts[costs.argmin()]
        old = previous[costs.argmin()]
        if len(new) == len(old) and np.allclose(
            new, old, rtol=0, atol=CONVERGENCE_TOLERANCE
        ):
            return new
    warnings.warn(
        f"the segments had not settled after {max_passes} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return new


def _init_centroids(points: DataFrame, k: int, seed: int) -> list[Centroids]:
    """Run k-means++, sampling from all points by weight times squared distance using exponential random keys."""
    restarts: list[Centroids] = [[] for _ in range(NUM_RESTARTS)]
    for step in range(k):
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(step), "attempt", "point"), F.lit(2**52)
            )
            + 1
        ) / 2**52
        rate = F.col("count") * F.coalesce("distance", F.lit(1.0))
        candidates = _with_nearest_centroid(points, restarts).filter(rate > 0)
        for restart, point in (
            candidates.groupBy("attempt")
            .agg(F.min_by("point", -F.log(uniform) / rate))
            .collect()
        ):
            restarts[restart].append(point)
    return restarts


def _with_nearest_centroid(points: DataFrame, restarts: list[Centroids]) -> DataFrame:
    """Return the nearest centroid (``segment``) and its squared ``distance`` per point and restart (``attempt``)."""

    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with("point", centroid, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    all_centroids = F.from_json(
        F.lit(json.dumps(restarts)), "array<array<array<double>>>"
    )
    distances = F.transform(
        all_centroids, lambda centroids: F.transform(centroids, squared_distance)
    )
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return points.select(
        "*", F.posexplode(distances).alias("attempt", "distances")
    ).withColumns(
        {"segment": nearest.cast("int"), "distance": F.array_min("distances")}
    )
