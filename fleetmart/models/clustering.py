"""Deterministic k-means for vectors of percentages, independent of how rows are partitioned.

Centroids are initialized with k-means++ (Arthur and Vassilvitskii, SODA 2007), sampling by a hash
of each row's id instead of its position, and means use exact summation. Several runs share each
pass over the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from fleetmart.functions.numbers import deterministic_mean

Centroids = Sequence[Sequence[float]]

NUM_RUNS = 4
MAX_ITERATIONS = 300
# A run has converged when at most this fraction of rows is reassigned in an iteration.
CONVERGENCE_TOLERANCE = 0.002


def k_means(
    df: DataFrame, id_col: str, vector_col: str, num_clusters: int
) -> Centroids:
    """Return the centroids of the run with the lowest within-cluster sum of squares.

    Fewer than ``num_clusters`` centroids are returned if there are too few distinct vectors.
    """
    points = df.select(
        col(id_col).alias("id"),
        col(vector_col).alias("point"),
        explode(sequence(lit(0), lit(NUM_RUNS - 1))).alias("run"),
    )
    prev_centroids, centroids = [[]] * NUM_RUNS, _init_centroids(points, num_clusters)
    if not centroids[0]:
        return []
    means = [
        deterministic_mean(col("point")[dim]) for dim in range(len(centroids[0][0]))
    ]
    agg_exprs = [
        array(*means).alias("mean"),
        F.sum(col("now.square").cast("decimal(28,9)")).alias("cost"),
        (count_if(~col("now.cluster").eqNullSafe(col("before.cluster")))).alias(
            "moved"
        ),
        count("*").alias("size"),
    ]
    for _ in range(MAX_ITERATIONS):
        assignments = points.withColumns(
            {
                "now": _nearest_in_run(centroids),
                "before": _nearest_in_run(prev_centroids),
            }
        )
        cluster_stats = sorted(
            assignments.groupBy("run", "now.cluster").agg(*agg_exprs).collect()
        )
        runs = [
            [cluster for cluster in cluster_stats if cluster.run == run]
            for run in range(NUM_RUNS)
        ]
        prev_centroids, centroids = centroids, [
            [cluster.mean for cluster in run] for run in runs
        ]
        if all(
            sum(cluster.moved - CONVERGENCE_TOLERANCE * cluster.size for cluster in run)
            <= 0
            for run in runs
        ):
            break
    costs = [sum(cluster.cost for cluster in run) for run in runs]
    return centroids[costs.index(min(costs))]


def nearest_centroid(point: Column, centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to ``point``. Ties go to the lowest index."""
    return _nearest(point, _nested_literal(centroids, "array<array<double>>"))[
        "cluster"
    ]


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Choose the initial centroids for each run with k-means++.

    Taking the minimum of ``-log(uniform) / weight`` samples a row with probability proportional to
    its weight.
    """
    centroids = [[] for _ in range(NUM_RUNS)]
    for cluster_idx in range(num_clusters):
        uniform = (
            shiftrightunsigned(xxhash64("id", "run", lit(cluster_idx)), 11) + 1
        ) / 2**53
        weighted = points.withColumn(
            "weight", coalesce(_nearest_in_run(centroids)["square"], lit(1.0))
        )
        sampled_point = F.min(struct(-log(uniform) / col("weight"), "point"))["point"]
        for run, point in (
            weighted.filter("weight > 0").groupBy("run").agg(sampled_point).collect()
        ):
            centroids[run].append(point)
    return centroids


def _nearest_in_run(centroids_by_run: Sequence[Centroids]) -> Column:
    return _nearest(
        col("point"),
        _nested_literal(centroids_by_run, "array<array<array<double>>>")[col("run")],
    )


def _nearest(point: Column, centroids: Column) -> Column:
    def build_distance_struct(centroid: Column, cluster_idx: Column) -> Column:
        return struct(
            squared_distance(point, centroid).alias("square"),
            cluster_idx.alias("cluster"),
        )

    return array_min(transform(centroids, build_distance_struct))


def _nested_literal(values: Sequence, data_type: str) -> Column:
    """Encode nested lists as one JSON literal, which is much faster to build than one per value."""
    return from_json(lit(json.dumps(values)), data_type)
