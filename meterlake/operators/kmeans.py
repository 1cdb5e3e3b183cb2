"""Lloyd's k-means with caller-supplied initial cluster assignments.

MLlib's k-means initializes randomly and stops when the centroids barely move. This implementation
only ever improves on its initial assignment, and uses a per-point convergence criterion.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterlake.workspace import materialize


def k_means(
    points_df: DataFrame,
    features_col: str,
    dimensions: int,
    initial_assignments: Sequence[Column],
    k: int,
    tolerance: float,
) -> DataFrame:
    """Add each point's ``cluster`` and its squared ``distance`` to that cluster's centroid.

    Each of ``initial_assignments`` labels the points from 0 to ``k`` - 1, and the one with the
    lowest within-cluster sum of squares is refined. In the result, no other centroid is closer to
    a point by more than ``tolerance``. Each iteration is one aggregation that collects only ``k``
    rows.
    """
    points_df = materialize(points_df)
    coordinates = [F.col(features_col)[index] for index in range(dimensions)]
    mean = F.array(*map(F.avg, coordinates)).alias("mean")
    inertia = (F.count("*") * sum(map(F.var_pop, coordinates))).alias("scatter")

    def distances_to(centroids: list) -> Column:
        def squared_distance(centroid: Column) -> Column:
            squared_diffs = F.zip_with(
                features_col, centroid, lambda a, b: (a - b) * (a - b)
            )
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        centroid_array = F.from_json(
            F.lit(json.dumps(centroids)), "array<array<double>>"
        )
        return F.transform(centroid_array, squared_distance)

    initial_stats = [
        points_df.groupBy(assignment.alias("cluster")).agg(mean, inertia).collect()
        for assignment in initial_assignments
    ]
    best_index = min(
        range(len(initial_assignments)),
        key=lambda index: sum(row.scatter for row in initial_stats[index]),
    )
    cluster, centroids = initial_assignments[best_index], _compute_centroids(
        initial_stats[best_index], k
    )

    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    max_gain = F.max(F.col("distance") - F.array_min("distances")).alias("gain")
    while True:
        distances_df = points_df.withColumns(
            {"cluster": cluster, "distances": distances_to(centroids)}
        )
        distances_df = distances_df.withColumn(
            "distance", F.get("distances", "cluster")
        )
        if None in centroids:
            outlier = distances_df.orderBy(F.desc("distance"), features_col).first()
            if (
                outlier is not None
                and outlier.distance > tolerance
                and outlier[features_col] not in centroids
            ):
                centroids[centroids.index(None)] = outlier[features_col]
                continue
        cluster_stats = (
            distances_df.groupBy(nearest_cluster.alias("cluster"))
            .agg(mean, max_gain)
            .collect()
        )
        if not any(row.gain > tolerance for row in cluster_stats):
            return distances_df.drop("distances")
        distances = distances_to(centroids)
        cluster = F.array_position(distances, F.array_min(distances)).cast("int") - 1
        centroids = _compute_centroids(cluster_stats, k)


def _compute_centroids(cluster_stats: list[Row], k: int) -> list:
    """Return each centroid, or None for an empty cluster, which the farthest point may reseed."""
    means = {row.cluster: row.mean for row in cluster_stats}
    return [means.get(index) for index in range(k)]
