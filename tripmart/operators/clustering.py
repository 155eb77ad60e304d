"""k-means clustering that converges to stable assignments with no empty clusters."""

import json
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ConvergenceError

MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 1e-12


def k_means(points: DataFrame, features_col: str, k: int, seed: int = 0) -> DataFrame:
    """Cluster on the double array ``features_col``, adding ``cluster`` and ``centre_distance``.

    ``k`` is capped at the number of distinct feature vectors. Each centroid is the mean of its
    cluster, and each point is assigned to its nearest centroid. MLlib may stop early or leave a
    cluster empty, so its centroids are refined until both conditions hold. Only centroids are
    collected to the driver. ``points`` is scanned repeatedly and should be materialized.
    """
    k = points.select(features_col).distinct().limit(k).count()
    if k < 2:
        return points.withColumns({"cluster": F.lit(0), "centre_distance": F.lit(0.0)})

    estimator = KMeans(k=k, seed=seed, tol=0.0, maxIter=MAX_ITERATIONS)
    model = estimator.fit(
        points.select(array_to_vector(features_col).alias("features"))
    )
    return refine_clusters(
        points,
        features_col,
        k,
        [centroid.tolist() for centroid in model.clusterCenters()],
    )


def refine_clusters(
    points: DataFrame, features_col: str, k: int, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Run Lloyd's algorithm, reseeding empty clusters at the point farthest from its centroid."""
    mean = F.array(
        *(F.avg(F.col(features_col)[axis]) for axis in range(len(centroids[0])))
    )
    for _ in range(MAX_ITERATIONS):
        assigned = _assign_clusters(points, features_col, centroids)
        clusters = sorted(
            assigned.groupBy("cluster")
            .agg(
                mean.alias("mean"),
                F.max(F.struct("centre_distance", features_col)).alias("farthest"),
            )
            .collect()
        )
        new_centroids = [cluster["mean"] for cluster in clusters]
        if len(new_centroids) < k:
            new_centroids.append(
                max(cluster["farthest"] for cluster in clusters)[features_col]
            )
        elif max(map(math.dist, new_centroids, centroids)) < CONVERGENCE_TOLERANCE:
            return assigned
        centroids = new_centroids
    raise ConvergenceError(
        f"k-means was still moving after {MAX_ITERATIONS} iterations"
    )


def _assign_clusters(
    points: DataFrame, features_col: str, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    candidates = [
        F.struct(
            _distance(features_col, centroid).alias("centre_distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    nearest = points.withColumn("_nearest", F.array_min(F.array(*candidates)))
    return nearest.select(
        *points.columns, "_nearest.cluster", "_nearest.centre_distance"
    )


def _distance(features_col: str, centroid: Sequence[float]) -> Column:
    centroid_array = F.from_json(F.lit(json.dumps(list(centroid))), "array<double>")
    squared_diffs = F.zip_with(features_col, centroid_array, lambda x, y: (x - y) ** 2)
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
