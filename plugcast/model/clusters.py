"""K-means clustering of series by their daily demand profile.

Initial centroids are sampled by hashing the series ids, and empty clusters are reinitialized. Unlike
with MLlib's ``KMeans``, the result is therefore independent of partitioning and has no empty clusters.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.functions.draws import uniform_draw
from plugcast.functions.hours import mean_by_hour, sum_raw_usage
from plugcast.schemas import SERIES_KEY

Centroids = list[list[float]]


def day_profiles(series_usage: DataFrame) -> DataFrame:
    """Compute the share of demand by hour of day for each series with positive total demand.

    A series with an infinite reading cannot be normalized and gets a null ``profile``.
    """
    shares_expr = "transform(minutes, part -> part / total)"
    return (
        series_usage.groupBy(*SERIES_KEY)
        .agg(sum_raw_usage().alias("minutes"))
        .withColumn(
            "total", F.expr("aggregate(minutes, 0d, (total, part) -> total + part)")
        )
        .filter("total > 0")
        .selectExpr(
            *SERIES_KEY,
            f"if(total < double('infinity'), {shares_expr}, NULL) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame,
    k: int = 4,
    seed: int = 0,
    tolerance: float = 0.001,
    max_iterations: int = 500,
) -> DataFrame:
    """Add each profile's ``cluster_id`` and its ``distance`` to that cluster's centroid.

    No other centroid is closer by more than ``tolerance``. There are fewer than ``k`` clusters
    only if there are fewer distinct profiles. Each iteration collects only the ``k`` centroids
    to the driver. Rows with a null profile are retained, with a null cluster and distance.
    """
    materialized = materialize(profiles, "profiles")
    profiles = materialized.filter("profile IS NOT NULL")
    null_profiles = materialized.filter("profile IS NULL")
    centroids: Centroids = []
    for _ in range(max_iterations):
        centroids = _add_kmeanspp_centroids(profiles, centroids, k, seed)
        assigned = profiles.withColumn(
            "distances", _centroid_distances(centroids)
        ).selectExpr(
            *profiles.columns,
            "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
        )
        centroid_rows = (
            assigned.groupBy("cluster_id").agg(mean_by_hour("profile")).collect()
        )
        new_centroids = [mean for _, mean in sorted(centroid_rows)]
        shifts = [math.dist(old, new) for old, new in zip(centroids, new_centroids)]
        if (
            len(new_centroids) == len(centroids)
            and 2 * max(shifts, default=0) < tolerance
        ):
            clustered = assigned.withColumn(
                "distance", _centroid_distances(new_centroids)[F.col("cluster_id")]
            )
            return clustered.unionByName(null_profiles, allowMissingColumns=True)
        centroids = new_centroids
    raise RuntimeError(f"the clusters still moved after {max_iterations} passes")


def _centroid_distances(centroids: Centroids) -> Column:
    return F.expr(
        f"""transform(from_json('{centroids}', 'array<array<double>>'), centre -> sqrt(aggregate(
            zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0d, (total, x) -> total + x)))"""
    )


def _add_kmeanspp_centroids(
    profiles: DataFrame, centroids: Centroids, k: int, seed: int
) -> Centroids:
    """Sample centroids up to a total of ``k``, weighted by squared distance to the nearest one (k-means++)."""
    while len(centroids) < k:
        distance = (
            F.array_min(_centroid_distances(centroids)) if centroids else F.lit(1.0)
        )
        exponential_draw = -F.ln(
            uniform_draw(*SERIES_KEY, F.lit(seed), F.lit(len(centroids)))
        )
        candidates = profiles.withColumn("distance", distance).filter("distance > 0")
        sampled_row = candidates.orderBy(
            exponential_draw / F.pow("distance", 2), *SERIES_KEY
        ).first()
        if sampled_row is None:
            break
        centroids = [*centroids, sampled_row.profile]
    return centroids
