"""K-means on sparse vectors of any dimensionality, built from joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cartlens.operators.joins import lookup_join
from cartlens.workspace import cached, stage

_MAX_MISASSIGNED_FRACTION = 0.01
# Sum in fixed point (multiples of 2**-50) so that equal vectors get equal distances regardless of row order.
_FIXED_POINT_SCALE = 2**50


def sparse_k_means(vectors: DataFrame, k: int) -> DataFrame:
    """Return each ``point``'s ``cluster`` and its squared ``distance`` to that cluster's centroid.

    ``vectors`` has one row per non-zero ``value``, keyed by ``point`` and ``axis``; each vector's norm must be at
    most 1. Centroids are also stored as a DataFrame, so neither is densified or collected. After k-means++
    initialisation, Lloyd iterations run until at most 1% of the points are closer to another cluster's centroid.
    """
    with cached(vectors):
        assignments = _init_k_means_plus_plus(vectors, k)
        while sizes := dict(assignments.groupBy("cluster").count().collect()):
            centroid_cols = (
                expr(f"sum(if(cluster = {n}, value, 0)) / {sizes[n]} AS `{n}`")
                for n in sorted(sizes)
            )
            assigned_vectors = lookup_join(vectors, assignments, ["point"])
            distances = _centroid_distances(
                assigned_vectors,
                assigned_vectors.groupBy("axis").agg(*centroid_cols),
                "cluster",
            )
            distances = stage(
                distances.withColumn("distance", col("distances")[col("cluster")]),
                "clusters",
            )
            if distances.where(
                "distance > least_distance + 1e-12"
            ).count() <= _MAX_MISASSIGNED_FRACTION * sum(sizes.values()):
                return distances.select("point", "cluster", "distance")
            assignments = distances.selectExpr("point", "nearest AS cluster")
    return assignments.withColumn("distance", lit(0.0))


def _init_k_means_plus_plus(vectors: DataFrame, k: int) -> DataFrame:
    """Assign points to initial seeds, each sampled in proportion to its squared distance from the earlier seeds."""
    distances = vectors.selectExpr("point", "0 AS nearest", "1D AS least_distance")
    sampling_key = expr(
        "-ln((pmod(xxhash64(point), 4294967296) + 1) / 4294967297) / least_distance"
    )
    seeds = []
    while len(seeds) < k and (
        seed := distances.where("least_distance > 1e-12").orderBy(sampling_key).first()
    ):
        seeds.append(seed.point)
        seed_values = (when(col("point") == point, col("value")) for point in seeds)
        cols = (F.sum(values).alias(str(n)) for n, values in enumerate(seed_values))
        distances = _centroid_distances(
            vectors, vectors.where(col("point").isin(seeds)).groupBy("axis").agg(*cols)
        )
    return stage(distances.selectExpr("point", "nearest AS cluster"), "clusters")


def _centroid_distances(
    vectors: DataFrame, centroids: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute each point's squared ``distances`` to all centroids and find the ``nearest`` one.

    ``centroids`` has an ``axis`` column followed by one numbered column per centroid. The identity
    |x - c|^2 = |c|^2 + sum(x * (x - 2c)) limits the sum to the point's non-zero dimensions.
    """
    centroids = stage(centroids.fillna(0, centroids.columns[1:]), "centres")
    cluster_ids = centroids.columns[1:]
    squared_norms = centroids.selectExpr(
        *(f"sum(`{n}` * `{n}`)" for n in cluster_ids)
    ).first()
    distance_entries = (
        f"{n}, greatest({squared_norm!r}D + sum(bigint(value * (value - 2 * `{n}`) * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}, 0D)"
        for n, squared_norm in zip(cluster_ids, squared_norms)
    )
    nearest = "array_min(transform(map_entries(distances), e -> struct(e.value AS least_distance, e.key AS nearest)))"
    return (
        lookup_join(vectors, centroids, ["axis"], "left")
        .fillna(0, cluster_ids)
        .groupBy("point", *passthrough_cols)
        .agg(expr(f"map({', '.join(distance_entries)}) AS distances"))
        .selectExpr("*", f"{nearest} AS best")
        .select("point", *passthrough_cols, "distances", "best.*")
    )
