"""Clustering of vectors around centroids in whole numbers, so that every run agrees to the bit.

Distances and sums are column expressions on the vectors. The driver only holds the centroids, and
each round sends it one row for each of them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.corpus import saved, table

# Scaled components stay below this, so that a squared distance of 64 of them fits in 64 bits.
LARGEST = 2**27


def scaled_vectors(rows: DataFrame, size: int = 64, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Null vectors, those of another length than ``size`` and those with null or non-finite
    components are left out, and so are any whose scaled components reach ``LARGEST``."""
    small = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST - 1)
    return (rows.where((F.size("embedding") == size) & F.forall("embedding", small))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 together with ``seed``, in that order.
    Fewer vectors give fewer centroids; an id that repeats gives one for each of its rows."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [r.vector for r in vectors.select("vector", place.alias("place")).orderBy("place", "vector").limit(clusters).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """Struct (distance, cluster) of the nearest centroid of ``vector``: squared Euclidean
    distance, ties to the smaller number."""
    literal = ", ".join(f"array({', '.join(f'{x}L' for x in c)})" for c in centroids)
    apart = "aggregate(zip_with(vector, c, (x, y) -> (x - y) * (x - y)), 0L, (total, d) -> total + d)"
    return F.expr(f"array_min(transform(array({literal}), (c, i) -> struct({apart} AS distance, i AS cluster)))")


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the rounded-down mean of the vectors nearest to it; one without any stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = vectors.select("vector", nearest(centroids).alias("near")).groupBy("near.cluster").agg(F.count("*").alias("n"), *sums).collect()
    after = list(centroids)
    for cluster, n, *total in found:
        after[cluster] = [s // n for s in total]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every row of ``vectors``.

    After ``rounds`` rounds of assigning and moving, vectors are assigned once more. The
    inertias are sums of distances, null where they exceed 64 bits. Equal vectors share a cluster."""
    centroids = starting_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    placed = saved(vectors.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), "centroids")
    spread = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38)")).alias("total")).collect()
    fits = lambda total: int(total) if total < 2**63 else None
    rows = [(r.cluster, fits(r.total), fits(sum(s.total for s in spread)), hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest())
            for r in spread]
    # One row for each centroid.
    described = placed.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return cluster_vectors(saved(scaled_vectors(table(spark, root, "embeddings")), "centroids"))
