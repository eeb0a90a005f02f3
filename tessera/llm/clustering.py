"""K-means clusters of embeddings in whole numbers, so that every run gives the same clusters."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and the embedding as whole numbers floor(scale * x), for every complete vector.

    The numbers are kept as doubles, which are exact up to 2 ** 53 and quick inside array functions.
    Left out are vectors that are null, of another length, or with a null, infinite or NaN component.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    return vectors.where((F.size(x) == dimensions) & finite).select("vec_id", whole.alias("x"))


def _array(numbers: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{n}D' for n in numbers)})")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)


def nearest(x: Column, centroids: list[list[int]]) -> Column:
    """The nearest centroid as a struct (distance, cluster), where distance lacks the vector's own
    squared length, which all centroids share.  Of equally near centroids the smaller number counts."""
    squares = [sum(v * v for v in c) for c in centroids]
    return F.array_min(
        F.array(*[
            F.struct((F.lit(float(s)) - 2 * _dot(x, _array(c))).alias("distance"), F.lit(i).alias("cluster"))
            for i, (c, s) in enumerate(zip(centroids, squares, strict=True))
        ])
    )


def first_centroids(points: DataFrame, clusters: int = CLUSTERS) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; a vector without an id comes after all others."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return [[int(v) for v in r.x] for r in points.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()]


def move_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid moved to the floor of the mean of its vectors; one without vectors stays.

    The vectors are summed column by column, so one row per cluster leaves each task.
    """
    sums = [F.sum(F.get("x", F.lit(i)).cast("bigint")).alias(f"s{i}") for i in range(len(centroids[0]))]
    placed = points.select("x", nearest(F.col("x"), centroids)["cluster"].alias("cluster"))
    moved = list(centroids)
    for cluster, count, *totals in placed.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [t // count for t in totals]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Assign every complete vector (vec_id, embedding) to one of `clusters` clusters.

    Returns vec_id, cluster, distance (squared, in whole numbers), cluster_inertia and inertia (the
    distances summed over the cluster and over all) and centroid_sha256, a hash of the cluster's
    centroid.  A repeated row counts as often as it occurs.  Fewer vectors than clusters give as
    many clusters as vectors, an empty table no rows.  Other columns are ignored.  Distances are
    exact for components up to 2 ** 18 in size.

    Only centroids and one total per cluster reach the driver.
    """
    points = whole_vectors(vectors)
    centroids = first_centroids(points, clusters)
    if not centroids:
        none = {"cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}
        return points.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in none.items()]).where(F.lit(False))
    for _ in range(rounds):
        centroids = move_centroids(points, centroids)
    x = F.col("x")
    placed = points.select("vec_id", nearest(x, centroids).alias("near"), _dot(x, x).alias("square"))
    placed = placed.select("vec_id", F.col("near.cluster").alias("cluster"), (F.col("near.distance") + F.col("square")).cast("bigint").alias("distance"))
    placed = materialize(placed, "clusters")
    totals = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = {i: hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest() for i in totals}

    def of_cluster(values: dict) -> Column:
        return F.create_map(*[F.lit(v) for pair in values.items() for v in pair])[F.col("cluster")]

    return placed.select(
        "*",
        of_cluster(totals).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(totals.values())).cast("bigint").alias("inertia"),
        of_cluster(hashes).alias("centroid_sha256"),
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the embeddings table."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
