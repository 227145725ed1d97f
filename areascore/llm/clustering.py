"""Lloyd's k-means on quantized vectors, implemented with native Spark expressions.

Components are scaled and floored to integers, so all sums are exact and the result is reproducible
on any Spark cluster. Centroids are inlined into each iteration as array literals. An iteration
scans the materialized vectors once and shuffles one row of partial sums per task and cluster,
regardless of cluster size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from areascore.functions.arrays import constant_array
from areascore.runtime.reporting import get_observed_metrics
from areascore.runtime.scratch import materialize

Centroids = Sequence[Sequence[int]]
# Up to this squared norm, the squared distance between two vectors fits in a long.
MAX_SQUARED_NORM = 2.0**60


@dataclass(frozen=True)
class KMeans:
    """Parameters for k-means clustering.

    Attributes:
        n_clusters: Number of initial centroids, capped at the number of vectors.
        dimensions: Required number of components per vector.
        scale: Quantization factor. A component x becomes the integer floor(scale * x).
        iterations: Maximum number of centroid updates.
        seed: Initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    """

    n_clusters: int = 8
    dimensions: int = 64
    scale: int = 1024
    iterations: int = 10
    seed: int = 3

    def __post_init__(self) -> None:
        if min(self.n_clusters, self.dimensions, self.scale) < 1 or self.iterations < 0:
            raise ValueError(
                f"sizes must be positive, and iterations zero or more: {self}"
            )


def cluster_embeddings(embeddings: DataFrame, kmeans: KMeans = KMeans()) -> DataFrame:
    """Fit centroids to all vectors and assign each vector to its nearest centroid.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its per-cluster and overall sums
    ``cluster_inertia`` and ``inertia``, and the ``centroid``. Ties go to the lowest cluster index.

    Rows with a null id are dropped, as are vectors that are null, have the wrong dimension or
    contain a null or non-finite component. Duplicate rows are counted and returned individually,
    and each can become an initial centroid. Other columns are ignored, and empty input gives an
    empty result. Raises ``ValueError`` if the distances or the inertia would overflow.
    """
    vectors = quantize_embeddings(embeddings, kmeans)
    # Empty input has no centroids, but the empty result still needs its schema.
    centroids = fit_centroids(vectors, kmeans) or [[0] * kmeans.dimensions]
    assigned = materialize(assign_clusters(vectors, centroids).drop("vector"))
    distance_sums = dict(
        assigned.groupBy("cluster").agg(F.try_sum("distance")).collect()
    )
    if None in distance_sums.values() or sum(distance_sums.values()) >= 2**63:
        raise ValueError(
            f"the inertia overflows at a scale of {kmeans.scale}; choose a lower one"
        )
    inertias = [distance_sums.get(cluster, 0) for cluster in range(len(centroids))]
    return assigned.withColumns(
        {
            "cluster_inertia": F.get(constant_array(inertias, "bigint"), "cluster"),
            "inertia": F.lit(sum(inertias)).cast("long"),
            "centroid": F.get(constant_array(centroids, "array<bigint>"), "cluster"),
        }
    )


def quantize_embeddings(embeddings: DataFrame, kmeans: KMeans = KMeans()) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of each valid row, materialized for reuse."""
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & (F.size(values) == kmeans.dimensions) & is_finite
    )
    vector = F.transform(values, lambda x: F.floor(x * kmeans.scale)).alias("vector")
    vectors = embeddings.filter(is_valid).select(F.col("vec_id").cast("long"), vector)

    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    observation = Observation()
    materialized = materialize(
        vectors.observe(observation, F.max(squared_norm).alias("largest"))
    )
    if (get_observed_metrics(observation).get("largest") or 0) > MAX_SQUARED_NORM:
        raise ValueError(
            f"distances overflow at a scale of {kmeans.scale}; choose a lower one"
        )
    return materialized


def fit_centroids(vectors: DataFrame, kmeans: KMeans = KMeans()) -> Centroids:
    """Fit centroids to the output of :func:`quantize_embeddings`, stopping early on convergence."""
    sort_key = F.sha2(
        F.concat(F.lit(f"{kmeans.seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = [
        row.vector
        for row in vectors.orderBy(sort_key, "vector").take(kmeans.n_clusters)
    ]
    for _ in range(kmeans.iterations):
        centroids, previous_centroids = _update_centroids(vectors, centroids), centroids
        if centroids == previous_centroids:
            break
    return centroids


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest ``cluster`` and squared ``distance`` to :func:`quantize_embeddings` rows."""
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centroid in enumerate(centroids)
    )
    nearest = vectors.select(
        "vec_id", "vector", F.array_min(F.array(*candidates)).alias("nearest")
    )
    return nearest.select("vec_id", "vector", "nearest.cluster", "nearest.distance")


def _squared_distance(centroid: Sequence[int]) -> Column:
    literal = ", ".join(f"{int(component)}L" for component in centroid)
    differences = f"zip_with(vector, array({literal}), (x, c) -> x - c)"
    return F.expr(f"aggregate({differences}, 0L, (total, d) -> total + d * d)")


def _update_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Recompute each centroid as the floored mean of its vectors; empty clusters are unchanged."""
    if not centroids:
        return centroids
    sums = ", ".join(f"sum(vector[{dim}])" for dim in range(len(centroids[0])))
    clusters = assign_clusters(vectors, centroids).groupBy("cluster")
    updated = list(centroids)
    for cluster, size, totals in clusters.agg(
        F.count("*"), F.expr(f"array({sums})")
    ).collect():
        updated[cluster] = [total // size for total in totals]
    return updated
