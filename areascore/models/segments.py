"""Segment suburbs by k-means clustering on the four pillar scores."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from areascore.functions.arrays import constant_array
from areascore.functions.measures import NEUTRAL_SCORE, strict_row_sum
from areascore.runtime.scratch import materialize
from areascore.stages.pillars import SCORE_COLUMNS

MAX_ITERATIONS = 50
# The fit converges once no centroid moves further than this, in score points.
TOLERANCE = 0.25
MAX_ATTEMPTS = 8


def segment_suburbs(fact: DataFrame, k: int, seed: int) -> tuple[DataFrame, list[Row]]:
    """Return each suburb's ``segment`` and ``centre_distance``, along with the centroids.

    Missing scores are imputed with the neutral score of 50. There are fewer than ``k`` segments
    only if there are fewer than ``k`` distinct score vectors.
    """
    scores = [
        F.coalesce(F.avg(name), F.lit(NEUTRAL_SCORE)).alias(name)
        for name in SCORE_COLUMNS
    ]
    points = materialize(fact.groupBy("suburb_id").agg(*scores))
    n_clusters = points.select(*SCORE_COLUMNS).distinct().limit(k).count()
    # Poor initialization can leave a cluster empty, in which case retry with a new seed.
    for attempt in range(MAX_ATTEMPTS):
        assignments = _assign_clusters(
            points, n_clusters, seed + attempt, init_steps=2 * (attempt + 1)
        )
        centroids = _compute_centroids(assignments)
        if len(centroids) == n_clusters:
            break
    else:
        raise RuntimeError(
            f"k-means found no {n_clusters} segments in {MAX_ATTEMPTS} attempts"
        )

    deltas = (
        F.col(name)
        - F.get(constant_array([row[name] for row in centroids], "double"), "segment")
        for name in SCORE_COLUMNS
    )
    distance = F.sqrt(strict_row_sum(delta**2 for delta in deltas))
    return assignments.withColumn("centre_distance", distance), centroids


def _assign_clusters(
    points: DataFrame, k: int, seed: int, init_steps: int
) -> DataFrame:
    if k < 2:
        return points.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(SCORE_COLUMNS), outputCol="features"
    ).transform(points)
    kmeans = KMeans(
        k=k,
        seed=seed,
        initSteps=init_steps,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _compute_centroids(assignments: DataFrame) -> list[Row]:
    """Return the size and centroid of each segment, sorted by segment."""
    means = [F.avg(name).alias(name) for name in SCORE_COLUMNS]
    return sorted(
        assignments.groupBy("segment").agg(F.count("*").alias("size"), *means).collect()
    )
