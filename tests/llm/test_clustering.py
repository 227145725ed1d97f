import math
import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from areascore.llm.clustering import (
    KMeans,
    assign_clusters,
    cluster_embeddings,
    quantize_embeddings,
)
from areascore.llm.queries import embedding_clusters
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_local_df, physical_plan, sample_dir


def embeddings(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    internal_columns = ["vector", "nearest", "cluster", "distance", "centroid"]
    return with_conflicting_columns(
        df.withColumns(dict.fromkeys(internal_columns, df.vec_id))
    )


def reference_kmeans(rows, kmeans):
    vectors = [
        (vec_id, [math.floor(kmeans.scale * x) for x in values])
        for vec_id, values in rows
        if vec_id is not None
        and len(values or []) == kmeans.dimensions
        and all(x is not None and math.isfinite(x) for x in values)
    ]
    sorted_by_hash = sorted(
        (sha256(f"{kmeans.seed}:{vec_id}".encode()).hexdigest(), v)
        for vec_id, v in vectors
    )
    centroids = [vector for _, vector in sorted_by_hash[: kmeans.n_clusters]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(kmeans.iterations):
        labels = [find_nearest_centroid(vector)[0] for _, vector in vectors]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ]
    inertias = [
        sum(d for _, label, d in assignments if label == n)
        for n in range(len(centroids))
    ]
    return [
        (*row, inertias[row[1]], sum(inertias), centroids[row[1]])
        for row in assignments
    ]


@pytest.mark.parametrize("iterations", [0, 3])
def test_matches_reference_with_invalid_tied_and_duplicate_vectors(spark, iterations):
    rng = random.Random(1)
    rows = [
        (n, [rng.choice([-1.3, -0.5, 0.0, 0.5]) for _ in range(3)])
        for n in range(-20, 100)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        *([0.0, x, 0.0] for x in (None, math.nan, -math.inf)),
    ]
    rows += [
        *rows[:60],
        *enumerate(invalid_vectors, 200),
        (None, [9.0] * 3),
        (5, [7.0] * 3),
    ]
    kmeans = KMeans(n_clusters=6, dimensions=3, scale=2, iterations=iterations)
    assert_rows_equal(
        cluster_embeddings(embeddings(spark, rows), kmeans),
        reference_kmeans(rows, kmeans),
    )


def test_centroid_mean_is_floored_not_truncated(spark):
    rows = [(1, [-1.0]), (2, [-2.0])]
    clustered = cluster_embeddings(
        embeddings(spark, rows), KMeans(1, dimensions=1, scale=1)
    )
    assert_rows_equal(clustered, [(1, 0, 1, 1, 1, [-2]), (2, 0, 0, 1, 1, [-2])])


def test_handles_fewer_vectors_than_clusters_when_all_identical(spark):
    clustered = cluster_embeddings(
        embeddings(spark, [(1, [0.5]), (2, [0.5])]), KMeans(8, 1)
    )
    assert_rows_equal(clustered, [(1, 0, 0, 0, 0, [512]), (2, 0, 0, 0, 0, [512])])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    assert cluster_embeddings(embeddings(spark, rows)).collect() == []


def test_raises_on_distance_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        cluster_embeddings(
            embeddings(spark, [(1, [1e30]), (2, [0.0])]), KMeans(dimensions=1)
        )


def test_assignment_is_computed_once_without_python_udfs_or_shuffle(spark):
    vectors = quantize_embeddings(embeddings(spark, [(1, [0.5])]), KMeans(dimensions=1))
    plan = physical_plan(assign_clusters(vectors, [[1], [2]]))
    assert plan.count("array_min") == 1 and plan.count("zip_with") == 2
    assert "Python" not in plan and "Exchange" not in plan


def test_matches_reference_on_sample_data(spark):
    table = pq.read_table(f"{sample_dir('sf0.01')}/embeddings.parquet").to_pydict()
    expected = [
        (*row, sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for *row, centroid in reference_kmeans(
            zip(table["vec_id"], table["embedding"]), KMeans()
        )
    ]
    assert_rows_equal(embedding_clusters(spark, sample_dir("sf0.01")), expected)
