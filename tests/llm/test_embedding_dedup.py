import math
from collections import Counter

import numpy as np
import pytest

from areascore.llm import embedding_dedup
from areascore.llm.embedding_dedup import (
    Calibration,
    count_collisions,
    counts_at_least,
    group_duplicate_embeddings,
    bitsets_to_mask,
)
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal, create_local_df


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def generate_clustered_rows():
    """Generate clusters straddling the cosine threshold, with duplicates and skewed labels."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(25, 16))
    points = centres[rng.integers(0, 25, 400)] + rng.normal(0, 0.25, (400, 16))
    points[::4] = points[0]
    return [
        (n, (point * (1 + n % 3)).tolist(), int(n % 7 == 0))
        for n, point in enumerate(points)
    ]


def brute_force(rows):
    unit_vectors = np.array([row[1] for row in rows])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(len(rows)), edges)
    return [
        (n, degrees[n], components[n], n == components[n]) for n in range(len(rows))
    ]


@pytest.mark.parametrize("n_others", [0, 1, 64, 255])
@pytest.mark.parametrize("n_lines", [1, 2, 9, 63, 64])
def test_counts_collisions_within_each_query_window(n_lines, n_others):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(n_lines, 300))
    candidates = rng.normal(size=(n_lines, n_others))
    expected = (abs(queries[:, :, None] - candidates[:, None]) <= 0.6).sum(axis=0)
    bit_planes = count_collisions(queries, candidates, 0.6)
    counts = sum(
        bitsets_to_mask(plane, n_others) * 2**bit
        for bit, plane in enumerate(bit_planes)
    )
    assert np.array_equal(counts, expected)
    for min_collisions in range(n_lines + 1):
        mask = bitsets_to_mask(counts_at_least(bit_planes, min_collisions), n_others)
        assert np.array_equal(mask, expected >= min_collisions)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_collision_filter_meets_target_recall_and_rejects_unrelated_pairs(recall):
    calibration = Calibration(recall=recall)
    projection_diffs = np.random.default_rng(2).normal(
        size=(20_000, calibration.n_projections)
    )

    def estimate_pass_rate(cosine):
        collisions = (
            abs(projection_diffs) * math.sqrt(2 - 2 * cosine) <= calibration.half_window
        )
        return np.mean(collisions.sum(axis=1) >= calibration.min_collisions)

    assert estimate_pass_rate(0.93) >= recall
    assert estimate_pass_rate(0.3) < 0.001


def test_comparisons_scale_subquadratically_with_rows_per_label():
    def estimate_comparisons(n):
        bits = Calibration().sign_bits(n)
        return Calibration().rounds(bits) * n * n / 2**bits

    assert estimate_comparisons(10**9) / estimate_comparisons(10**6) < 1000**1.3


def test_tiled_comparison_matches_brute_force(spark):
    rows = generate_clustered_rows()
    groups = group_duplicate_embeddings(
        create_embeddings_df(spark, rows), Calibration(tile_rows=64)
    )
    assert_rows_equal(groups, brute_force(rows))


def test_lsh_bucketing_counts_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "COMPARISONS_PER_COPY", 2)
    rows = generate_clustered_rows()
    calibration = Calibration(tile_rows=16)
    assert calibration.sign_bits(250) > 0
    assert_rows_equal(
        group_duplicate_embeddings(create_embeddings_df(spark, rows), calibration),
        brute_force(rows),
    )


def test_invalid_or_incomparable_vectors_remain_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
    ]
    duplicates = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert_rows_equal(
        group_duplicate_embeddings(
            create_embeddings_df(spark, [*rows, (None, [1.0, 2.0], 1)])
        ),
        singletons + duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert group_duplicate_embeddings(create_embeddings_df(spark, [])).collect() == []
