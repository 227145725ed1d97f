import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from areascore.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    build_ring_chains,
    simhash_groups,
)
from tests.llm.corpora import (
    create_corpus_df,
    find_connected_components,
    edge_case_texts,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, create_local_df


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    base_words = generate_text(600, seed=1).split()
    near_duplicates = [
        " ".join([*base_words[:i], "changed", *base_words[i + 3 :]])
        for i in range(0, 600, 20)
    ]
    texts = [
        *edge_case_texts(),
        *near_duplicates,
        *(generate_text(80, seed) for seed in range(40)),
        *["same text"] * 40,
    ]
    rows = [*enumerate(texts), (5, texts[5])]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    groups = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), groups[doc_id])
        for doc_id, _ in rows
    ]
    assert_rows_equal(
        simhash_groups(create_corpus_df(spark, [*rows, (None, "no id")])), expected
    )


@pytest.mark.parametrize("distance", range(7))
def test_pairs_within_hamming_distance_match_a_chain_at_two_levels(distance):
    def find_matching_chain(chains, diff_mask):
        return next(
            chain
            for chain in chains
            if not diff_mask & chain.key
            and all(
                (diff_mask & mask).bit_count() <= max_bits
                for mask, max_bits in chain.budgets
            )
        )

    rng = random.Random(distance)
    chains = build_ring_chains(0, distance)
    for _ in range(150):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert find_matching_chain(
            build_ring_chains(find_matching_chain(chains, diff_mask).key, distance),
            diff_mask,
        )


def test_hamming_distance_3_uses_24_keys_of_32_bits():
    assert [chain.key.bit_count() for chain in build_ring_chains(0, 3)] == [32] * 24


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(26), rng.randint(2, 7)) for _ in range(300))
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    expected_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    nodes_df = create_local_df(
        spark, [(to_signed_int64(value),) for value in fingerprints], "node long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(nodes_df, 3, max_bucket=40).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    docs = create_corpus_df(
        spark,
        [(4, text), (2, text.upper()[:1] + text[1:]), (7, other_text), (7, other_text)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 7]


def test_empty_corpus_returns_no_groups(spark):
    assert simhash_groups(create_corpus_df(spark, [])).collect() == []
