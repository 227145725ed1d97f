"""SimHash near-duplicate detection, using pigeonring filtering to generate candidate pairs.

A fingerprint is split into ``m`` segments arranged in a ring. If two fingerprints differ in at
most ``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments
has at most ``l * d / m`` differing bits (Qin and Xiao, "Pigeonring", 2018). This is used twice:

* A chain's distance budgets force most of its segments to be equal, and those form the shuffle key.
  For a distance of 3 this gives 32-bit keys, versus 16 bits with the plain pigeonhole principle.
* Within a bucket, a pair must satisfy every budget before its full Hamming distance is computed.

Fingerprints are deduplicated first, and hot buckets are split by applying the same rule to the
bits not used in their key. This keeps groups small in every task without losing any edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from areascore.functions.arrays import constant_array, count_below
from areascore.llm.corpus import (
    key_by_doc_id,
    expand_run_indices,
    materialize_text_pass,
    iter_text_chunks,
    select_texts,
    exclude_documents,
)
from areascore.llm.links import UnionFind, with_component_ids
from areascore.llm.words import split_words
from areascore.operators.joins import lookup_join, measured_join
from areascore.runtime.scratch import materialize

BITS = 64
HASH_SEED = 42
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class Chain(NamedTuple):
    """One possible match pattern for a near-duplicate pair, expressed as bit masks.

    The pair must agree on the bits in ``key``. Each entry in ``budgets`` holds the mask for a
    prefix of the chain's segments and the maximum number of differing bits allowed in it.
    """

    key: int
    budgets: tuple[tuple[int, int], ...] = ()


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's minimum id.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Buckets with more than
    ``max_bucket`` distinct fingerprints are split, which does not affect the result. Null and blank
    texts have a fingerprint of zero and so form one group. See :mod:`areascore.llm.corpus` for how
    irregular rows are handled.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    members = materialize_text_pass(fingerprints(docs, shingle_words)).toDF(
        "doc_id", "node"
    )
    edges = find_hamming_edges(members.select("node"), max_distance, max_bucket)
    components = with_component_ids(members, edges, "doc_id")
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each group, deduplicating rows that share that id."""
    groups = simhash_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
        F.count("*").alias("n"),
    )
    duplicates = materialize(id_stats.filter(~F.col("leads") | (F.col("n") > 1)))
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("leads").select(F.col("doc_id").alias("key"))
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = measured_join(
        key_by_doc_id(docs), repeated_ids, ["key"], "left_semi"
    )
    deduplicated = repeated_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and its SimHash ``fingerprint``: the bits set in over half its shingle hashes.

    Words are lowercased (ASCII only) and joined by a single space, and every occurrence of a shingle
    is counted. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            values = _simhash(chunk["text"], shingle_words)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "fingerprint": values})

    return select_texts(docs).mapInArrow(
        compute_fingerprints, "doc_id long, fingerprint long"
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all 64-bit nodes within ``max_distance``."""
    pending = nodes.distinct().withColumn("chain", F.lit(0))
    chains, edges = [Chain(key=0)], []
    parent_ids = [0]
    while parent_ids:
        entries, chains = _assign_bucket_keys(
            pending, {i: chains[i] for i in parent_ids}, max_distance
        )
        sizes = entries.groupBy("chain", "key").count()
        hot_buckets = sizes.filter(
            (F.col("count") > max_bucket) & F.lit(_can_split(chains, max_distance))
        )
        hot_buckets = materialize(hot_buckets.drop("count"))
        parent_ids = sorted(
            row.chain for row in hot_buckets.select("chain").distinct().collect()
        )
        if parent_ids:
            pending = lookup_join(entries, hot_buckets, ["chain", "key"], "left_semi")
            pending = materialize(pending.select("node", "chain"))
            entries = lookup_join(entries, hot_buckets, ["chain", "key"], "left_anti")
        buckets = entries.repartition("chain", "key").sortWithinPartitions(
            "chain", "key"
        )
        find_edges = partial(_link_buckets, chains=chains, max_distance=max_distance)
        edges.append(buckets.mapInArrow(find_edges, "node long, other long"))
    return reduce(DataFrame.union, edges).distinct()


def build_ring_chains(fixed_mask: int, max_distance: int) -> list[Chain]:
    """Build chains covering every pair within ``max_distance`` that agrees on ``fixed_mask``."""
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    n_segments = 2 * max_distance + 2
    chain_length = max_distance + 2
    segments = [
        sum(1 << int(bit) for bit in part)
        for part in np.array_split(free_bits, n_segments)
    ]
    budgets = [(pos + 1) * max_distance // n_segments for pos in range(chain_length)]
    mismatch_patterns = [
        positions
        for positions in combinations(range(chain_length), budgets[-1])
        if all(n_used < budgets[pos] for n_used, pos in enumerate(positions))
    ]
    chains = []
    for start in range(n_segments):
        ring = [segments[(start + pos) % n_segments] for pos in range(chain_length)]
        for positions in mismatch_patterns:
            equal_mask = sum(
                mask for pos, mask in enumerate(ring) if pos not in positions
            )
            chains.append(
                Chain(fixed_mask | equal_mask, tuple(zip(accumulate(ring), budgets)))
            )
    return chains


def _can_split(chains: list[Chain], max_distance: int) -> bool:
    """Return whether every chain has a free bit per segment. If not, buckets are already tiny."""
    return all(BITS - chain.key.bit_count() >= 2 * max_distance + 2 for chain in chains)


def _assign_bucket_keys(
    nodes: DataFrame, parents: dict[int, Chain], max_distance: int
) -> tuple[DataFrame, list[Chain]]:
    """Explode each row into one keyed entry per child chain; also return those chains in id order."""
    chains = [
        c
        for parent in parents.values()
        for c in build_ring_chains(parent.key, max_distance)
    ]
    n_children = len(chains) // len(parents)
    masks = np.array([chain.key for chain in chains], np.uint64).view(np.int64).tolist()
    first_id = n_children * count_below(
        constant_array(list(parents), "int"), len(parents), F.col("chain")
    )
    entries = nodes.select(
        F.explode(F.sequence(first_id, first_id + n_children - 1)).alias("chain"),
        "node",
    )
    key = F.col("node").bitwiseAND(F.get(constant_array(masks, "bigint"), "chain"))
    return entries.withColumn("key", key), chains


def _link_buckets(
    batches: Iterable[pa.RecordBatch], chains: list[Chain], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for chain_ids, keys, nodes in _iter_complete_buckets(batches):
        for chain_id in np.unique(chain_ids):
            in_chain = chain_ids == chain_id
            endpoints = _find_close_pairs(
                keys[in_chain],
                nodes[in_chain].view(np.uint64),
                chains[chain_id],
                max_distance,
            )
            yield pa.record_batch(
                [nodes[in_chain][indices] for indices in endpoints],
                names=["node", "other"],
            )


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into (chain, key, node) arrays without splitting any bucket."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [remainder, [batch[name].to_numpy() for name in ("chain", "key", "node")]]
        )
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        yield rows[:, ~in_last_bucket]
        remainder = rows[:, in_last_bucket]
    yield remainder


def _find_close_pairs(
    keys: np.ndarray, values: np.ndarray, chain: Chain, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate pairs within each run of equal ``keys``."""
    forest = UnionFind(len(keys))
    bucket_ends = np.searchsorted(keys, keys, side="right")
    rows, offset = np.arange(len(keys)), 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        left = rows
        diff_bits = values[rows] ^ values[rows + offset]
        for mask, budget in chain.budgets:
            within_budget = np.bitwise_count(diff_bits & np.uint64(mask)) <= budget
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        forest.link(left, left + offset)
        offset += 1
    return forest.edges()


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_indices, positions = expand_run_indices(n_shingles)
    start_indices = words.bounds[text_indices] + positions
    end_indices = np.minimum(
        start_indices + shingle_words, words.bounds[text_indices + 1]
    )
    spans = map(
        slice, words.starts[start_indices].data, (words.starts[end_indices] - 1).data
    )
    digests = map(
        xxh64_intdigest, map(words.joined.__getitem__, spans), repeat(HASH_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(start_indices))
    # Counting byte values takes 8 passes, versus 64 for counting each bit separately.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
