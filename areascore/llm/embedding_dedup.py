"""Detect near-duplicate embeddings by counting collisions in sorted random projections.

Unit vectors are projected onto many random directions. Each projection is sorted, and a vector
collides with those inside a window centred on its own value. Similar pairs collide in most
projections and dissimilar pairs in few, so exact cosine similarity is only computed for pairs that
reach a minimum collision count (Huang et al., "Query-aware locality-sensitive hashing", 2015). That
count is calibrated to give the configured recall at the similarity threshold; closer pairs have
higher recall. A window is the difference of two prefixes of a sorted projection, so it is computed
as a bitset and collisions are counted 64 pairs at a time.

Exact duplicates are merged first and weighted by their count. Very large labels are then hashed
into cells (LSH buckets) over several rounds, using the signs of additional projections. This keeps
the recall guarantee and makes the cost subquadratic in the label size. Cells are split into tiles
of bounded size, so a dense cluster is spread across many tasks. Tasks return link counts and
spanning forests rather than all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.llm.links import UnionFind, with_component_ids
from areascore.operators.joins import lookup_join, measured_join
from areascore.runtime.limits import SHUFFLE_PARTITIONS
from areascore.runtime.scratch import materialize

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 1.8
# Approximate cost, in vector comparisons, of shuffling a vector to one more task.
COMPARISONS_PER_COPY = 4096
MAX_SIGN_BITS = 30
QUERIES_PER_BATCH = 128
CELL_KEYS = ("space", "round", "cell")


@dataclass(frozen=True)
class Calibration:
    """LSH search parameters, and settings derived for a pair at the similarity threshold.

    The false-negative rate allowed by ``recall`` is split evenly between collision counting and
    cell assignment. Each task holds two tiles of about ``tile_rows`` vectors.
    """

    min_cosine: float = 0.93
    recall: float = 0.9999
    n_projections: int = 64
    tile_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "need min_cosine and recall inside (0, 1), and 1 to 255 projections"
            )

    @property
    def half_window(self) -> float:
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that meets the recall target, given binomial counts."""
        n = self.n_projections
        p = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, side="right"))

    def rounds(self, sign_bits: int) -> int:
        """Return the number of hashing rounds needed to meet the recall target at ``sign_bits``."""
        if not sign_bits:
            return 1
        same_cell_prob = (1 - math.acos(self.min_cosine) / math.pi) ** sign_bits
        return math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))

    def sign_bits(self, n_vectors: int) -> int:
        """Return the number of sign bits that minimizes estimated cost for a label of this size."""

        def estimate_cost(bits: int) -> float:
            cell_rows = n_vectors / 2**bits
            n_copies = math.ceil(cell_rows / self.tile_rows)
            return self.rounds(bits) * (cell_rows + n_copies * COMPARISONS_PER_COPY)

        return min(range(MAX_SIGN_BITS + 1), key=estimate_cost)


def group_duplicate_embeddings(
    vectors: DataFrame, calibration: Calibration = Calibration()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``, ``n_links``, ``component_id``
    and ``kept``, which marks the smallest id in each component.

    Vectors with the same label and dimension are linked if their cosine similarity is at least
    ``min_cosine``. A vector is never linked if it is null, empty or zero, contains a null or
    non-finite value, or has a null label. Rows with a null id are dropped, repeated rows count as
    additional duplicates, other columns are ignored, and empty input gives an empty result.
    """
    embedding = F.col("embedding")
    keyed = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.xxhash64("label", F.size(embedding)).alias("space"),
        F.when(
            F.col("label").isNotNull() & _is_finite_nonzero(embedding), _vector_digest()
        ).alias("node"),
    )
    members = materialize(keyed.select("vec_id", "node"))
    by_node = keyed.dropna(subset="node").groupBy("node", "space")
    aggregations = F.first(embedding).alias("embedding"), F.count("*").alias("n")
    unique_vectors = materialize(by_node.agg(*aggregations))

    tiles = _build_tile_pairs(
        _assign_cells(unique_vectors, calibration), calibration.tile_rows
    )
    keys = *CELL_KEYS, "left", "right"
    by_pair = tiles.repartition(
        SHUFFLE_PARTITIONS.get(vectors.sparkSession), *keys
    ).groupBy(*keys)
    schema = "node string, other string, n_links long"
    links = materialize(
        by_pair.applyInArrow(lambda pair: _link_tiles(pair, calibration), schema)
    )

    duplicate_counts = unique_vectors.select("node", (F.col("n") - 1).alias("n_links"))
    partial_counts = (
        links.drop("other").union(duplicate_counts).filter(F.col("n_links") > 0)
    )
    link_counts = partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(members, links.dropna(subset="other"), "vec_id")
    return lookup_join(components, link_counts, ["node"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"),
    )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections in which each target falls within each query's window.

    Both inputs have shape (projections, vectors). The counts are returned as bit planes, least
    significant first: for each plane and query, a bitset of the targets with that count bit set.
    """
    bit_planes = [[] for _ in range(len(targets).bit_length() + 1)]

    def add_with_carry(bit: int) -> None:
        sum_bits, *addends = bit_planes[bit]
        carry_bits = sum_bits & addends[0]
        sum_bits ^= addends[0]
        for addend in addends[1:]:
            carry_bits |= np.bitwise_and(sum_bits, addend, out=addends[0])
            sum_bits ^= addend
        bit_planes[bit] = [sum_bits]
        bit_planes[bit + 1].append(carry_bits)

    for centres, projection in zip(queries, targets):
        bit_planes[0].append(_window_bitsets(centres, projection, half_window))
        for bit, pending in enumerate(bit_planes):
            if len(pending) == 3:
                add_with_carry(bit)
    for bit, pending in enumerate(bit_planes):
        if len(pending) > 1:
            add_with_carry(bit)
    return np.stack([pending[0] for pending in bit_planes if pending])


def counts_at_least(bit_planes: np.ndarray, min_count: int) -> np.ndarray:
    """Return per-query bitsets of targets that reach ``min_count`` in :func:`count_collisions`."""
    at_least = ~np.zeros_like(bit_planes[0])
    for bit, plane in enumerate(bit_planes):
        at_least = at_least & plane if min_count >> bit & 1 else at_least | plane
    return at_least


def bitsets_to_mask(bitsets: np.ndarray, size: int) -> np.ndarray:
    """Unpack bitsets over ``size`` vectors into a boolean mask."""
    return np.unpackbits(
        bitsets.view(np.uint8), -1, count=size, bitorder="little"
    ).view(bool)


def _window_bitsets(
    centres: np.ndarray, line: np.ndarray, half_window: float
) -> np.ndarray:
    """Return a bitset per centre of the projected values in ``line`` that fall in its window."""
    order = np.argsort(line)
    centre_order = np.argsort(centres)
    prefixes = _prefix_bitsets(order)
    lo, hi = np.empty((2, len(centres)), np.intp)
    lo[centre_order] = line[order].searchsorted(
        centres[centre_order] - half_window, "left"
    )
    hi[centre_order] = line[order].searchsorted(
        centres[centre_order] + half_window, "right"
    )
    bitsets = prefixes.take(hi, axis=0)
    bitsets ^= prefixes.take(lo, axis=0)
    return bitsets


def _prefix_bitsets(order: np.ndarray) -> np.ndarray:
    """Build bitsets of the first 0, 1, 2, ... vectors in ``order``, vectorized in blocks of 64."""
    n_words = len(order) // 64 + 1
    prefixes = np.zeros((64 * n_words, n_words), "<i8")
    prefixes[np.arange(1, len(order) + 1), order >> 6] = 1 << (order & 63)
    blocks = prefixes.reshape(n_words, 64, n_words)
    blocks[1:, 0] |= np.bitwise_or.accumulate(np.bitwise_or.reduce(blocks[:-1], axis=1))
    for i in range(1, 64):
        blocks[:, i] |= blocks[:, i - 1]
    return prefixes


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(embedding, lambda x: x != 0)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    hashes = (F.hex(F.xxhash64(F.lit(salt), "label", "embedding")) for salt in (1, 2))
    return F.concat_ws("-", *hashes)


def _assign_cells(unique_vectors: DataFrame, calibration: Calibration) -> DataFrame:
    """Return one row per vector and hashing round, with its ``cell`` and its ``earlier`` cells."""
    sizes = unique_vectors.groupBy("space").agg(F.count("*").alias("space_size"))
    with_sizes = measured_join(unique_vectors, sizes, ["space"])
    schema = f"{with_sizes.drop('space_size').schema.toDDL()}, cells array<int>"
    hashed = with_sizes.mapInArrow(
        partial(_hash_to_cells, calibration=calibration), schema
    )
    exploded = materialize(hashed).select(
        "*", F.posexplode("cells").alias("round", "cell")
    )
    return exploded.withColumn("earlier", F.slice("cells", 1, F.col("round"))).drop(
        "cells"
    )


def _hash_to_cells(
    batches: Iterable[pa.RecordBatch], calibration: Calibration
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces = batch["space"].to_numpy()
        order = np.argsort(spaces, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(spaces[order])) + 1):
            group = batch.take(rows)
            bits = calibration.sign_bits(group["space_size"][0].as_py())
            shape = len(rows), calibration.rounds(bits), bits
            units = _normalize_vectors(group["embedding"])
            signs = (
                _project(units, shape[1] * bits, (calibration.seed, 1)).T.reshape(shape)
                > 0
            )
            cells = pa.array((signs @ (1 << np.arange(bits))).ravel(), pa.int32())
            lists = pa.FixedSizeListArray.from_arrays(cells, shape[1]).cast(
                pa.list_(pa.int32())
            )
            yield group.drop_columns("space_size").append_column("cells", lists)


def _build_tile_pairs(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Split cells into tiles and replicate each vector to its tile pairs, including self-pairs."""
    sizes = cells.groupBy(*CELL_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    with_sizes = measured_join(
        cells, sizes.filter(F.col("n_tiles") > 1), CELL_KEYS, "left"
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tiled = with_sizes.withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles))
    replicated = tiled.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    pair_keys = {
        "left": F.least("tile", "partner"),
        "right": F.greatest("tile", "partner"),
    }
    return replicated.withColumns(pair_keys).drop("partner", "n_tiles")


def _link_tiles(tile_pair: pa.Table, calibration: Calibration) -> pa.Table:
    """Return link counts and spanning-forest edges for two tiles, or one paired with itself."""
    units = _normalize_vectors(tile_pair["embedding"].combine_chunks())
    weights = tile_pair["n"].to_numpy()
    n_links = np.zeros(len(tile_pair), np.int64)
    forest = UnionFind(len(tile_pair))
    for queries, targets, is_candidate in _iter_candidate_pairs(
        tile_pair, units, calibration
    ):
        is_link = is_candidate & (
            units[queries] @ units[targets].T >= calibration.min_cosine
        )
        n_links[queries] += is_link @ weights[targets]
        n_links[targets] += weights[queries] @ is_link
        rows, columns = np.nonzero(is_link)
        forest.link(queries[rows], targets[columns])
    children, roots = forest.edges()
    parents = np.ma.masked_all(len(tile_pair), np.int64)
    parents[children] = roots
    links = {
        "node": tile_pair["node"],
        "other": tile_pair["node"].take(parents),
        "n_links": n_links,
    }
    return pa.table(links).filter(n_links > 0)


def _iter_candidate_pairs(
    tile_pair: pa.Table, units: np.ndarray, calibration: Calibration
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, target indices and a mask of candidate pairs.

    A candidate pair meets the collision threshold and did not share a cell in an earlier round.
    """
    tile, left, right = (
        tile_pair[name].to_numpy() for name in ("tile", "left", "right")
    )
    all_queries = np.flatnonzero(tile == left)
    all_targets = np.flatnonzero(tile == right)
    earlier = (
        tile_pair["earlier"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile_pair), -1)
    )
    projections = _project(units, calibration.n_projections, (calibration.seed, 0))
    counts = count_collisions(
        projections[:, all_queries],
        projections[:, all_targets],
        calibration.half_window,
    )
    candidates = counts_at_least(counts, calibration.min_collisions)
    active_queries = np.flatnonzero(candidates.any(axis=1))
    for start in range(0, len(active_queries), QUERIES_PER_BATCH):
        batch = active_queries[start : start + QUERIES_PER_BATCH]
        queries = all_queries[batch]
        mask = bitsets_to_mask(candidates[batch], len(all_targets))
        if left[0] == right[0]:
            mask &= queries[:, None] < all_targets
        rows, columns = mask.any(axis=1), mask.any(axis=0)
        queries = queries[rows]
        targets = all_targets[columns]
        mask = mask[rows][:, columns]
        for cells in earlier.T:
            mask &= cells[queries, None] != cells[targets]
        yield queries, targets, mask


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _project(
    units: np.ndarray, n_projections: int, seed: tuple[int, int]
) -> np.ndarray:
    """Project unit vectors onto seeded Gaussian directions that are identical in every task.

    The result has shape (projections, vectors).
    """
    return (
        np.random.default_rng(seed).standard_normal((n_projections, units.shape[1]))
        @ units.T
    )
