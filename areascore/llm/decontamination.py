"""Detect benchmark contamination in documents using sliding-window SimHash.

For each item length, a window of that many words slides over a document one word at a time, and its
weighted SimHash is computed from prefix sums. A multi-index (:mod:`areascore.llm.hamming_index`)
returns every item of that length within the Hamming radius. Candidates are then verified with the
exact weighted similarity of the two bags of shingles.

A window is pruned before fingerprinting if it shares too little weight with the items of its size
to pass verification. Pruning uses an upper bound, so it does not affect the results.

If the benchmark's measured size is small, it is sent to every task and the corpus is not shuffled.
A larger benchmark is partitioned, and each text is routed to the partitions where it could match
(:mod:`areascore.llm.benchmark_parts`). Both plans return the same rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.llm.benchmark_parts import COGROUP_KEYS, copartition_texts_and_items
from areascore.llm.corpus import (
    ROW_BYTES,
    sizes_to_offsets,
    expand_run_indices,
    materialize_text_pass,
    iter_text_chunks,
    select_texts,
    exclude_documents,
)
from areascore.llm.hamming_index import HammingIndex, build_probe_masks
from areascore.llm.shingles import (
    MatchRules,
    Shingles,
    split_normalized_words,
    build_shingles,
)
from areascore.llm.words import Words

PREFILTER_BITS = 22
WINDOWS_PER_BATCH = 4096
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)
MATCH_DDL = (
    "doc_id long, item_id long, first_word long, n_words long, similarity double"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, and the ``first_word``, ``n_words`` and ``similarity``
    of the best window, with ties going to the earliest. Case and punctuation are ignored. A
    document shorter than an item is treated as one window, and an item shorter than a shingle as
    one shingle. Texts and items that are null or contain no words never match. Benchmark rows are
    deduplicated. See :mod:`areascore.llm.corpus` for other edge cases.
    """
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.dropna(subset="text").distinct()
    n_chars = items.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 0
    if n_chars <= rules.max_part_chars:
        search = partial(
            _find_matches, parts=_build_indexes_by_width(items.collect(), rules)
        )
        return materialize_text_pass(texts.mapInArrow(search, MATCH_DDL))

    def search_partition(text_table: pa.Table, item_table: pa.Table) -> pa.Table:
        item_rows = list(
            zip(item_table["item_id"].to_pylist(), item_table["text"].to_pylist())
        )
        matches = _find_matches(
            text_table.to_batches(), _build_indexes_by_width(item_rows, rules)
        )
        return pa.Table.from_batches(matches, MATCH_SCHEMA)

    text_parts, item_parts = copartition_texts_and_items(
        texts, items, math.ceil(n_chars / rules.max_part_chars), rules
    )
    cogrouped = text_parts.groupBy(*COGROUP_KEYS).cogroup(
        item_parts.groupBy(*COGROUP_KEYS)
    )
    return materialize_text_pass(cogrouped.applyInArrow(search_partition, MATCH_DDL))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that contain any benchmark item."""
    return exclude_documents(docs, find_contamination(docs, benchmark, rules))


class _SizeBucket:
    """Benchmark items with exactly ``size`` shingles, indexed by SimHash fingerprint."""

    def __init__(
        self, items: dict[int, Shingles], size: int, rules: MatchRules
    ) -> None:
        self._numbers = list(items)
        self._size = size
        self._rules = rules
        self._items = Shingles(
            *(np.concatenate(column) for column in zip(*items.values()))
        )
        self._least_weight = min(item.weights.sum() for item in items.values())
        self._index = HammingIndex(
            np.concatenate([i.fingerprints(size) for i in items.values()])
        )

    def best_windows(
        self, text: Shingles, shared_positions: np.ndarray, probe_masks: np.ndarray
    ) -> dict[int, tuple[int, int, float]]:
        """Map each matched item to the first word, word count and similarity of its best window."""
        rules = self._rules
        size = min(self._size, len(text.hashes))
        best_matches = {}
        for starts in self._viable_runs(text.weights, shared_positions, size):
            run = text.part(starts[0], starts[-1] + size)
            windows, rows = self._index.neighbours(
                run.fingerprints(size), rules.radius, probe_masks
            )
            is_viable = self._most_similarity(run, rows) >= rules.min_similarity
            for start, row in zip(
                starts[windows[is_viable]].tolist(), rows[is_viable].tolist()
            ):
                item_idx = self._numbers[row]
                best_similarity = (
                    best_matches[item_idx][2] if item_idx in best_matches else 0
                )
                if best_similarity == 1:
                    continue
                item = self._items.part(row * self._size, (row + 1) * self._size)
                similarity = text.part(start, start + size).similarity(item)
                if similarity >= rules.min_similarity and similarity > best_similarity:
                    best_matches[item_idx] = (
                        start,
                        size + rules.shingle_words - 1,
                        similarity,
                    )
        return best_matches

    def _most_similarity(self, run: Shingles, rows: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate item's similarity to any window in the run.

        In a large index, most fingerprints within the radius are false positives.
        """
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        hashes, weights = (
            column.reshape(-1, self._size)[unique_rows] for column in self._items
        )
        run_hashes = np.sort(run.hashes)
        is_shared = (
            run_hashes.take(run_hashes.searchsorted(hashes), mode="clip") == hashes
        )
        shared_weight = weights.sum(axis=1, where=is_shared)
        return (2 * shared_weight / (shared_weight + weights.sum(axis=1)))[inverse]

    def _viable_runs(
        self, weights: np.ndarray, shared_positions: np.ndarray, size: int
    ) -> list[np.ndarray]:
        """Return runs of consecutive window starts whose similarity bound meets the threshold.

        The upper bound assumes that all of a window's shared weight comes from a single item.
        """
        shared_weights = np.zeros_like(weights)
        shared_weights[shared_positions] = weights[shared_positions]
        total, shared = (
            sizes_to_offsets(values) for values in (weights, shared_weights)
        )
        total = total[size:] - total[:-size]
        shared = shared[size:] - shared[:-size]
        upper_bound = 2 * shared / (total + np.maximum(shared, self._least_weight))
        starts = np.flatnonzero(upper_bound >= self._rules.min_similarity)
        is_boundary = (np.diff(starts) > 1) | (starts[1:] % WINDOWS_PER_BATCH == 0)
        return np.split(starts, np.flatnonzero(is_boundary) + 1) if len(starts) else []


class _BenchmarkIndex:
    """Search index over benchmark items with the same shingle ``width``, bucketed by size."""

    def __init__(
        self, items: list[tuple[int, str]], rules: MatchRules, width: int
    ) -> None:
        self._whole_texts_only = rules.needs_whole_text(width)
        rules = replace(rules, shingle_words=width)
        self._item_ids = [item_id for item_id, _ in items]
        self._rules = rules
        shingles, offsets = build_shingles(_tokenize_items(items), rules.shingle_words)
        sizes = np.diff(offsets)
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size).tolist()
            bucket_items = {
                i: shingles.part(offsets[i], offsets[i + 1]) for i in item_indices
            }
            self._by_size[size] = _SizeBucket(bucket_items, size, rules)
        # Deduplicate to one entry per (shingle hash, item size) pair.
        hash_size_pairs = np.stack(
            [shingles.hashes.view(np.int64), np.repeat(sizes, sizes)]
        )
        self._listed, self._listed_sizes = np.unique(hash_size_pairs, axis=1).copy()

    def matches(self, doc_ids: pa.Array, words: Words) -> Iterator[tuple]:
        """Yield a ``MATCH_SCHEMA`` row for each match in a batch of documents."""
        shingles, offsets = build_shingles(words, self._rules.shingle_words)
        positions, sizes = self._shared(shingles.hashes.view(np.int64))
        hit_offsets = np.searchsorted(positions, offsets)
        is_eligible = np.diff(offsets) == 1 if self._whole_texts_only else True
        for doc in np.flatnonzero((np.diff(hit_offsets) > 0) & is_eligible):
            text = shingles.part(*offsets[doc : doc + 2])
            hits = slice(*hit_offsets[doc : doc + 2])
            for size in np.unique(sizes[hits]).tolist():
                shared_positions = positions[hits][sizes[hits] == size] - offsets[doc]
                windows = self._by_size[size].best_windows(
                    text, shared_positions, self._flips
                )
                for item_idx, window in windows.items():
                    yield doc_ids[doc].as_py(), self._item_ids[item_idx], *window

    @cached_property
    def _flips(self) -> np.ndarray:
        return build_probe_masks(self._rules.radius)

    @cached_property
    def _may_be_listed(self) -> np.ndarray:
        prefilter = np.zeros(2**PREFILTER_BITS, bool)
        prefilter[self._listed >> (64 - PREFILTER_BITS)] = True
        return prefilter

    def _shared(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up shingle hashes and return each hit's position and item size, by position."""
        positions = np.flatnonzero(self._may_be_listed[hashes >> (64 - PREFILTER_BITS)])
        lo, hi = (
            self._listed.searchsorted(hashes[positions], side)
            for side in ("left", "right")
        )
        hits, run_offsets = expand_run_indices(hi - lo)
        return positions[hits], self._listed_sizes[lo[hits] + run_offsets]


def _tokenize_items(items: list[tuple[int, str]]) -> Words:
    return split_normalized_words(
        pa.array([text for _, text in items], pa.large_string())
    )


def _build_indexes_by_width(
    items: list[tuple[int, str]], rules: MatchRules
) -> list[_BenchmarkIndex]:
    widths = rules.widths_of(_tokenize_items(items))
    unique_widths = np.unique(widths[widths > 0]).tolist()
    return [
        _BenchmarkIndex(list(compress(items, widths == w)), rules, w)
        for w in unique_widths
    ]


def _find_matches(
    batches: Iterable[pa.RecordBatch], parts: list[_BenchmarkIndex]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_normalized_words(chunk["text"])
        matches = (
            match for index in parts for match in index.matches(chunk["doc_id"], words)
        )
        rows = [dict(zip(MATCH_SCHEMA.names, match)) for match in matches]
        yield pa.RecordBatch.from_pylist(rows, MATCH_SCHEMA)
