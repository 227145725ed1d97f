"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so the corpus is sharded by content:

1. Split texts into overlapping segments (``pieces``) so that identical windows fall in segments
   with the same anchor (:mod:`areascore.llm.anchors`). A segment whose anchor occurs only once
   cannot match anything, so it is not shuffled.
2. Deduplicate and count the segments, then partition them by anchor. Segments of a skewed anchor
   (one with too many distinct segments, as in a common footer) are re-split with a longer anchor.
3. Build each shard's suffix array by induced sorting (:mod:`areascore.llm.induced_sorting`). Count
   each window's occurrences as the adjacent suffixes that share a window-length prefix.
4. Join the matches back to every copy of a segment and merge them into spans per document.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.llm.anchors import SEGMENT_SCHEMA, cut_pieces, concat_binary
from areascore.llm.corpus import materialize_text_pass, select_texts
from areascore.llm.induced_sorting import build_plcp_array, build_suffix_array
from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import Scratch, materialize

# A hash of the text distinguishes rows that share an id.
DOCUMENT_KEY = ("doc_id", "version")
RESULT_COLUMNS = (
    "doc_id long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary"
)
# Each re-split reduces the number of possible anchor positions in a window by this factor.
NARROWING = 12
PARTITION_ANCHORS_PER_SHARD = 4
PIECES_PER_BATCH = 2**14


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for the duplicate substring search. Only ``window`` affects the result.

    Attributes:
        window: Minimum length in bytes of a duplicate substring to remove.
        anchor_bytes: Length of the substrings used to assign windows to shards. Shorter anchors
            produce fewer segments, but more of them share an anchor by chance.
        shard_bytes: Mean shard size. Sorting a shard takes about 50 times this much memory.
    """

    window: int = 200
    anchor_bytes: int = 64
    shard_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_bytes <= self.window or self.shard_bytes < 1:
            raise ValueError(
                f"sizes must be positive, and an anchor must fit a window: {self}"
            )

    def narrowed(self) -> "RepeatSearch":
        """Return a copy with a longer anchor. Repeated calls converge to the window length."""
        slack = (self.window - self.anchor_bytes) // NARROWING
        return replace(self, anchor_bytes=self.window - slack)


def remove_repeats(docs: DataFrame, search: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Remove every byte covered by a window that occurs more than once in the corpus.

    Returns one row per document with ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed
    ``spans`` as byte offsets, and the ``kept`` bytes, which may be split mid-character. All
    occurrences are removed, including overlapping ones and those within the same text. Matches
    never cross document boundaries.

    Texts that are null, empty or shorter than a window have nothing removed. Duplicate rows count
    as ordinary copies, and rows that share an id are separate documents. See
    :mod:`areascore.llm.corpus` for other edge cases.
    """
    version = F.xxhash64("text").alias("version")
    data = F.col("text").cast("binary").alias("data")
    texts = select_texts(docs).select("doc_id", version, data)
    spans = _collect_positions_per_text(
        _find_repeated_spans(texts, DOCUMENT_KEY, search), DOCUMENT_KEY, "covers"
    )
    return texts.join(spans, list(DOCUMENT_KEY), "left").mapInArrow(
        _remove_spans, RESULT_COLUMNS
    )


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, window: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that occur more than once.

    ``data`` holds concatenated segments, and ``counts`` the number of copies of each.
    """
    suffixes = build_suffix_array(data)
    is_new_window = (build_plcp_array(data, suffixes) < window).take(suffixes)
    # Windows that cross a segment boundary do not count as occurrences.
    lengths = np.column_stack(
        [np.diff(offsets) - window + 1, np.full(len(counts), window - 1)]
    )
    weights = np.column_stack([np.minimum(counts, 2), 0 * counts]).astype(np.int8)
    weights = np.repeat(weights.ravel(), lengths.ravel())
    (ranks,) = (weights > 0).take(suffixes).nonzero()
    window_ids = np.cumsum(is_new_window, dtype=np.int32).take(ranks)
    starts = suffixes.take(ranks)
    return np.sort(
        starts[np.bincount(window_ids, weights.take(starts)).take(window_ids) > 1]
    )


def _find_repeated_spans(
    texts: DataFrame, key: Sequence[str], search: RepeatSearch
) -> DataFrame:
    """Return ``key``, ``start`` and ``stop`` for each run of duplicate windows in ``data``."""
    with Scratch().collecting() as scratch:
        pieces = _find_pieces_with_shared_anchor(texts, key, search)
        matches = _find_repeats_in_pieces(pieces, search)
        occurrences = lookup_join(
            pieces.select(*key, "piece", "offset"), matches, ["piece"]
        )
    span_columns = (
        (F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop")
    )
    spans = materialize(occurrences.select(*key, *span_columns))
    scratch.free()
    return spans


def _find_pieces_with_shared_anchor(
    texts: DataFrame, key: Sequence[str], search: RepeatSearch
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their ``data`` and its digest."""
    key_schema = texts.select(*key).schema.toDDL().replace(" NOT NULL", "")
    split_texts = partial(
        cut_pieces, window=search.window, anchor_bytes=search.anchor_bytes
    )
    with Scratch().collecting() as scratch:
        positions = materialize_text_pass(
            texts.mapInArrow(split_texts, f"{key_schema}, {SEGMENT_SCHEMA}")
        )
        is_shared = ((F.count("*") > 1) | F.bool_or("recurs")).alias("is_shared")
        shared_anchors = (
            positions.groupBy("anchor")
            .agg(is_shared)
            .filter("is_shared")
            .select("anchor")
        )
        candidates = lookup_join(
            positions.drop("recurs"), shared_anchors, ["anchor"], "left_semi"
        )
        candidates_per_text = _collect_positions_per_text(candidates, key, "places")
    schema = f"{key_schema}, offset int, anchor long, data binary"
    sliced = texts.join(candidates_per_text, list(key)).mapInArrow(_slice, schema)
    pieces = materialize_text_pass(
        sliced.withColumn("piece", F.unhex(F.sha2("data", 256)).substr(1, 16))
    )
    scratch.free()
    return pieces


def _collect_positions_per_text(
    positions: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Collect each text's distinct positions into an array sorted by ``start``.

    A text has fewer positions than bytes, so the array fits in a single row.
    """
    position = F.struct("start", *positions.drop(*key, "start").columns)
    return materialize(
        positions.groupBy(*key).agg(F.sort_array(F.collect_set(position)).alias(name))
    )


def _find_repeats_in_pieces(pieces: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``piece``, ``start`` and ``stop`` for the duplicate spans in each distinct segment."""
    distinct = materialize(
        pieces.groupBy("anchor", "piece", "data").agg(F.count("*").alias("n"))
    )
    anchor_sizes = distinct.groupBy("anchor").agg(F.sum(F.length("data")).alias("load"))
    total_bytes, max_bytes = (
        anchor_sizes.agg(F.sum("load"), F.max("load")).fillna(0).first()
    )
    skew_threshold = search.shard_bytes // PARTITION_ANCHORS_PER_SHARD
    if max_bytes <= skew_threshold or search.anchor_bytes == search.window:
        return _search_shards(distinct, total_bytes, search)

    skewed_anchors = materialize(
        anchor_sizes.filter(F.col("load") > skew_threshold).select("anchor")
    )
    matches = _search_shards(
        lookup_join(distinct, skewed_anchors, ["anchor"], "left_anti"),
        total_bytes,
        search,
    )
    capped_copies = F.explode(
        F.array_repeat("data", F.least("n", F.lit(2)).cast("int"))
    )
    skewed_pieces = lookup_join(
        distinct, skewed_anchors, ["anchor"], "left_semi"
    ).select("piece", capped_copies)
    return matches.union(
        _find_repeated_spans(
            skewed_pieces.toDF("whole", "data"), ["whole"], search.narrowed()
        )
    )


def _search_shards(pieces: DataFrame, n_bytes: int, search: RepeatSearch) -> DataFrame:
    """Hash-partition distinct segments by anchor and search one shard at a time in each task."""

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = concat_binary(shard["data"].combine_chunks())
        starts = find_repeated_windows(
            data, offsets, shard["n"].to_numpy(), search.window
        )
        rows = np.repeat(
            np.arange(len(shard)), np.diff(np.searchsorted(starts, offsets))
        )
        is_run_start = np.diff(starts + rows, prepend=-2) > 1
        rows = rows[is_run_start]
        first = starts[is_run_start]
        last = starts[np.roll(is_run_start, -1)]
        bounds = {
            "start": first - offsets[rows],
            "stop": last + search.window - offsets[rows],
        }
        bounds = {
            name: positions.astype(np.int32) for name, positions in bounds.items()
        }
        return pa.table({"piece": shard["piece"].take(rows), **bounds})

    n_shards = max(math.ceil(n_bytes / search.shard_bytes), 1)
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("anchor"), n_shards)).drop(
        "anchor"
    )
    matches = sharded.groupBy("shard").applyInArrow(
        search_shard, "piece binary, start int, stop int"
    )
    return materialize_text_pass(matches)


def _slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``places`` into one row per segment, with the segment's bytes."""
    for batch in batches:
        rows, texts = batch["places"].value_parent_indices(), batch["data"].to_pylist()
        keys = batch.drop_columns(["data", "places"]).take(rows)
        positions = batch["places"].flatten()
        for chunk_start in range(0, len(positions), PIECES_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + PIECES_PER_BATCH)
            starts, sizes, anchors = map(
                positions[chunk].field, ("start", "n_bytes", "anchor")
            )
            byte_ranges = zip(
                *(column.to_numpy().tolist() for column in (rows[chunk], starts, sizes))
            )
            data = pa.array(
                [texts[row][start : start + size] for row, start, size in byte_ranges],
                pa.binary(),
            )
            pieces = {"offset": starts, "anchor": anchors, "data": data}
            yield pa.record_batch(
                dict(zip(keys.column_names, keys[chunk].columns)) | pieces
            )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans in the sorted ``covers`` and remove them from the text."""
    for batch in batches:
        rows = batch["covers"].value_parent_indices().to_numpy()
        texts = batch["data"].to_pylist()
        starts, stops = (
            column.to_numpy() for column in batch["covers"].flatten().flatten()
        )
        is_span_start = np.ones(len(rows), bool)
        is_span_start[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > stops[:-1])
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        n_bytes = pa.array(map(len, texts), pa.int64())
        for row in np.unique(rows):
            row_spans, text = slice(bounds[row], bounds[row + 1]), texts[row]
            gaps = zip([0, *stops[row_spans]], [*starts[row_spans], len(text)])
            texts[row] = b"".join(text[start:stop] for start, stop in gaps)
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "spans": pa.ListArray.from_arrays(bounds, spans),
                "kept": pa.array(texts, pa.binary()),
            }
        )
