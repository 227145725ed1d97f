"""Split texts into segments so that identical windows can be grouped by a short key.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of its substrings of a
fixed shorter length. It depends only on the window's bytes, and adjacent windows usually share it.
A segment is a run of windows with the same anchor, so each window belongs to exactly one segment.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areascore.llm.corpus import sizes_to_offsets

SEGMENT_SCHEMA = "start int, n_bytes int, anchor long, recurs boolean"
# Number of windows hashed at once; small enough for the arrays to fit in the CPU cache.
SLICE_WINDOWS = 2**15
# Longer runs of the same anchor occur only in periodic text, and are split.
MAX_PIECE_WINDOWS = 512
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_32_MASK = np.uint64(2**32 - 1)


def concat_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each value's start, then the final end."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8), offsets


def cut_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split the binary ``data`` column into segments, emitting one row per segment.

    Each row has the remaining input columns followed by those of ``SEGMENT_SCHEMA``. ``recurs``
    is true if the anchor occurs at multiple positions within the segment.
    """
    for batch in batches:
        data, offsets = concat_binary(batch["data"])
        for slice_start, slice_stop in _slices(offsets):
            rows, starts, n_windows, anchors, recurs = _split_segments(
                data[slice_start : slice_stop + window - 1],
                offsets - slice_start,
                window,
                anchor_bytes,
            )
            keys = batch.drop_columns("data").take(rows)
            segments = {
                "start": (slice_start + starts - offsets[rows]).astype(np.int32),
                "n_bytes": (n_windows + window - 1).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "recurs": recurs,
            }
            yield pa.record_batch(dict(zip(keys.column_names, keys.columns)) | segments)


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield bounded byte ranges.

    Ranges end at a text boundary where possible, so duplicate texts are split identically.
    """
    start = 0
    while start < offsets[-1]:
        last_end = int(
            offsets[np.searchsorted(offsets, start + SLICE_WINDOWS, "right") - 1]
        )
        stop = last_end if last_end > start else start + SLICE_WINDOWS
        yield start, stop
        start = stop


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return row index, start, window count, anchor and recurrence flag per segment in a slice."""
    n_windows = max(len(data) - window + 1, 0)
    hashes = _rolling_reduce(data.astype(np.uint64), anchor_bytes, _combine_hashes)
    hashes *= np.uint64(HASH_MULTIPLIER)
    packed = (hashes & ~LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minima = _rolling_reduce(
        packed, window - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
    )

    # Find runs of windows that share an anchor position and lie within one text or within none.
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_run_start = np.ones(n_windows, bool)
    is_run_start[1:] = minima[1:] != minima[:-1]
    is_run_start[boundaries[(boundaries > 0) & (boundaries < n_windows)]] = True
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=n_windows)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_text = starts + window <= offsets[rows + 1]
    starts = starts[in_text]
    sizes = sizes[in_text]
    rows = rows[in_text]
    anchors = hashes[minima[starts] & LOW_32_MASK]

    is_first_run = np.ones(len(starts), bool)
    is_first_run[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    bucket = (
        starts - np.maximum.accumulate(starts * is_first_run)
    ) // MAX_PIECE_WINDOWS
    is_first_run[1:] |= bucket[1:] != bucket[:-1]
    first_runs = np.flatnonzero(is_first_run)
    recurs = np.diff(first_runs, append=len(starts)) > 1
    return (
        rows[first_runs],
        starts[first_runs],
        np.add.reduceat(sizes, first_runs),
        anchors[first_runs],
        recurs,
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span with each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    combined = left * np.uint64(pow(HASH_MULTIPLIER, span, 2**64))
    combined += right
    return combined
