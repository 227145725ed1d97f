"""Shuffle billions of small integer records as compressed blocks instead of rows.

Shuffling a Spark row costs about a microsecond and 30 bytes, several times the size of a token's
text. Instead, each task emits one columnar block per range of 64-bit hash keys, so sorted keys fall
into consecutive blocks and compress well. :mod:`areascore.llm.routing` routes the blocks to the
finest ranges, called shards.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

HEADER_FORMAT = "<QB"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
BLOCK_SCHEMA = "shard int, sender long, block binary"
ROWS_PER_BATCH = 200_000


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers as byte planes, omitting unused high bytes."""
    parts = []
    for column in columns:
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        parts.append(struct.pack(HEADER_FORMAT, len(column), width))
        parts.extend((column >> 8 * byte).astype(np.uint8) for byte in range(width))
    return zstandard.compress(b"".join(parts), 1)


def unpack(block: bytes) -> list[np.ndarray]:
    """Decompress a block into int64 columns. Callers must view key columns as unsigned."""
    data = zstandard.decompress(block)
    offset = 0
    columns = []
    while offset < len(data):
        length, width = struct.unpack_from(HEADER_FORMAT, data, offset)
        planes = np.frombuffer(data, np.uint8, length * width, offset + HEADER_BYTES)
        column = np.zeros((length, 8), np.uint8)
        for byte, plane in enumerate(planes.reshape(width, length)):
            column[:, byte] = plane
        columns.append(column.view("<i8").ravel())
        offset += HEADER_BYTES + length * width
    return columns


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    NumPy's sort is several times faster than its argsort, so each value's high bits are packed
    with its index and sorted directly.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    packed = (values >> dropped_bits).astype(np.uint64, copy=False)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    if (
        dropped_bits
        and ((nearly_sorted := values[order])[1:] < nearly_sorted[:-1]).any()
    ):
        return order[np.argsort(nearly_sorted, kind="stable")]
    return order


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. The hash-based ``np.unique`` is much slower for large integers."""
    sorted_values = np.sort(values)
    return sorted_values[_first_occurrence_mask(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index among them."""
    order = stable_argsort(values)
    is_first = _first_occurrence_mask(sorted_values := values[order])
    indices = np.empty(len(values), np.int32)
    indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_values[is_first], indices


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned keys into shards. The shard id is non-decreasing in the key."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def shard_slices(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a (shard, slice) pair for each distinct id in a sorted array of shard ids."""
    starts = np.flatnonzero(np.diff(shards, prepend=-1)).tolist()
    return zip(shards[starts].tolist(), map(slice, starts, [*starts[1:], len(shards)]))


def build_block_batch(
    blocks: Iterable[tuple[int, bytes]], sender: int = 0
) -> pa.RecordBatch:
    """Build a ``BLOCK_SCHEMA`` record batch from (shard, block) pairs."""
    blocks_by_shard = dict(blocks)
    return pa.record_batch(
        {
            "shard": pa.array(blocks_by_shard.keys(), pa.int32()),
            "sender": np.full(len(blocks_by_shard), sender),
            "block": pa.array(blocks_by_shard.values(), pa.binary()),
        }
    )


def scatter(
    keys: np.ndarray, values: Sequence[np.ndarray], n_shards: int, sender: int = 0
) -> pa.RecordBatch:
    """Pack sorted unsigned ``keys`` (delta-encoded) and value columns into one block per shard."""
    blocks = (
        (
            shard,
            pack(np.diff(keys[span], prepend=np.uint64(0)), *(v[span] for v in values)),
        )
        for shard, span in shard_slices(assign_shards(keys, n_shards))
    )
    return build_block_batch(blocks, sender)


def scatter_unsorted(
    keys: np.ndarray, values: Sequence[np.ndarray], n_shards: int
) -> pa.RecordBatch:
    order = stable_argsort(keys)
    return scatter(keys[order], [column[order] for column in values], n_shards)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's batches so that their blocks are large enough to compress well."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def lookup_blocks(
    requests: pa.Table, keys: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Replace each scattered key block with a block of its ``values``. ``keys`` must be sorted."""
    # Append a sentinel entry of zeros as the default for missing keys.
    padded_keys, *values = (np.pad(column, (0, 1)) for column in (keys, *values))
    blocks = []
    for block in requests["block"]:
        lookup_keys = _unpack_keyed(block.as_py())[0]
        indices = np.searchsorted(keys, lookup_keys)
        indices[padded_keys[indices] != lookup_keys] = len(keys)
        blocks.append(pack(*(column[indices] for column in values)))
    return requests.drop_columns("block").append_column(
        "block", [pa.array(blocks, pa.binary())]
    )


def gather(responses: pa.Table) -> list[np.ndarray]:
    """Concatenate one sender's lookup responses into columns, in its original key order."""
    blocks = (unpack(block.as_py()) for block in responses.sort_by("shard")["block"])
    return [np.concatenate(parts) for parts in zip(*blocks)]


def sum_by_key(shard_blocks: pa.Table, n_values: int) -> list[np.ndarray]:
    """Return the sorted distinct keys of one shard's blocks, followed by the per-key value sums."""
    empty_columns = [np.empty(0, np.uint64), *np.empty((n_values, 0), np.int64)]
    blocks = (_unpack_keyed(block.as_py()) for block in shard_blocks["block"])
    keys, *values = map(np.concatenate, zip(empty_columns, *blocks))
    unique_keys, indices = factorize(keys)
    return [
        unique_keys,
        *(sum_by_index(indices, column, len(unique_keys)) for column in values),
    ]


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values`` by index into an array of length ``size``, using exact integer arithmetic."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _unpack_keyed(block: bytes) -> list[np.ndarray]:
    deltas, *values = unpack(block)
    return [np.cumsum(deltas.view(np.uint64)), *values]
