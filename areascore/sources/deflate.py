"""Decompress part of a DEFLATE stream, regardless of which compressor produced it.

A stream is a sequence of blocks that may start at any bit offset and back-reference the sliding
window (the previous 32 KiB of output). A task that starts mid-stream must find a block boundary
and reconstruct its window.
"""

import zlib
from collections import deque
from collections.abc import Iterator
from typing import IO, Any

import numpy as np

WINDOW_BYTES = 2**15
READ_BYTES = 2**16
INFLATE_CHUNK_BYTES = 2**20
# Many times the length of a block. False-positive block headers fail well within this distance.
SEARCH_BYTES = 2**20
BLOCK_HEADER_BYTES = 10
# A block with no output. Its bit length is odd, so repeating it can pad to any bit alignment.
EMPTY_BLOCK = 0x35FFC10000000000081E004
EMPTY_BLOCK_BITS = 93
CRC_POLYNOMIAL = 0xEDB88320


def find_block(file: IO[bytes], start: int, stop: int, stream_end: int) -> int | None:
    """Return the bit offset of a likely block start between bytes ``start`` and ``stop``, or None.
    The stream ends at byte ``stream_end``. Only the full output's checksum can confirm the match.
    """
    stop = min(stop, start + SEARCH_BYTES)
    for offset in range(start, stop, READ_BYTES):
        file.seek(offset)
        for bit in _find_candidate_block_headers(
            file.read(min(READ_BYTES, stop - offset) + BLOCK_HEADER_BYTES)
        ):
            if _can_inflate_from(
                file, 8 * offset + bit, min(offset + SEARCH_BYTES, stream_end - 1)
            ):
                return 8 * offset + bit
    return None


def inflate(
    file: IO[bytes], first_bit: int, end_bit: int, window: bytes
) -> Iterator[bytes]:
    """Decompress the blocks between two bit offsets in bounded chunks, or raise ``zlib.error``."""
    inflater = zlib.decompressobj(-zlib.MAX_WBITS, window)
    end_byte, n_bits = divmod(end_bit, 8)
    for data in _read_compressed_from_bit(file, first_bit, end_byte):
        yield from _pieces(inflater, data)
    # Append an empty final block, which terminates the stream if this is a block boundary.
    final_bits = int.from_bytes(file.read(1)) % 2**n_bits + 2**n_bits
    yield from _pieces(
        inflater, final_bits.to_bytes((n_bits + 10) // 8, "little") + b"\0\0\xff\xff"
    )
    if not inflater.eof:
        raise zlib.error(f"no block ends at bit {end_bit}")


def trace_window(file: IO[bytes], first_bit: int, end_bit: int) -> bytes:
    """Trace how a range of blocks transforms the sliding window, for :func:`next_window`.

    The blocks are decompressed against two synthetic windows. At each position, the windows hold
    different bytes that together encode that position. An output byte that is the same in both
    runs was therefore not copied from the initial window.
    """
    high, low = np.divmod(np.arange(WINDOW_BYTES), 256)
    trace = b""
    for markers in (low, low + high + 1):
        window = markers.astype(np.uint8).tobytes()
        for chunk in inflate(file, first_bit, end_bit, window):
            window = (window + chunk[-WINDOW_BYTES:])[-WINDOW_BYTES:]
        trace += window
    return trace


def next_window(window: bytes, trace: bytes) -> bytes:
    """Return the sliding window after the traced blocks, given the window before them."""
    first_run, second_run = np.frombuffer(trace, np.uint8).reshape(2, -1)
    positions = ((second_run - first_run).astype(int) - 1) * 256 + first_run
    return np.where(
        first_run == second_run, first_run, np.frombuffer(window, np.uint8)[positions]
    ).tobytes()


def combine_crc32(first_crc: int, second_crc: int, second_length: int) -> int:
    """Compute the CRC-32 of two concatenated byte strings from their individual checksums."""

    def gf2_multiply(a: int, b: int) -> int:
        product = 0
        for bit in reversed(range(32)):
            product ^= b * (a >> bit & 1)
            b = b >> 1 ^ CRC_POLYNOMIAL * (b & 1)
        return product

    # The polynomial x**8 in the CRC's reflected bit order. Multiplying by it shifts by one byte.
    shift = 1 << 23
    for bit in range(second_length.bit_length()):
        if second_length >> bit & 1:
            first_crc = gf2_multiply(shift, first_crc)
        shift = gf2_multiply(shift, shift)
    return first_crc ^ second_crc


def _find_candidate_block_headers(data: bytes) -> list[int]:
    """Return the bit offsets of possible dynamic Huffman headers with a complete code-length code."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")
    three_bit_values = bits[:-2] + 2 * bits[1:-1] + 4 * bits[2:]
    offsets = np.flatnonzero(three_bit_values[: 2 - 8 * BLOCK_HEADER_BYTES] == 4)[
        :, None
    ]
    # Bits 13 to 16 (HCLEN) encode the number of 3-bit code lengths that follow.
    n_lengths = three_bit_values[offsets + 13] + 8 * bits[offsets + 16] + 4
    symbols = np.arange(19)
    code_lengths = three_bit_values[offsets + 17 + 3 * symbols] * (symbols < n_lengths)
    return offsets[((128 >> code_lengths) % 128).sum(axis=1) == 128, 0].tolist()


def _can_inflate_from(file: IO[bytes], first_bit: int, stop: int) -> bool:
    inflater = zlib.decompressobj(-zlib.MAX_WBITS, bytes(WINDOW_BYTES))
    try:
        for data in _read_compressed_from_bit(file, first_bit, stop):
            deque(_pieces(inflater, data), maxlen=0)
            if inflater.eof:
                return False
    except zlib.error:
        return False
    return True


def _read_compressed_from_bit(
    file: IO[bytes], first_bit: int, stop: int
) -> Iterator[bytes]:
    """Yield compressed data from ``first_bit``, prepending empty blocks to preserve bit alignment."""
    start, n_skipped_bits = divmod(first_bit, 8)
    file.seek(start)
    prefix = int.from_bytes(file.read(1)) >> n_skipped_bits
    n_bits = 8 - n_skipped_bits
    while n_bits % 8:
        prefix = prefix << EMPTY_BLOCK_BITS | EMPTY_BLOCK
        n_bits = n_bits + EMPTY_BLOCK_BITS
    yield prefix.to_bytes(n_bits // 8, "little")
    for offset in range(start + 1, stop, READ_BYTES):
        yield file.read(min(READ_BYTES, stop - offset))


def _pieces(inflater: Any, data: bytes) -> Iterator[bytes]:
    while not inflater.eof and (
        chunk := inflater.decompress(data, INFLATE_CHUNK_BYTES)
    ):
        yield chunk
        data = inflater.unconsumed_tail
