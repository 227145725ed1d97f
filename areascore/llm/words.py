"""Vectorised word splitting for chunks of texts, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")
# Word pattern for Spark's regex functions: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LANE, MAX_LANES = 8, 4
LANE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(LANE + 1)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


WHITESPACE_TRANSLATION = make_translation_table(string.whitespace)


class Words(NamedTuple):
    """The words of several texts, in order.

    ``joined`` holds every word followed by one space. Word ``i`` begins at byte ``starts[i]``, and
    text ``j`` at word ``bounds[j]``. The arrays end with the total byte and word count respectively.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorised over 8-byte lanes except for very long words."""
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        lane_view = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(LANE), strides=1
        )

        def read_lanes(first: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
            return lane_view[first] & LANE_MASKS.take(n_bytes, mode="clip")

        hashes = chained(lengths.view(np.uint64), read_lanes(starts, lengths))
        pending = np.flatnonzero(lengths > LANE)
        for offset in range(LANE, MAX_LANES * LANE, LANE):
            remaining = lengths[pending] - offset
            hashes[pending] = chained(
                hashes[pending], read_lanes(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > LANE]
        spans = zip(starts[pending].tolist(), self.starts[pending + 1].tolist())
        digests = (xxh3_64_intdigest(self.joined[start:end]) for start, end in spans)
        hashes[pending] = np.fromiter(digests, np.uint64)
        return hashes


def split_words(texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Words:
    """Apply the byte ``translation`` to non-null ``texts`` and split them on spaces."""
    data, offsets = to_byte_buffer(texts)
    space_terminated = np.insert(data, offsets[1:], SPACE).tobytes()
    data = np.frombuffer(space_terminated.translate(translation), np.uint8)
    in_word = data != SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    joined = data[in_word | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
    bounds = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    return Words(joined.tobytes(), starts, bounds)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and the offsets that delimit each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chained(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit values into a well-mixed, order-dependent hash."""
    # The constants and shifts come from the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed += second
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed
