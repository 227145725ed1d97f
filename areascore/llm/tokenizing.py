"""Tokenize texts with the ``tokenizers`` library, caching the token ids of common words.

A byte-level tokenizer never merges across the boundary before a word's leading space, or between a
letter and the punctuation or newline after it. Texts are split into pieces at these boundaries, and
each worker caches the token ids per piece. The result is identical to tokenizing the whole text.
Other tokenizer types bypass the cache and encode whole texts.

The number of rare words is unbounded, so a full cache evicts its least frequently used pieces.
"""

import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from areascore.llm.corpus import sizes_to_offsets
from areascore.llm.words import SPACE, to_byte_buffer, to_binary_array

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
WORD_DELIMITERS = (string.punctuation.replace("_", "") + "\t\n\r").encode()
MAX_REMEMBERED_BYTES = 64 * 2**20
# Overhead per cache entry beyond its bytes and token ids: offsets, usage count and hash table space.
PIECE_OVERHEAD_BYTES = 96
PIECES_PER_CALL = 128


class Encoder:
    """Encodes chunks of texts with a tokenizer loaded from the JSON ``definition``."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = self._tokenizer.get_added_tokens_decoder()
        self._token_bytes = self._bytes_per_token() if self._is_byte_level() else None
        self._starts_word = np.arange(256) > SPACE
        added_lead_bytes = [token.content.encode()[0] for token in self._added.values()]
        self._starts_word[[*UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        added_token_bytes = "".join(
            token.content for token in self._added.values()
        ).encode()
        self._ends_word = bytes(
            byte in WORD_DELIMITERS and byte not in added_token_bytes
            for byte in range(256)
        )
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    @property
    def remembered_bytes(self) -> int:
        """Estimated size of the cache in bytes."""
        n_bytes = to_byte_buffer(self._pieces)[1][-1] + self._ids.values.nbytes
        return int(n_bytes) + PIECE_OVERHEAD_BYTES * len(self._pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        while self.remembered_bytes > MAX_REMEMBERED_BYTES:
            self._forget_rarer_half()
        data, offsets = to_byte_buffer(texts)
        is_boundary = self._is_gap(data, offsets)
        is_boundary[offsets] = is_boundary[self._word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        # Each chunk builds a larger hash table than the last, so Arrow cannot reuse the old memory.
        pa.default_memory_pool().release_unused()
        if len(self._pieces) > n_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_pieces(self._pieces[n_cached:])]
            )
        cache_indices = dict_encoded.indices[n_cached:]
        counts = np.bincount(cache_indices, minlength=len(self._pieces))
        counts[:n_cached] += self._uses
        self._uses, ids = counts, self._ids.take(cache_indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each piece.

        To reduce tokenizer calls, pieces are concatenated at safe boundaries and the resulting ids
        are split by byte length.
        """
        data, offsets = to_byte_buffer(pieces)
        is_batch_start = ~self._is_gap(data, offsets)[offsets]
        is_batch_start[::PIECES_PER_CALL] = True
        ids, _ = self._encode_each(
            to_binary_array(data, offsets[is_batch_start]).cast(pa.large_string())
        )
        bounds = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(bounds, ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        sizes = np.array([len(ids) for ids in ids_per_text], np.int64)
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), sizes_to_offsets(sizes)

    def _is_gap(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` for spaces before a word in the same text."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[offsets - 1] = False
        return is_boundary

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return offsets of delimiters that follow a letter and appear in no added token."""
        positions = np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(self._ends_word), bool)
        )
        return positions[self._is_letter[data[positions]]] + 1

    def _is_byte_level(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in self._added.values()
            )
        )

    def _bytes_per_token(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        sizes[list(self._added)] = [
            len(token.content.encode()) for token in self._added.values()
        ]
        return sizes

    def _forget_rarer_half(self) -> None:
        top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._pieces, self._ids = self._pieces.take(top_indices), self._ids.take(
            top_indices
        )
        # Decay the counts so that words from a new source or language can displace old entries.
        self._uses = self._uses[top_indices] // 2


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, so that tasks on the same worker reuse its cache."""
    return Encoder(definition)
