"""Tokens and exact bigram counts of a corpus, stored in compressed blocks.

Each text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. The
end token is also the context of a text's first word. Words are identified by a 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areascore.llm.blocks import (
    BLOCK_SCHEMA,
    build_block_batch,
    pack,
    factorize,
    shard_slices,
    assign_shards,
    stable_argsort,
    sorted_distinct,
    sum_by_index,
    unpack,
)
from areascore.llm.corpus import iter_text_chunks
from areascore.llm.routing import Route, shuffle_blocks
from areascore.llm.words import chained, split_words

END_TOKEN = 0


class Tokens(NamedTuple):
    """Dictionary-encoded texts: sorted distinct ``words``, token indices and tokens per text."""

    words: np.ndarray
    indices: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> "Tokens":
        hashes, lengths = [], []
        # Tokenize in smaller chunks that fit in the CPU cache.
        for subchunk in iter_text_chunks([chunk]):
            tokenized = split_words(subchunk["text"])
            hashes.append(
                np.insert(tokenized.hashes(), tokenized.bounds[1:], END_TOKEN)
            )
            lengths.append(np.diff(tokenized.bounds) + 1)
        return cls(*factorize(np.concatenate(hashes)), np.concatenate(lengths))

    @classmethod
    def from_block(cls, block: bytes) -> "Tokens":
        deltas, indices, lengths = unpack(block)
        return cls(np.cumsum(deltas.view(np.uint64)), indices.astype(np.int32), lengths)

    def to_block(self) -> bytes:
        return pack(
            np.diff(self.words, prepend=np.uint64(0)), self.indices, self.lengths
        )

    @property
    def contexts(self) -> np.ndarray:
        """The vocabulary index of each token's preceding token."""
        return np.roll(self.indices, 1)

    @property
    def pair_keys(self) -> np.ndarray:
        """The hash of each (context, token) bigram."""
        return chained(self.words[self.contexts], self.words[self.indices])


class Bigrams(NamedTuple):
    """Distinct bigrams with their ``counts``.

    ``contexts`` and ``dishes`` hold the indices of each bigram's context (first) and target
    (second) token in the sorted vocabulary ``words``.
    """

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_block(cls, block: bytes) -> "Bigrams":
        word_deltas, context_deltas, targets, counts = unpack(block)
        return cls(
            np.cumsum(word_deltas.view(np.uint64)),
            np.cumsum(context_deltas),
            targets,
            counts,
        )

    def to_block(self) -> bytes:
        word_deltas = np.diff(self.words, prepend=np.uint64(0))
        return pack(
            word_deltas, np.diff(self.contexts, prepend=0), self.dishes, self.counts
        )

    def repeated(self) -> "Bigrams":
        """Return the bigrams that occur more than once, dropping unused vocabulary."""
        mask = self.counts > 1
        used_ids, indices = factorize(
            np.concatenate([self.contexts[mask], self.dishes[mask]])
        )
        return Bigrams(self.words[used_ids], *np.split(indices, 2), self.counts[mask])

    @property
    def hashed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context hash, target hash and count of each bigram."""
        return self.words[self.contexts], self.words[self.dishes], self.counts


def count_bigrams(texts: DataFrame, route: Route, chunk_bytes: int) -> DataFrame:
    """Count bigrams, returning one :class:`Bigrams` block per shard of the bigram hashes.

    Each chunk is pre-aggregated before the shuffle, so frequent bigrams or words cause no skew.
    """
    n_ranges = route.n_ranges

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield _partition_bigrams(_count_chunk_bigrams(Tokens.of(chunk)), n_ranges)

    def merge_counts(shard: pa.Table) -> pa.Table:
        return pa.table(
            build_block_batch(
                [(shard["shard"][0].as_py(), _merge_bigram_blocks(shard).to_block())]
            )
        )

    blocks = texts.mapInArrow(count_chunks, BLOCK_SCHEMA)
    blocks = shuffle_blocks(
        blocks,
        route,
        lambda table, n_subranges: _partition_bigrams(
            _merge_bigram_blocks(table), n_subranges
        ),
    )
    return route.grouped(blocks, "shard").applyInArrow(merge_counts, BLOCK_SCHEMA)


def decode_bigram_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Bigrams]:
    """Decode the blocks in one partition of the :func:`count_bigrams` output."""
    return (
        Bigrams.from_block(block.as_py())
        for batch in batches
        for block in batch["block"]
    )


def _count_chunk_bigrams(tokens: Tokens) -> Bigrams:
    words = tokens.words
    codes = _encode_pairs(tokens.contexts, tokens.indices, len(words))
    pairs, counts = np.unique(codes, return_counts=True)
    return Bigrams(words, *_decode_pairs(pairs, len(words)), counts)


def _partition_bigrams(bigrams: Bigrams, n_ranges: int) -> pa.RecordBatch:
    words, contexts, targets, counts = bigrams
    shards = assign_shards(chained(words[contexts], words[targets]), n_ranges)
    order = stable_argsort(shards)
    id_map = np.empty(len(words), np.int32)

    def encode_block(rows: np.ndarray) -> bytes:
        word_ids = np.stack([contexts[rows], targets[rows]])
        used_ids = sorted_distinct(word_ids.ravel())
        id_map[used_ids] = np.arange(len(used_ids))
        return Bigrams(words[used_ids], *id_map[word_ids], counts[rows]).to_block()

    return build_block_batch(
        (shard, encode_block(order[span]))
        for shard, span in shard_slices(shards[order])
    )


def _merge_bigram_blocks(shard: pa.Table) -> Bigrams:
    parts = [Bigrams.from_block(block.as_py()) for block in shard["block"]]
    words, indices = factorize(np.concatenate([part.words for part in parts]))
    id_maps = np.split(indices, np.cumsum([len(part.words) for part in parts]))
    codes = (
        _encode_pairs(id_map[part.contexts], id_map[part.dishes], len(words))
        for part, id_map in zip(parts, id_maps)
    )
    pairs, pair_indices = factorize(np.concatenate(list(codes)))
    counts = sum_by_index(
        pair_indices, np.concatenate([part.counts for part in parts]), len(pairs)
    )
    return Bigrams(words, *_decode_pairs(pairs, len(words)), counts)


def _encode_pairs(
    contexts: np.ndarray, targets: np.ndarray, n_words: int
) -> np.ndarray:
    return contexts.astype(np.int64) << n_words.bit_length() | targets


def _decode_pairs(codes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    bits = n_words.bit_length()
    return (codes >> bits).astype(np.int32), (codes & 2**bits - 1).astype(np.int32)
