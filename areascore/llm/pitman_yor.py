"""A hierarchical Pitman-Yor language model over word bigrams (Teh, 2006).

In the Chinese restaurant process representation, each context is a restaurant whose customers are
the tokens that follow it. Each table adds one customer to a shared root restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. Seating arrangements are drawn by
Gibbs sampling (:mod:`areascore.llm.gibbs`), and a token's probability is its predictive probability
averaged over the last few samples.

The model retains every word and bigram in the corpus and is never broadcast or collected. During
scoring, each chunk of documents looks up its distinct words and bigrams in the model's shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.llm.bigrams import Tokens, decode_bigram_blocks, count_bigrams
from areascore.llm.blocks import (
    BLOCK_SCHEMA,
    gather,
    coalesce_batches,
    factorize,
    scatter_unsorted,
    sorted_distinct,
)
from areascore.llm.corpus import (
    ROW_BYTES,
    sizes_to_offsets,
    materialize_text_pass,
    iter_text_chunks,
    select_texts,
)
from areascore.llm.gibbs import (
    SamplerConfig,
    CorpusTotals,
    predictive_probability,
    root_probability,
    sample_seatings,
)
from areascore.llm.routing import (
    Route,
    shuffle_and_sum,
    shuffle_rows_to_blocks,
    lookup_values,
    build_lookup_requests,
)
from areascore.llm.words import chained
from areascore.runtime.scratch import materialize

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
TOKENS_PER_BATCH = 2**15


@dataclass(frozen=True)
class PitmanYorModel:
    """A trained model: blocks of bigram counts and statistics of the sampled seatings."""

    bigrams: DataFrame
    extra_tables: DataFrame
    words: DataFrame
    totals: tuple[CorpusTotals, ...]
    n_shards: int
    sampling: SamplerConfig

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.totals[0].n_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log probability and perplexity of each document.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
        ``score`` is the log10 probability of the full text, including its end token. ``base_score``
        is the same under an add-one smoothed unigram baseline, and ``n_known`` counts in-vocabulary
        tokens. A null or blank text consists of only the end token. A model trained on an empty
        corpus contains only the unknown word, with probability 1. See :mod:`areascore.llm.corpus`
        for how malformed rows are handled.
        """
        texts = select_texts(docs)
        sampling = self.sampling
        route = Route.to(
            max(self.n_shards, _estimate_num_chunks(texts, sampling)), sampling.fan_out
        )
        encode = partial(_encode_chunks, chunk_bytes=sampling.chunk_bytes)
        chunks = texts.mapInArrow(encode, "doc_ids array<long>, block binary")
        chunks = materialize_text_pass(
            chunks.withColumn("sender", F.monotonically_increasing_id())
        )

        def lookup(key_fn: Callable, entries: DataFrame, n_values: int) -> DataFrame:
            requests = build_lookup_requests(
                chunks, lambda data: key_fn(Tokens.from_block(data)), route
            )
            return materialize(lookup_values(requests, entries, route, n_values))

        # Each count block already covers a narrow key range, so it needs no intermediate shuffle.
        counts = self.bigrams.mapInArrow(
            partial(_count_bigrams, route.n_shards), BLOCK_SCHEMA
        )
        tables = self.extra_tables.mapInArrow(
            partial(_scatter_table_counts, route.n_ranges), BLOCK_SCHEMA
        )
        tables = shuffle_and_sum(tables, route, 2)
        bigram_stats = lookup(
            lambda tokens: sorted_distinct(tokens.pair_keys), counts.union(tables), 2
        )
        seatings = [
            F.get("seatings", n).alias(f"seating_{n}")
            for n in range(3 * sampling.samples)
        ]
        words = shuffle_rows_to_blocks(
            self.words.select("word", "count", *seatings), route
        )
        word_stats = lookup(lambda tokens: tokens.words, words, 1 + len(seatings))
        responses = bigram_stats.withColumn("is_pair", F.lit(True)).union(
            word_stats.withColumn("is_pair", F.lit(False))
        )
        predict = partial(_score_chunk, totals=self.totals, sampling=sampling)
        by_chunk = chunks.groupBy("sender").cogroup(responses.groupBy("sender"))
        scores = by_chunk.applyInArrow(
            lambda chunk, stats: predict(chunk, stats), SCORE_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def train_pitman_yor(
    docs: DataFrame, sampling: SamplerConfig = SamplerConfig()
) -> PitmanYorModel:
    """Count the bigrams in ``docs`` and run Gibbs sampling. Deterministic for a given seed."""
    texts = select_texts(docs)
    route = Route.to(_estimate_num_chunks(texts, sampling), sampling.fan_out)
    bigrams = materialize_text_pass(count_bigrams(texts, route, sampling.chunk_bytes))
    seatings = sample_seatings(bigrams, route, sampling)
    return PitmanYorModel(bigrams, *seatings, route.n_shards, sampling)


def _estimate_num_chunks(texts: DataFrame, sampling: SamplerConfig) -> int:
    n_bytes = texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[
        0
    ]
    return math.ceil((n_bytes or 1) / sampling.chunk_bytes)


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, chunk_bytes):
        doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"])
        yield pa.record_batch(
            {"doc_ids": doc_ids, "block": [Tokens.of(chunk).to_block()]}
        )


def _count_bigrams(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bigrams in decode_bigram_blocks(batches):
        contexts, words, counts = bigrams.hashed
        yield scatter_unsorted(chained(contexts, words), [counts, counts * 0], n_shards)


def _scatter_table_counts(
    n_ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        contexts, words, extra_tables = (
            batch[name].to_numpy() for name in ("context", "word", "extra")
        )
        keys = chained(contexts.view(np.uint64), words.view(np.uint64))
        yield scatter_unsorted(keys, [extra_tables * 0, extra_tables], n_ranges)


def _score_chunk(
    chunk: pa.Table,
    answers: pa.Table,
    totals: tuple[CorpusTotals, ...],
    sampling: SamplerConfig,
) -> pa.Table:
    tokens = Tokens.from_block(chunk["block"][0].as_py())
    bigram_ids = factorize(tokens.pair_keys)[1]
    bigram_counts, extra_tables = gather(answers.filter(pc.field("is_pair")))
    word_counts, *seatings = gather(answers.filter(~pc.field("is_pair")))
    root_stats = zip(seatings[0::3], seatings[1::3], totals)
    root_probs = [root_probability(*stats, sampling) for stats in root_stats]

    def compute_log_probs(
        bigram: np.ndarray, context: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        # The probability is linear in the bigram's table count, so every sample can use the mean.
        counts = bigram_counts[bigram]
        shared_stats = (
            counts,
            np.minimum(counts, 1) + extra_tables[bigram] / len(totals),
            word_counts[context],
        )
        samples = (
            (tables[context], probs[word])
            for tables, probs in zip(seatings[2::3], root_probs)
        )
        return np.log10(
            sum(
                predictive_probability(*shared_stats, *sample, sampling)
                for sample in samples
            )
            / len(totals)
        )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(tokens.lengths)[:-1])

    word_ids = tokens.indices
    split_points = range(TOKENS_PER_BATCH, len(bigram_ids), TOKENS_PER_BATCH)
    slices = (
        np.split(column, split_points)
        for column in (bigram_ids, tokens.contexts, word_ids)
    )
    unigram_log_probs = np.log10(
        (word_counts + 1) / (totals[0].n_tokens + totals[0].n_words + 1)
    )
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_tokens": tokens.lengths,
            "n_known": sum_by_document(np.minimum(word_counts, 1)[word_ids]),
            "base_score": sum_by_document(unigram_log_probs[word_ids]),
            "score": sum_by_document(
                np.concatenate(list(map(compute_log_probs, *slices)))
            ),
        }
    )
