"""Distributed Gibbs sampling for a two-level Pitman-Yor model.

Uses Chinese restaurant process terminology: each context is a restaurant and each word is a dish.
A sweep resamples the table count of every bigram, aggregates those into the shared root's customer
counts, and resamples the root's table counts (:mod:`areascore.llm.seating`). Within a sweep, all
contexts use the root state from the previous sweep. A bigram or word that occurs once always has
exactly one table, so only repeated ones are resampled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.llm.bigrams import Bigrams, decode_bigram_blocks
from areascore.llm.blocks import BLOCK_SCHEMA, gather, scatter, sum_by_key, sum_by_index
from areascore.llm.routing import (
    Route,
    shuffle_and_sum,
    shuffle_rows_to_blocks,
    lookup_values,
    build_lookup_requests,
)
from areascore.llm.seating import sample_new_table_weights, sample_table_counts
from areascore.llm.words import chained
from areascore.runtime.scratch import IterationCheckpointer, Scratch, materialize

WORD_COLUMNS = "word", "count", "customers", "context_tables"

Number = np.ndarray | float


@dataclass(frozen=True)
class SamplerConfig:
    """Prior hyperparameters and Gibbs sampler settings.

    Both levels share the same ``discount`` and ``strength``. The sampler runs ``sweeps`` sweeps and
    the last ``samples`` are averaged. A task processes ``chunk_bytes`` of text, or its shard of the
    model, at a time and emits at most ``fan_out`` blocks for it; neither setting affects results.
    """

    discount: float = 0.8
    strength: float = 30.0
    sweeps: int = 4
    samples: int = 2
    seed: int = 0
    chunk_bytes: int = 8 * 2**20
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and 0 < self.samples <= self.sweeps
        ):
            raise ValueError(
                "need 0 < discount < 1, strength > 0 and 0 < samples <= sweeps"
            )
        if self.fan_out < 2:
            raise ValueError(
                f"a fan-out of {self.fan_out} never reaches a second shard"
            )


class CorpusTotals(NamedTuple):
    """Corpus token count and vocabulary size, plus the root's customer and table counts."""

    n_tokens: int
    n_words: int
    customers: int
    tables: int


class Seatings(NamedTuple):
    """Sampled seating arrangements, materialized in the session's scratch space.

    ``extra_tables`` holds each bigram's table count beyond the first table, once per sample.
    ``words`` holds each word's ``count`` and ``seatings``: for each sample, its root customer
    count, its root table count and its table count as a context.
    """

    extra_tables: DataFrame
    words: DataFrame
    totals: tuple[CorpusTotals, ...]


def sample_seatings(
    bigrams: DataFrame, route: Route, sampling: SamplerConfig
) -> Seatings:
    """Run the Gibbs sampler on blocks of bigram counts, initialized with one table per dish."""
    with Scratch().collecting() as sampler_input:
        repeated = materialize(
            bigrams.mapInArrow(_repeated, "sender long, block binary")
        )
    vocabulary = materialize(_init_seating(bigrams, route))
    words = vocabulary.filter("count > 1")
    singletons = vocabulary.filter("count = 1")
    n_singletons = singletons.count()
    checkpointer = IterationCheckpointer()
    totals = [_compute_totals(words, n_singletons)]
    samples = []
    for sweep in range(sampling.sweeps):
        is_sample = sweep >= sampling.sweeps - sampling.samples
        extra_tables = _resample_contexts(
            repeated, words, totals[-1], sampling, sweep, route
        )
        if is_sample:
            samples.append(extra_tables := materialize(extra_tables))
        words = _resample_root(words, extra_tables, totals[-1], sampling, sweep)
        if is_sample:
            seating = F.array("customers", "tables", "context_tables")
            words = words.withColumn("seatings", F.concat("seatings", seating))
        with checkpointer.next():
            words = materialize(words)
        totals.append(_compute_totals(words, n_singletons))
    sampler_input.free()
    singletons = singletons.withColumn(
        "seatings", F.array_repeat("count", 3 * sampling.samples)
    )
    words = words.union(singletons).select("word", "count", "seatings")
    return Seatings(
        reduce(DataFrame.union, samples), words, tuple(totals[-sampling.samples :])
    )


def predictive_probability(
    customers: Number,
    tables: Number,
    total_customers: Number,
    total_tables: Number,
    parent_prob: Number,
    sampling: SamplerConfig,
) -> Number:
    """Return a word's Pitman-Yor predictive probability given its customer and table counts."""
    new_table_weight = (
        sampling.strength + sampling.discount * total_tables
    ) * parent_prob
    existing_table_weight = customers - sampling.discount * tables
    return (existing_table_weight + new_table_weight) / (
        sampling.strength + total_customers
    )


def root_probability(
    customers: Number, tables: Number, totals: CorpusTotals, sampling: SamplerConfig
) -> Number:
    """Return a word's predictive probability at the root.

    Backs off to a uniform distribution over the vocabulary plus one out-of-vocabulary word.
    """
    uniform_prob = 1 / (totals.n_words + 1)
    return predictive_probability(
        customers, tables, totals.customers, totals.tables, uniform_prob, sampling
    )


def _compute_totals(words: DataFrame, n_singletons: int) -> CorpusTotals:
    sums = words.agg(
        F.sum("count"), F.count("*"), F.sum("customers"), F.sum("tables")
    ).first()
    return CorpusTotals(*((value or 0) + n_singletons for value in sums))


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, bigrams in zip(
            batch["shard"].to_pylist(), decode_bigram_blocks([batch])
        ):
            if len((repeated := bigrams.repeated()).counts):
                yield pa.record_batch(
                    {"sender": [shard], "block": [repeated.to_block()]}
                )


def _init_seating(bigrams: DataFrame, route: Route) -> DataFrame:
    """Build the initial sampler state: one row per word, with one table per dish.

    The ``least_*`` columns preserve these minimum counts as the baseline for later sweeps.
    """
    n_ranges = route.n_ranges

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, contexts, targets, counts in decode_bigram_blocks(batches):
            tables = (
                np.bincount(index, minlength=len(words))
                for index in (targets, contexts)
            )
            yield scatter(
                words, [sum_by_index(targets, counts, len(words)), *tables], n_ranges
            )

    def merge_counts(shard: pa.Table) -> pa.Table:
        return pa.table(
            [column.view(np.int64) for column in sum_by_key(shard, 3)], WORD_COLUMNS
        )

    blocks = shuffle_and_sum(
        bigrams.mapInArrow(compute_partial_counts, BLOCK_SCHEMA), route, 3
    )
    by_shard = route.grouped(blocks, "shard")
    words = by_shard.applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in WORD_COLUMNS)
    )
    return words.withColumns(
        {
            "tables": F.lit(1).cast("long"),
            "least_customers": F.col("customers"),
            "least_context_tables": F.col("context_tables"),
            "seatings": F.array().cast("array<long>"),
        }
    )


def _resample_contexts(
    repeated: DataFrame,
    words: DataFrame,
    totals: CorpusTotals,
    sampling: SamplerConfig,
    sweep: int,
    route: Route,
) -> DataFrame:
    """Resample the table counts of repeated bigrams and return those with ``extra`` tables."""

    def resample_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, contexts, targets, counts = Bigrams.from_block(block["block"][0].as_py())
        customers, tables, context_tables = gather(responses)
        seeds = chained(keys, _sweep_seed(sampling, sweep))
        new_table_weights = sample_new_table_weights(
            context_tables, sampling.discount, sampling.strength, seeds
        )
        weights = (
            new_table_weights[contexts]
            * root_probability(customers, tables, totals, sampling)[targets]
        )
        bigram_seeds = chained(seeds[contexts], keys[targets])
        n_tables = sample_table_counts(counts, weights, sampling.discount, bigram_seeds)
        word_ids = keys.view(np.int64)
        columns = {
            "context": word_ids[contexts],
            "word": word_ids[targets],
            "extra": n_tables - 1,
        }
        return pa.table(columns).filter(n_tables > 1)

    state = words.select("word", "customers", "tables", "context_tables")
    requests = build_lookup_requests(
        repeated, lambda block: Bigrams.from_block(block).words, route
    )
    responses = lookup_values(requests, shuffle_rows_to_blocks(state, route), route, 3)
    by_block = repeated.groupBy("sender").cogroup(responses.groupBy("sender"))
    return by_block.applyInArrow(resample_block, "context long, word long, extra long")


def _resample_root(
    words: DataFrame,
    extra_tables: DataFrame,
    totals: CorpusTotals,
    sampling: SamplerConfig,
    sweep: int,
) -> DataFrame:
    """Aggregate context table counts into root customer counts and resample the root's tables."""
    zero = F.lit(0).cast("long")
    unpivoted = F.stack(F.lit(2), "word", "extra", zero, "context", zero, "extra")
    sums = extra_tables.select(unpivoted.alias("word", "served", "opened")).groupBy(
        "word"
    )
    sums = sums.agg(F.sum("served").alias("served"), F.sum("opened").alias("opened"))
    updated = words.join(sums, "word", "left").withColumns(
        {
            "customers": F.col("least_customers") + F.coalesce("served", zero),
            "context_tables": F.col("least_context_tables")
            + F.coalesce("opened", zero),
        }
    )
    seed = _sweep_seed(sampling, sweep)
    new_table_weight = sample_new_table_weights(
        np.array([totals.tables]), sampling.discount, sampling.strength, seed
    )

    @F.arrow_udf("long")
    def resample(customers: pa.Array, keys: pa.Array) -> pa.Array:
        weights = np.repeat(new_table_weight / (totals.n_words + 1), len(keys))
        seeds = chained(seed.repeat(len(keys)), keys.to_numpy().view(np.uint64))
        return pa.array(
            sample_table_counts(customers.to_numpy(), weights, sampling.discount, seeds)
        )

    return updated.withColumn("tables", resample("customers", "word")).select(
        *words.columns
    )


def _sweep_seed(sampling: SamplerConfig, sweep: int) -> np.ndarray:
    return np.random.SeedSequence([sampling.seed, sweep]).generate_state(1, np.uint64)
