"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Convert the weights to a target word count per source, capped at a maximum number of passes.
2. Divide the mix into fixed-size blocks. Assign each to the source with the highest quotient
   ``target / (2 * blocks assigned + 1)`` among those still below their target. Shards take
   consecutive ranges of this sequence, so each gets integer quotas close to the target proportions.
3. Concatenate each source's documents in a seeded order, once per pass, and split them into the
   allocated number of blocks, truncating the last at the target. A seeded permutation then selects
   the blocks that fill each shard's quota.

Only sizes and ids are shuffled, and large sources are distributed across all tasks.
"""

import heapq
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.functions.arrays import count_below
from areascore.llm.corpus import key_by_doc_id, select_texts
from areascore.llm.words import WORD_PATTERN
from areascore.operators.joins import lookup_join, measured_join
from areascore.runtime.limits import SHUFFLE_PARTITIONS
from areascore.runtime.scratch import materialize

# Weights are specified per source, so a higher cardinality indicates a misconfigured column.
MAX_SOURCES = 100_000
PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "n_blocks": pa.int64(),
        "n_words": pa.int64(),
        "quota_ends": pa.list_(pa.int64()),
        "stride": pa.int64(),
        "shift": pa.int64(),
    }
)

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Output size, block size and sharding settings for a mix.

    The mix targets ``volume`` times the corpus word count, with at most ``max_passes`` passes over
    any source. Blocks contain ``block_words`` words regardless of corpus size.
    """

    volume: float = 1.0
    max_passes: int = 2
    block_words: int = 256
    n_shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        counts = self.max_passes, self.block_words, self.n_shards
        if self.volume < 0 or min(counts) < 1:
            raise ValueError(
                "volume must not be negative, and the counts must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``layout`` holds each document's word count, start offset and source plan."""

    layout: DataFrame
    rules: MixConfig

    def spans(self) -> DataFrame:
        """Return one row for each contiguous span of a document within a block.

        The columns are ``shard``, ``source``, ``block``, ``doc_id``, ``pass_no``, ``first_word``
        and ``n_words``. All blocks have the same length, except for the last block of each source.
        """
        columns = (
            "shard",
            "source",
            "block",
            "doc_id",
            "pass_no",
            "first_word",
            "n_words",
        )
        return self._spans().filter(F.col("n_words") > 0).select(*columns)

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and total words ``taken``."""
        columns = "doc_id", "size", "source_size", "target"
        sampled_words = F.sum("n_words").alias("taken")
        return (
            self._spans().groupBy("row_no", *columns).agg(sampled_words).drop("row_no")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` unchanged, once for each pass that samples them.

        A source's last block may end mid-document. That copy is kept if at least half is sampled.
        """
        passes = self._spans().groupBy("row_no", "doc_id", "version", "size", "pass_no")
        sampled = passes.agg(F.sum("n_words").alias("taken")).filter(
            "2 * taken >= greatest(size, 1)"
        )
        copy_counts = sampled.groupBy(F.col("doc_id").alias("key"), "version").count()
        keyed_docs = key_by_doc_id(docs).withColumn(
            "version", _version("row.source", "row.text")
        )
        if self._has_repeated_rows():
            keyed_docs = keyed_docs.dropDuplicates(["key", "version"])
        joined = measured_join(keyed_docs, materialize(copy_counts), ["key", "version"])
        return joined.select("row", F.explode(F.sequence(F.lit(1), "count"))).select(
            "row.*"
        )

    def _has_repeated_rows(self) -> bool:
        counts = self.layout.groupBy("doc_id", "version").count()
        return not counts.filter(F.col("count") > 1).isEmpty()

    def _spans(self) -> DataFrame:
        """Like :meth:`spans`, but include a zero-word row for each pass that skips a document."""
        block_size = F.lit(self.rules.block_words)
        pass_no = F.explode(F.sequence(F.lit(0), F.lit(self.rules.max_passes - 1)))
        start = F.col("start") + F.col("pass_no") * F.col("source_size")
        end = F.least(start + F.col("size"), F.col("n_words"))
        blocks = F.sequence(
            *(F.call_function("div", pos, block_size) for pos in (start, end - 1))
        )
        exploded = self.layout.withColumn("pass_no", pass_no).withColumn(
            "block", F.explode_outer(F.when(start < end, blocks))
        )
        block = F.col("block")
        span_start = F.greatest(start, block * block_size)
        span_end = F.least(end, (block + 1) * block_size)
        permuted_index = F.try_mod(
            block * F.col("stride") + F.col("shift"), F.col("n_blocks")
        )
        return exploded.withColumn("draw", permuted_index).withColumns(
            {
                "shard": count_below(
                    F.col("quota_ends"), self.rules.n_shards, F.col("draw") + 1
                ),
                "first_word": span_start - start,
                "n_words": F.when(block.isNull(), 0).otherwise(span_end - span_start),
            }
        )


def plan_mix(
    docs: DataFrame, weights: Weights, rules: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` weighted by ``source``. The result is deterministic for a given seed.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that
    takes the sources in code point order and returns their weights. Null is a separate source and
    sorts last. Texts without words are never sampled. Tied quotients resolve to the earlier source.
    See :mod:`areascore.llm.corpus` for how malformed rows are handled.
    """
    metadata = select_texts(docs, F.col("source").cast("string")).select(
        "doc_id",
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        _version("source", "text").alias("version"),
    )
    doc_sizes = materialize(metadata)
    source_sizes = _collect_source_sizes(doc_sizes)
    sources = list(source_sizes)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    caps = [rules.max_passes * size for size in source_sizes.values()]
    targets = allocate_capped_shares(
        Fraction(rules.volume) * sum(source_sizes.values()), source_weights, caps
    )
    plan = docs.sparkSession.createDataFrame(
        _build_source_plan(source_sizes, targets, rules)
    )
    plan = plan.withColumn("origin", F.struct("source"))
    return MixPlan(
        lookup_join(_with_start_offsets(doc_sizes, rules.seed), plan, ["origin"]), rules
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    nonzero_indices = (i for i, weight in enumerate(exact_weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / exact_weights[i]):
        shares[i] = min(Fraction(caps[i]), total * exact_weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return shares


def apportion_sainte_lague(
    votes: Sequence[Fraction], seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate ``seats`` by highest quotient ``votes / (2 * allocated + 1)``, up to ``limits``."""
    # Rounding with a divisor that under-allocates yields an intermediate state of the sequential
    # algorithm, so only the last few seats need the heap.
    seats_per_vote = Fraction(max(0, seats - len(votes))) / (sum(votes) or 1)
    allocated = [
        min(limit, int(vote * seats_per_vote + Fraction(1, 2)))
        for vote, limit in zip(votes, limits)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(make_heap_entry(party) for party, vote in enumerate(votes) if vote)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        if allocated[party] < limits[party]:
            allocated[party] += 1
            remaining_seats -= 1
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def _version(source_column: str, text_column: str) -> Column:
    """Hash the source and text to distinguish different documents that share an id."""
    return F.xxhash64(
        F.col(source_column).cast("string"), F.coalesce(text_column, F.lit(""))
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    rows = doc_sizes.groupBy("origin.source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source)))


def _build_source_plan(
    sizes: Mapping[Source, int], targets: Sequence[Fraction], rules: MixConfig
) -> pa.Table:
    """Compute each source's block count, cumulative shard quotas and seeded permutation."""
    required_blocks = [-(-round(target) // rules.block_words) for target in targets]
    cumulative_quotas = [
        apportion_sainte_lague(
            targets,
            sum(required_blocks) * (shard + 1) // rules.n_shards,
            required_blocks,
        )
        for shard in range(rules.n_shards)
    ]
    rows = []
    for (source, size), target, quota_ends in zip(
        sizes.items(), targets, zip(*cumulative_quotas)
    ):
        n_blocks, n_words = quota_ends[-1], round(target)
        permutation = _affine_permutation(
            n_blocks, random.Random(f"{rules.seed} {source!r}")
        )
        rows.append(
            (source, size, float(target), n_blocks, n_words, quota_ends, *permutation)
        )
    return pa.Table.from_pylist(
        [dict(zip(PLAN_SCHEMA.names, row)) for row in rows], PLAN_SCHEMA
    )


def _affine_permutation(n: int, rng: random.Random) -> tuple[int, int]:
    """Choose parameters so ``(i * stride + shift) % n`` is a bijection without 64-bit overflow."""
    if n < 2:
        return 1, 0
    while math.gcd(stride := rng.randrange(1, min(n, 2**62 // n)), n) != 1:
        continue
    return stride, rng.randrange(n)


def _with_start_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``row_no`` and ``start``, each document's word offset in its source's seeded order.

    Documents are ordered by hash, so the leading hash bits split each source into balanced buckets.
    """
    bucket_bits = (4 * SHUFFLE_PARTITIONS.get(doc_sizes.sparkSession)).bit_length()
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    bucketed = doc_sizes.withColumns(
        {"lot": doc_hash, "slice": F.shiftright(doc_hash, 64 - bucket_bits)}
    )
    bucket_words = F.sum("size")
    source_window = Window.partitionBy("origin").orderBy("slice")
    offsets = bucketed.groupBy("origin", "slice").agg(
        (F.sum(bucket_words).over(source_window) - bucket_words).alias("offset")
    )
    bucket_window = Window.partitionBy("origin", "slice").orderBy(
        "lot", "doc_id", "version"
    )
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (F.col("offset") + running_total - F.col("size")).alias("start")
    with_offsets = bucketed.join(offsets, ["origin", "slice"]).select(
        *doc_sizes.columns, start
    )
    return materialize(
        with_offsets.withColumn("row_no", F.monotonically_increasing_id())
    )
