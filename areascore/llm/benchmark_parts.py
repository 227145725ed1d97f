"""Co-partition texts with a benchmark that is too large to broadcast.

A window can match an item only if they share a minimum fraction of the item's weight. The most
frequent shingles, such as those of a common question template, are assumed to be shared, up to half
that threshold. The others are the item's *anchors*, and must supply the remaining weight. A join on
the anchors finds candidate texts, and each is sent only to the partitions with its candidate items.

No match is missed, and the number of passes over the corpus is independent of the benchmark's size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areascore.llm.corpus import ROW_BYTES, materialize_text_pass, iter_text_chunks
from areascore.llm.shingles import MatchRules, split_normalized_words, build_shingles
from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import Scratch, materialize

COGROUP_KEYS = ("part", "lane")
# A Bloom filter of at most 32 MiB drops most non-anchor shingles before the join.
MAX_BLOOM_WORDS = 2**22
ANCHORS_PER_WORD = 2
# Text searched per task, as a multiple of the partition size, to amortize indexing the partition.
TEXT_PER_PART = 4


def copartition_texts_and_items(
    texts: DataFrame, items: DataFrame, n_parts: int, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Key texts and items by ``part`` and ``lane`` so each candidate pair shares exactly one group.

    A partition that many texts need is salted: its items are replicated across several lanes, so
    both sides of a group stay bounded.
    """
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), n_parts))
    with Scratch().collecting() as scratch:
        item_texts = items.select(F.xxhash64("text").alias("wording"), "text", "part")
        anchors = _select_anchors(item_texts.drop("part").distinct(), rules)
        parts = item_texts.drop("text").distinct()
        candidates = materialize(_find_candidate_pairs(texts, anchors, rules))
        doc_parts = (
            lookup_join(candidates, parts, ["wording"])
            .select("doc_id", "part")
            .distinct()
        )
        routed = texts.join(materialize(doc_parts), "doc_id")
    routed = materialize(routed)
    scratch.free()

    load = F.sum(F.length("text") + ROW_BYTES) / (TEXT_PER_PART * rules.max_part_chars)
    lane_counts = materialize(routed.groupBy("part").agg(F.ceil(load).alias("n_lanes")))
    # Hashing the partition id also spreads exact duplicates, and is stable across task retries.
    salt = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("n_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    return (
        lookup_join(routed, lane_counts, ["part"]).select(
            "doc_id", "text", "part", salt.alias("lane")
        ),
        lookup_join(items, lane_counts, ["part"]).select(
            *items.columns, all_salts.alias("lane")
        ),
    )


def _select_anchors(item_texts: DataFrame, rules: MatchRules) -> DataFrame:
    """Return each item text's anchors with their ``weight`` and the required total, ``needs``."""
    schema = "wording long, width int, shingle long, weight long"
    exploded = item_texts.mapInArrow(partial(_shingle_items, rules=rules), schema)
    summed = exploded.groupBy("wording", "width", "shingle").agg(
        F.sum("weight").alias("weight")
    )
    shingles = materialize_text_pass(summed)
    counts = (
        shingles.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    by_wording = Window.partitionBy("wording")
    by_frequency_desc = by_wording.orderBy(F.desc_nulls_last("uses"), "shingle")
    min_overlap = F.sum("weight").over(by_wording) * rules.least_share
    is_anchor = F.sum("weight").over(by_frequency_desc) > min_overlap / 2
    flagged = lookup_join(shingles, counts, ["shingle"], "left").withColumn(
        "is_anchor", is_anchor
    )
    assumed_overlap = F.sum(
        F.when(F.col("is_anchor"), 0).otherwise(F.col("weight"))
    ).over(by_wording)
    anchors = flagged.withColumn(
        "needs", F.floor(min_overlap) - assumed_overlap
    ).filter("is_anchor")
    return materialize(anchors.drop("uses", "is_anchor"))


def _find_candidate_pairs(
    texts: DataFrame, anchors: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the (``doc_id``, ``wording``) pairs whose shared anchor weight meets the threshold."""
    widths = [row.width for row in anchors.select("width").distinct().collect()]
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(anchors)
    )

    def prefilter_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_normalized_words(chunk["text"])
            bits = bloom_filter.value
            for width in widths:
                shingles, bounds = build_shingles(words, width)
                hashes = shingles.hashes.view(np.int64)
                sizes = np.diff(bounds)
                is_hit = (bits[(hashes >> 6) % len(bits)] >> (hashes & 63) & 1).astype(
                    bool
                )
                if rules.needs_whole_text(width):
                    is_hit &= np.repeat(sizes == 1, sizes)
                doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
                yield pa.record_batch(
                    {"doc_id": doc_ids[is_hit], "shingle": hashes[is_hit]}
                )

    hits = materialize_text_pass(
        texts.mapInArrow(prefilter_shingles, "doc_id long, shingle long").distinct()
    )
    by_pair = lookup_join(hits, anchors, ["shingle"]).groupBy(
        "doc_id", "wording", "needs"
    )
    candidates = by_pair.agg(F.sum("weight").alias("weight")).filter("weight >= needs")
    return candidates.select("doc_id", "wording")


def _build_bloom_filter(anchors: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the anchors as an array of 64-bit words."""
    words = np.zeros(
        min(anchors.count() // ANCHORS_PER_WORD + 1, MAX_BLOOM_WORDS), np.int64
    )
    index = F.pmod(F.shiftright("shingle", 6), len(words)).cast("int").alias("place")
    bitmasks = (
        anchors.groupBy(index)
        .agg(F.expr("bit_or(shiftleft(1L, shingle & 63))"))
        .toArrow()
    )
    words[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return words


def _shingle_items(
    batches: Iterable[pa.RecordBatch], rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        widths = rules.widths_of(split_normalized_words(chunk["text"]))
        for width in np.unique(widths[widths > 0]).tolist():
            width_group = chunk.filter(widths == width)
            shingles, bounds = build_shingles(
                split_normalized_words(width_group["text"]), width
            )
            yield pa.record_batch(
                {
                    "wording": np.repeat(
                        width_group["wording"].to_numpy(), np.diff(bounds)
                    ),
                    "width": np.full(bounds[-1], width, np.int32),
                    "shingle": shingles.hashes.view(np.int64),
                    "weight": shingles.weights,
                }
            )
