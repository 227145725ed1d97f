"""Exact edit-distance join that uses signatures as blocking keys.

Two strings within ``d`` edits become equal after at most ``d`` deletions from each, so short
strings use all their deletion variants as signatures. Only near-identical strings share one, so
signatures stay selective even with a common word like 'heights'. Long strings have too many
variants and are split into ``d + 1`` segments instead; ``d`` edits leave at least one unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.runtime.limits import spread

# Reference strings up to this length use deletion signatures; longer ones use segment signatures.
SHORT_TEXT = 48


def find_similar_texts(
    queries: DataFrame, reference: DataFrame, max_edits: int
) -> DataFrame:
    """Return every (``query``, ``text``) pair within ``max_edits``, with its ``distance``.

    The Levenshtein distance counts insertions, deletions and substitutions of code points. Both
    inputs are deduplicated, so each pair appears once.
    """
    # Partition by hash: repartitioning by the text itself would be optimized away after distinct.
    queries = spread(queries.select("query").dropna().distinct(), F.xxhash64("query"))
    reference = spread(reference.select("text").dropna().distinct(), F.xxhash64("text"))
    query_length = F.length("query")
    text_length = F.length("text")

    probes = _deletion_signatures(
        queries.filter(query_length <= SHORT_TEXT + max_edits), max_edits
    ).union(
        _pieces(
            queries.filter(query_length > SHORT_TEXT - max_edits),
            max_edits,
            drift=max_edits,
        )
    )
    index = _deletion_signatures(
        reference.filter(text_length <= SHORT_TEXT), max_edits
    ).union(_pieces(reference.filter(text_length > SHORT_TEXT), max_edits, drift=0))
    # Force a sort-merge join: the planner uses pre-explode sizes and would broadcast a huge table.
    candidates = probes.join(index.hint("merge"), "signature")
    return (
        candidates.select("query", "text")
        .distinct()
        .withColumn("distance", F.levenshtein("query", "text", max_edits))
        .filter(F.col("distance") >= 0)
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of the single input column with up to ``max_edits`` characters deleted."""
    (text_col,) = texts.columns
    variant, position = F.col("rest"), F.col("at")
    shortened = F.when(
        position > 0, F.overlay(variant, F.lit(""), position, 1)
    ).otherwise(variant)
    variants = texts.withColumns(
        {"rest": F.col(text_col), "at": F.length(text_col) + 1}
    )
    for _ in range(max_edits):
        # Delete right to left to generate each set of positions once; position 0 is a no-op.
        variants = variants.withColumn(
            "at", _explode_range(0, F.greatest(position - 1, F.lit(0)))
        )
        variants = variants.withColumn("rest", shortened)
    return variants.select(text_col, F.xxhash64(variant).alias("signature"))


def _pieces(texts: DataFrame, max_edits: int, drift: int) -> DataFrame:
    """Hash the single input column's segments, varying text length and offset by up to ``drift``."""
    (text_col,) = texts.columns
    length = F.col("length")
    segment_idx = F.col("piece")
    start, end = (
        (length * i / (max_edits + 1)).cast("int")
        for i in (segment_idx, segment_idx + 1)
    )
    segment = F.substring(text_col, start + F.col("shift") + 1, end - start)
    return (
        texts.withColumn(
            "length",
            _explode_range(F.length(text_col) - drift, F.length(text_col) + drift),
        )
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-drift, drift))
        .select(text_col, F.xxhash64(length, segment_idx, segment).alias("signature"))
    )
