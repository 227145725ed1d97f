"""Audits of name matching. The name is the only join key from sales and crime records to suburbs.

Records are always aggregated to one row per name first, so frequent names do not skew the joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.text import short_name, source_name_key, suburb_name_key
from areascore.operators.fuzzy import find_similar_texts
from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize
from areascore.stages.suburbs import with_location_and_scope, build_name_index


def find_unmatched_names(
    raw_sales: DataFrame,
    crime_counts: DataFrame,
    boundaries: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each unmatched ``name_key`` per ``source``, with its row count and ``cause``.

    The cause is 'blank' for an empty name, 'format' if only a qualifier or repeated space prevents
    a match, 'out_of_scope' for a suburb outside the study area, and otherwise 'unknown'.
    """
    sale_names = raw_sales.select(F.lit("sales"), "property_locality")
    names = sale_names.union(crime_counts.select(F.lit("crime"), "suburb")).toDF(
        "source", "name"
    )
    counts = names.groupBy(
        "source", source_name_key(F.col("name")).alias("name_key")
    ).agg(F.count("*").alias("n_rows"))
    scope_lookup = (
        with_location_and_scope(boundaries, settings)
        .groupBy("suburb_name_norm")
        .agg(F.count_if("in_scope") > 0)
    )
    cause = (
        F.when(F.col("name_key") == "", "blank")
        .when(F.col("cleaned_in_scope"), "format")
        .when(~F.col("cleaned_in_scope"), "out_of_scope")
        .otherwise("unknown")
    )
    return (
        counts.join(scope_lookup.toDF("name_key", "matched"), "name_key", "left")
        .filter(~F.col("matched").eqNullSafe(True))
        .withColumn("cleaned", suburb_name_key(F.col("name_key")))
        .join(scope_lookup.toDF("cleaned", "cleaned_in_scope"), "cleaned", "left")
        .select("source", "name_key", "n_rows", cause.alias("cause"))
    )


def suggest_suburbs(
    unmatched: DataFrame, suburbs: DataFrame, max_edits: int
) -> DataFrame:
    """Match each unknown name to the suburb whose unqualified name is closest by edit distance.

    Ties are broken by the smallest id, and ``n_tied`` counts them to expose ambiguous matches.
    """
    unknown = unmatched.filter(F.col("cause") == "unknown")
    names = materialize(
        unknown.groupBy("name_key").agg(F.sum("n_rows").alias("n_rows"))
    )
    candidates = suburbs.groupBy(
        short_name(F.col("suburb_name_norm")).alias("text")
    ).agg(F.min("suburb_id").alias("suburb_id"), F.count("*").alias("n_suburbs"))
    pairs = find_similar_texts(
        names.select(F.col("name_key").alias("query")), candidates, max_edits
    )
    counts_by_distance = [
        F.sum(F.when(F.col("distance") == distance, F.col("n_suburbs")))
        for distance in range(max_edits + 1)
    ]
    best_matches = (
        lookup_join(pairs, candidates, ["text"])
        .groupBy(F.col("query").alias("name_key"))
        .agg(
            F.min_by("suburb_id", F.struct("distance", "suburb_id")).alias("suburb_id"),
            F.min("distance").alias("distance"),
            F.get(F.array(*counts_by_distance), F.min("distance")).alias("n_tied"),
        )
    )
    return names.join(best_matches, "name_key", "left").fillna(0, subset="n_tied")


def find_name_collisions(
    valid_sales: DataFrame, spellings: DataFrame, suburbs: DataFrame
) -> DataFrame:
    """Return the name keys that cause join fan-out, with the number of extra rows each one adds.

    A key fans out if several suburbs share it or if it has several spellings in the crime data.
    """
    ids_by_name = (
        build_name_index(suburbs)
        .groupBy("name_key")
        .agg(F.collect_list("suburb_id").alias("ids"))
    )
    spelling_counts = spellings.groupBy("name_key").agg(
        F.count("*").alias("n_crime_spellings")
    )
    sale_counts = valid_sales.groupBy("name_key").agg(F.count("*").alias("n_sales"))
    n_suburbs = F.size("ids")
    n_spellings = F.col("n_crime_spellings")
    return (
        ids_by_name.join(spelling_counts, "name_key", "left")
        .filter((n_suburbs > 1) | (n_spellings > 1))
        .join(sale_counts, "name_key", "left")
        .fillna(0, subset=["n_crime_spellings", "n_sales"])
        .select(
            F.col("name_key").alias("suburb_name_norm"),
            F.sort_array("ids").alias("suburb_ids"),
            n_spellings,
            (F.col("n_sales") * (n_suburbs - 1)).alias("extra_sale_rows"),
            (F.greatest(n_spellings - 1, F.lit(0)) * n_suburbs).alias(
                "extra_crime_rows"
            ),
        )
    )
