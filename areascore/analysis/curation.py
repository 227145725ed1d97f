"""Deduplicate and validate sales and remove outliers before computing prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.analysis.sale_audits import with_robust_z_scores
from areascore.config import Settings
from areascore.functions.text import suburb_name_key
from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize
from areascore.stages.deliveries import has_sale_key, get_latest_versions
from areascore.stages.sales import valid_sales
from areascore.stages.suburbs import build_name_index


def curate_sales(
    raw_sales: DataFrame,
    suburbs: DataFrame,
    suggestions: DataFrame,
    settings: Settings,
    z_threshold: float,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the cleaned sales, each matched to one suburb, and row counts for each step.

    In order, the steps keep each sale's latest record, drop multi-property dealings, validate,
    resolve each locality to a single suburb, and drop price outliers within each suburb.
    """
    latest = materialize(get_latest_versions(raw_sales.filter(has_sale_key())))
    bulk_dealings = (
        latest.groupBy("dealing_number")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    non_bulk = materialize(
        lookup_join(latest, bulk_dealings, ["dealing_number"], "left_anti")
    )
    validated = valid_sales(non_bulk, settings, settings.history)
    locality_lookup = resolve_localities(
        validated.select("name_key").distinct(), suburbs, suggestions
    )
    resolved = materialize(
        lookup_join(validated, locality_lookup, ["name_key"], "left")
    )
    scored = with_robust_z_scores(resolved.dropna(subset="suburb_id"), "suburb_id")
    curated = materialize(
        scored.filter(~(F.abs("robust_z") > z_threshold).eqNullSafe(True))
    )

    n_raw, n_keyed = raw_sales.agg(F.count("*"), F.count_if(has_sale_key())).first()
    n_latest, n_non_bulk, n_curated = (df.count() for df in (latest, non_bulk, curated))
    match_counts = dict(resolved.groupBy("matched_by").count().collect())
    n_valid = sum(match_counts.values())
    n_unmatched = match_counts.get(None, 0)
    return curated, {
        "n_raw": n_raw,
        "dropped_keyless": n_raw - n_keyed,
        "dropped_repeats": n_keyed - n_latest,
        "dropped_bulk_dealings": n_latest - n_non_bulk,
        "dropped_invalid_or_old": n_non_bulk - n_valid,
        "recovered_by_format": match_counts.get("format", 0),
        "recovered_by_spelling": match_counts.get("spelling", 0),
        "dropped_unmatched": n_unmatched,
        "dropped_outliers": n_valid - n_unmatched - n_curated,
        "n_kept": n_curated,
    }


def resolve_localities(
    names: DataFrame, suburbs: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Resolve each ``name_key`` to a ``suburb_id``, recording the match method in ``matched_by``.

    Tries an exact match, then a normalized match, then a fuzzy match. The first method that finds
    any suburb takes precedence. If it finds several, the name is dropped as ambiguous.
    """

    def build_match(method: str, suburb_id: Column, n_suburbs: Column) -> Column:
        fields = (
            suburb_id.alias("suburb_id"),
            n_suburbs.alias("n"),
            F.lit(method).alias("matched_by"),
        )
        return F.struct(*fields).alias(method)

    by_name = build_name_index(suburbs).groupBy("name_key")
    exact_matches, normalized_matches = (
        by_name.agg(build_match(method, F.min("suburb_id"), F.count("*")))
        for method in ("name", "format")
    )
    fuzzy_matches = suggestions.select(
        "name_key", build_match("spelling", F.col("suburb_id"), F.col("n_tied"))
    )
    return (
        names.withColumn("cleaned", suburb_name_key(F.col("name_key")))
        .join(
            normalized_matches.withColumnRenamed("name_key", "cleaned"),
            "cleaned",
            "left",
        )
        .join(exact_matches, "name_key", "left")
        .join(fuzzy_matches, "name_key", "left")
        .select("name_key", F.coalesce("name", "format", "spelling").alias("first"))
        .filter(F.col("first.n") == 1)
        .select("name_key", "first.suburb_id", "first.matched_by")
    )
