"""Sketch-based estimates: a single pass and fixed memory per group, with known error bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.config import PILLARS, Settings
from areascore.functions.measures import clipped_score
from areascore.operators.scaling import collect_as_literals
from areascore.stages.pillars import RAW_COLUMNS, is_priced
from areascore.stages.prices import with_price_window
from areascore.stages.suburbs import join_suburbs_by_name

# The quantile sketch's relative rank error is at most 1 / accuracy.
MEDIAN_ACCURACY = 1000
CLIP_ACCURACY = 10_000
# A theta sketch keeps 2 ** 14 hashes: exact below that cardinality, about 0.8% error above it.
HLL_LG_CONFIG_K = 14


def estimate_medians(
    valid_sales: DataFrame, suburbs: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate each suburb's median price in the current and base windows, within 0.1% by rank."""
    median = F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).cast("double")
    per_name = (
        with_price_window(valid_sales, settings)
        .groupBy("name_key", "price_window")
        .agg(F.count("*").alias("n_sales"), median.alias("approx_median"))
    )
    return join_suburbs_by_name(per_name, suburbs)


def estimate_scores(pillars: DataFrame, settings: Settings) -> DataFrame:
    """Return one score per priced suburb and non-null raw signal, using approximate clip bounds."""
    approx_quantiles = [
        F.percentile_approx(raw_column, list(settings.clip), CLIP_ACCURACY).alias(
            raw_column
        )
        for raw_column in RAW_COLUMNS
    ]
    bounds = collect_as_literals(pillars.agg(*approx_quantiles))
    signals = [
        F.struct(
            F.lit(pillar).alias("pillar"),
            F.col(raw_column).alias("raw_value"),
            bounds[raw_column][0].alias("clip_low"),
            bounds[raw_column][1].alias("clip_high"),
        )
        for pillar, raw_column in zip(PILLARS, RAW_COLUMNS)
    ]
    score = clipped_score(F.col("raw_value"), F.col("clip_low"), F.col("clip_high"))
    return (
        pillars.filter(is_priced())
        .select("suburb_id", F.inline(F.array(*signals)))
        .dropna(subset="raw_value")
        .withColumn("score", score)
    )


def estimate_turnover(valid_sales: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Count sales and estimate distinct properties per suburb and year. Totals are labelled 'all'.

    Totals merge the finest-grained sketches, so each sale is read once. A theta sketch keeps the
    smallest hashes, which makes its estimate independent of row order and duplicates.
    """
    sketches = (
        valid_sales.dropna(subset="property_id")
        .groupBy("name_key", F.year("contract_date").alias("year"))
        .agg(
            F.count("*").alias("n_sales"),
            F.theta_sketch_agg("property_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    approx_distinct = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", HLL_LG_CONFIG_K)
    )
    return (
        join_suburbs_by_name(sketches, suburbs)
        .cube("suburb_id", "year")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            approx_distinct.alias("approx_properties"),
        )
        .select(
            F.coalesce("suburb_id", F.lit("all")).alias("area"),
            F.coalesce(F.col("year").cast("string"), F.lit("all")).alias("period"),
            "n_sales",
            "approx_properties",
        )
    )
