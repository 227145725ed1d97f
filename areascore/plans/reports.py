"""Summary reports for manually reviewing a build: counts, extremes and spot checks.

If ``output_dir`` is given, a report reads the build stored there instead of the input tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.analysis.market import get_top_names_by_sales
from areascore.analysis.score_audits import describe_pillars, count_non_nulls
from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.measures import rounded_sort_key
from areascore.operators.joins import left_join_all
from areascore.operators.quantiles import Quantile, grouped_quantiles
from areascore.operators.ranking import top_and_bottom_rows, with_row_numbers, top_rows
from areascore.plans.stored import StoredBuild
from areascore.plans.study import Study
from areascore.sources.tables import PROPERTY_SALES, SUBURB_BOUNDARIES
from areascore.stages.sales import compute_staging_counts
from areascore.stages.suburbs import compute_scope_counts

BY_NAME = ("suburb_name", "suburb_id")
SPOT_CHECK_NAMES = ("Quorrambel", "Quorrambel Beach", "Vexholm", "Tindrawell")


def boundary_scope_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the boundary records that have a geometry, are in-state and are in the study area."""
    return compute_scope_counts(
        Study(spark, data_dir).read(SUBURB_BOUNDARIES), settings
    )


def sales_load_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report sales counts after cleaning and scoping, with date range and suburb coverage."""
    analysis = Study(spark, data_dir, settings)
    return compute_staging_counts(
        analysis.read(PROPERTY_SALES), analysis.suburbs, settings
    )


def busiest_suburbs(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    min_sales: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top suburb names by sales in the last year, with median price and latest sale."""
    results = _load_results(spark, data_dir, settings, output_dir)
    if not output_dir:
        valid_sales = results.valid_sales(settings.current_window)
        return get_top_names_by_sales(valid_sales, results.suburbs, k, min_sales)
    # Stored sales are already matched to suburbs, so use the exact name as the join key.
    name = F.col("suburb_name")
    sales = results.staged_sales(results.settings.current_window).withColumn(
        "name_key", name
    )
    names = results.suburbs.dropDuplicates(["suburb_name"]).withColumn(
        "suburb_name_norm", name
    )
    return get_top_names_by_sales(sales, names, k, min_sales)


def top_income_suburbs(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    residents_above: int = 1000,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top suburbs above a population cutoff by median household income, nulls last."""
    results = _load_results(spark, data_dir, settings, output_dir)
    joined = left_join_all(
        results.suburbs, [results.population, results.household_medians], "suburb_id"
    )
    eligible = joined.filter(F.col("total_pop") > residents_above).select(
        "suburb_id",
        "suburb_name",
        "total_pop",
        F.col("median_hhd_inc_weekly").alias("hhd_inc_wk"),
        F.col("median_rent_weekly").alias("rent_wk"),
        "median_age",
    )
    return top_rows(eligible, [F.desc_nulls_last("hhd_inc_wk"), *BY_NAME], k)


def crime_match_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the suburbs matched to crime data, and those with and without a crime rate."""
    return _load_results(spark, data_dir, settings, output_dir).crime_rates.agg(
        F.count("*").alias("n_rows"),
        F.count("offences_12mo").alias("n_matched"),
        F.count("crime_per_1000").alias("n_rated"),
        F.count_if(F.col("crime_per_1000").isNull()).alias("n_suppressed"),
    )


def crime_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    min_residents: int = 1000,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the lowest and highest crime rates among suburbs with at least ``min_residents``."""
    rate = F.col("crime_per_1000")
    eligible = (
        _load_results(spark, data_dir, settings, output_dir)
        .crime_rates.filter(rate.isNotNull() & (F.col("total_pop") >= min_residents))
        .select("suburb_id", "suburb_name", "total_pop", "offences_12mo", rate)
    )
    extremes = top_and_bottom_rows(
        eligible, rounded_sort_key(rate), BY_NAME, k, ("lowest", "highest")
    )
    return extremes.withColumn("crime_per_1000", F.round(rate, 1))


def commute_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the minimum, median and maximum commute time in minutes."""
    minutes_col = "commute_minutes_cbd"
    summary = grouped_quantiles(
        _load_results(spark, data_dir, settings, output_dir).commutes,
        [],
        {"median": Quantile(minutes_col)},
        F.min(minutes_col).alias("min"),
        F.max(minutes_col).alias("max"),
    )
    stat_names = "min", "median", "max"
    return summary.select(
        *(F.round(name, 1).alias(f"{name}_minutes") for name in stat_names)
    )


def commute_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the suburbs closest to and farthest from the commute destination."""
    commutes = _load_results(spark, data_dir, settings, output_dir).commutes
    distance = rounded_sort_key(F.col("distance_km"))
    extremes = top_and_bottom_rows(
        commutes, distance, BY_NAME, k, ("closest", "farthest")
    )
    return extremes.select("side", "position", *_commute_columns())


def commute_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = SPOT_CHECK_NAMES,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up distance and commute time by exact suburb name, nearest first."""
    commutes = _load_results(spark, data_dir, settings, output_dir).commutes
    matched = commutes.filter(F.col("suburb_name").isin(*names))
    ordered = with_row_numbers(
        matched, [rounded_sort_key(F.col("distance_km")), *BY_NAME]
    )
    return ordered.select(F.col("position").cast("int"), *_commute_columns())


def suburb_name_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "bay",
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Find suburbs whose name contains ``text``, ignoring case, with rounded centroid and area."""
    is_match = F.col("suburb_name_norm").contains(F.lower(F.lit(text)))
    return (
        _load_results(spark, data_dir, settings, output_dir)
        .suburbs.filter(is_match)
        .select(
            "suburb_id",
            "suburb_name",
            F.round("centroid_lat", 4).alias("lat"),
            F.round("centroid_lon", 4).alias("lon"),
            F.round("area_sqkm", 2).alias("km2"),
        )
    )


def column_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the non-null values in each fact table column, highest count first."""
    return count_non_nulls(_load_results(spark, data_dir, settings, output_dir).fact)


def pillar_statistics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the mean, spread, clip bounds and clipped suburb count for each pillar."""
    return describe_pillars(Study(spark, data_dir, settings).raw_pillars, settings)


def _load_results(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> Study | StoredBuild:
    if output_dir:
        return StoredBuild(spark, output_dir, settings)
    return Study(spark, data_dir, settings)


def _commute_columns() -> list[Column | str]:
    km = F.round("distance_km", 2)
    minutes = F.round("commute_minutes_cbd", 1)
    return ["suburb_id", "suburb_name", km.alias("km"), minutes.alias("minutes")]
