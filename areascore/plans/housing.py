"""Housing market jobs that analyse prices in more detail than a single median per suburb."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from areascore.analysis import market, repeat_sales
from areascore.analysis.places import get_primary_regions
from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.dates import Period
from areascore.plans.study import Study
from areascore.sources.tables import MESH_BLOCKS
from areascore.stages.sales import AREA_COLUMNS, DWELLING_COLUMNS


def dwelling_type_affordability(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute prices and affordability by dwelling type, so units do not inflate suburb scores."""
    analysis = Study(spark, data_dir, settings, DWELLING_COLUMNS)
    sales = analysis.valid_sales(*settings.price_windows)
    return market.compute_affordability_by_type(sales, analysis.suburbs, settings)


def rolling_median_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 48,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each suburb's rolling 12-month median by month, to show if growth is sustained."""
    analysis = Study(spark, data_dir, settings)
    sales = analysis.valid_sales(settings.history)
    return market.compute_rolling_medians(sales, analysis.suburbs, settings, months)


def sale_price_scaling(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each staged sale's market-wide rank, z-score, clipped price and score."""
    return market.rank_sale_prices(
        Study(spark, data_dir, settings).staged_sales(), settings
    )


def region_price_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up yearly sales, median price and share within budget by council, region and overall."""
    analysis = Study(spark, data_dir, settings)
    regions = get_primary_regions(analysis.read(MESH_BLOCKS))
    return market.rollup_regional_prices(analysis.staged_sales(), regions, settings)


def price_to_income_ratios(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each suburb's ratios of median price to income and rent (rank 1: most affordable)."""
    analysis = Study(spark, data_dir, settings)
    return market.compute_income_ratios(analysis.prices, analysis.household_medians)


def price_per_sqm(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the past year's price per square metre quartiles by suburb and dwelling type."""
    analysis = Study(spark, data_dir, settings, DWELLING_COLUMNS + AREA_COLUMNS)
    return market.compute_price_per_sqm_quartiles(
        analysis.valid_sales(settings.current_window), analysis.suburbs
    )


def comparable_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    max_age_days: int = 365,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each recent sale's premium over the previous ``k`` sales of its type and suburb."""
    analysis = Study(spark, data_dir, settings, ["property_id", *DWELLING_COLUMNS])
    start_date = max(
        settings.current_window.start - timedelta(max_age_days), settings.history.start
    )
    sales = analysis.valid_sales(Period(start_date))
    return market.with_comparables(sales, analysis.suburbs, settings, k, max_age_days)


def repeat_sale_pairs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pair consecutive sales of the same property, with the days held and annualized return."""
    history_to_date = Period(settings.history.start, settings.as_of)
    analysis = Study(spark, data_dir, settings, ["property_id"])
    return repeat_sales.pair_repeat_sales(analysis.valid_sales(history_to_date))


def repeat_sales_index(
    spark: SparkSession,
    data_dir: str,
    *,
    max_ratio: float = 3.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute a quarterly repeat-sales price index to cross-check median-based growth."""
    pairs = repeat_sale_pairs(spark, data_dir, settings=settings)
    return repeat_sales.compute_quarterly_index(pairs, max_ratio)
