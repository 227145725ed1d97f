"""Approximate jobs that run in a single pass and fixed memory, with small, documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.analysis import estimates
from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.text import source_name_key
from areascore.operators.frequent import frequent_values
from areascore.plans.study import Study
from areascore.sources.tables import PROPERTY_SALES


def approx_suburb_medians(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each suburb's current and base median price, with a rank error of at most 0.1%."""
    analysis = Study(spark, data_dir, settings)
    sales = analysis.valid_sales(*settings.price_windows)
    return estimates.estimate_medians(sales, analysis.suburbs, settings)


def approx_pillar_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the pillar scores using approximate clip bounds with a rank error of at most 0.01%."""
    return estimates.estimate_scores(
        Study(spark, data_dir, settings).raw_pillars, settings
    )


def approx_distinct_properties(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct properties sold, per suburb and year and in total."""
    analysis = Study(spark, data_dir, settings, ["property_id"])
    return estimates.estimate_turnover(
        analysis.valid_sales(settings.history), analysis.suburbs
    )


def approx_busiest_localities(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the most frequent locality names in the raw sales feed, before cleaning or matching.

    Includes every name in more than ``share`` of the rows, and none in less than ``share / 2``.
    """
    raw_sales = Study(spark, data_dir).read(PROPERTY_SALES)
    # A threshold midway between the two bounds allows for sketch error in either direction.
    frequent = frequent_values(
        raw_sales, source_name_key(F.col("property_locality")), 0.75 * share
    )
    return frequent.withColumnRenamed("value", "name_key")
