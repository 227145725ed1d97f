"""Jobs for detailed crime analysis beyond a single rate per suburb."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.analysis import offences
from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.measures import suppressed_rate
from areascore.plans.study import Study
from areascore.sources.tables import (
    CRIME_COUNTS,
    MESH_BLOCKS,
    REGIONAL_POPULATION,
    Table,
)
from areascore.sources.warehouse import Warehouse

CRIME_HISTORY = Table(
    "crime_history",
    {**CRIME_COUNTS.columns, "month_start": "date", "offences": "bigint"},
)


def crime_history_long(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide crime table and write one row per record and month with a nonzero count."""
    unpivoted = offences.unpivot_nonzero_counts(
        Study(spark, data_dir).read(CRIME_COUNTS)
    )
    return Warehouse(spark, output_dir).replace(CRIME_HISTORY, unpivoted)


def crime_rate_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each suburb's yearly offence count and crime rate over the full history."""
    analysis = Study(spark, data_dir, settings)
    counts = analysis.read(CRIME_COUNTS)
    return offences.compute_yearly_rates(
        counts, analysis.suburbs, analysis.population, settings
    )


def crime_category_mix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each suburb's recent offences by category with the area-wide distribution."""
    analysis = Study(spark, data_dir, settings)
    return offences.compute_category_shares(analysis.crime_records, analysis.suburbs)


def crime_rates_current_population(
    spark: SparkSession,
    data_dir: str,
    *,
    estimate_column: str = "erp_2025",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute crime rates from current population estimates alongside the census-based rates."""
    analysis = Study(spark, data_dir, settings, [estimate_column])
    mesh_blocks = analysis.read(MESH_BLOCKS)
    estimates = analysis.read(REGIONAL_POPULATION)
    population = offences.estimate_current_population(
        mesh_blocks, estimates, estimate_column
    )
    rate = suppressed_rate(
        F.col("offences_12mo"), F.col("current_pop"), settings.crime_min_pop
    )
    return (
        analysis.crime_rates.select(
            "suburb_id", "offences_12mo", "total_pop", "crime_per_1000"
        )
        .join(population, "suburb_id", "left")
        .withColumn("current_per_1000", rate)
    )
