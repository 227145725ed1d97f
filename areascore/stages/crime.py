"""Crime rates per suburb, computed from a wide table of monthly offence counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.measures import suppressed_rate
from areascore.functions.text import quote_name, source_name_key
from areascore.operators.joins import left_join_all, lookup_join
from areascore.sources.inputs import InputError
from areascore.sources.tables import CRIME_COUNTS


def get_month_columns(counts: DataFrame) -> list[str]:
    """Return the month columns after the labels. They are in date order; each release adds more."""
    month_columns = counts.columns[len(CRIME_COUNTS.columns) :]
    if not month_columns:
        raise InputError(f"{CRIME_COUNTS.name} lacks month columns")
    return month_columns


def get_recent_month_columns(counts: DataFrame, settings: Settings) -> list[str]:
    """Return the trailing month columns used for the crime rate, selected by position."""
    return get_month_columns(counts)[-settings.crime_months :]


def sum_offences(month_columns: Sequence[str]) -> Column:
    """Sum each row's offences across ``month_columns``, treating nulls as 0."""
    # A single SQL expression takes one JVM call; adding Column objects takes several per month.
    return F.expr(
        " + ".join(f"coalesce({quote_name(month)}, 0L)" for month in month_columns)
    )


def compute_recent_offences(counts: DataFrame, settings: Settings) -> DataFrame:
    """Return each record's label columns and its total ``offences`` in the recent months."""
    offences = sum_offences(get_recent_month_columns(counts, settings))
    return counts.select(*CRIME_COUNTS.columns, offences.alias("offences"))


def filter_named_records(records: DataFrame) -> DataFrame:
    """Drop crime records with a null suburb and add the ``name_key`` join key."""
    return records.dropna(subset="suburb").withColumn(
        "name_key", source_name_key(F.col("suburb"))
    )


def sum_offences_by_spelling(records: DataFrame) -> DataFrame:
    """Aggregate ``offences_12mo`` for each distinct spelling of a suburb name."""
    return filter_named_records(
        records.groupBy("suburb").agg(F.sum("offences").alias("offences_12mo"))
    )


def with_crime_rates(
    suburbs: DataFrame,
    offence_totals: DataFrame,
    population: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add ``offences_12mo``, ``total_pop`` and ``crime_per_1000`` to every suburb.

    A suburb gets one row per spelling that matches its name. An unmatched suburb's offence count
    is null rather than zero.
    """
    offences = offence_totals.select(
        F.col("name_key").alias("suburb_name_norm"), "offences_12mo"
    )
    joined = lookup_join(suburbs, offences, ["suburb_name_norm"], "left")
    rate = suppressed_rate(
        F.col("offences_12mo"), F.col("total_pop"), settings.crime_min_pop
    )
    return left_join_all(joined, [population], "suburb_id").withColumn(
        "crime_per_1000", rate
    )
