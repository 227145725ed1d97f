"""Census metrics by suburb id. Nulls and zeros are preserved as published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.functions.measures import positive_or_null
from areascore.functions.text import strip_code_token


def population(persons: DataFrame) -> DataFrame:
    """Return ``total_pop`` for each census area."""
    return persons.select(_suburb_id(), F.col("tot_p_p").alias("total_pop"))


def household_medians(medians: DataFrame) -> DataFrame:
    """Return the median income, rent and age for each census area."""
    return medians.select(
        _suburb_id(),
        F.col("median_tot_hhd_inc_weekly").alias("median_hhd_inc_weekly"),
        "median_rent_weekly",
        F.col("median_age_persons").alias("median_age"),
    )


def compute_owner_shares(tenure: DataFrame) -> DataFrame:
    """Compute the share of owner-occupied dwellings in each census area."""
    owner_occupied = F.col("owned_outright") + F.col("owned_mortgage")
    share = owner_occupied / positive_or_null(F.col("total_dwellings"))
    return tenure.select(_suburb_id(), share.alias("owner_share"))


def stage_census(metrics: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Restrict census metrics to the suburbs in scope and add ``suburb_name``."""
    return suburbs.select("suburb_id", "suburb_name").join(metrics, "suburb_id")


def _suburb_id() -> Column:
    return strip_code_token(F.col("sal_code_2021")).alias("suburb_id")
