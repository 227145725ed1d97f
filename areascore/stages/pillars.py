"""The four scoring pillars: raw signals (higher is better) and their normalised 0-100 scores."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import PILLARS, Settings
from areascore.functions.measures import budget_headroom, row_mean
from areascore.operators.joins import left_join_all
from areascore.operators.scaling import with_scores, with_z_scores
from areascore.runtime.scratch import materialize
from areascore.sources.tables import FACT, STAR_COLUMNS

RAW_COLUMNS = tuple(f"{pillar}_raw" for pillar in PILLARS)
SCORE_COLUMNS = tuple(f"{pillar}_norm" for pillar in PILLARS)


def join_star(suburbs: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Left join per-suburb tables to the suburb dimension. Unmatched suburbs get nulls."""
    return left_join_all(suburbs, tables, "suburb_id").select(*STAR_COLUMNS)


def is_priced() -> Column:
    """Return whether a suburb had a sale in the last year, which is required for ranking."""
    return F.col("median_sale_price_12m").isNotNull()


def lifestyle_signals() -> dict[str, Column]:
    """Return the low-crime and income signals, keyed by z-score column name."""
    return {
        "low_crime_z": -F.col("crime_per_1000"),
        "income_z": F.col("median_hhd_inc_weekly"),
    }


def with_lifestyle(
    df: DataFrame, extra_signals: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add each signal's z-score and ``lifestyle_raw``, the mean of a row's non-null z-scores.

    The input is materialized first because each downstream statistic needs another pass over it.
    """
    signals = {**lifestyle_signals(), **(extra_signals or {})}
    standardised = with_z_scores(materialize(df), signals)
    return standardised.withColumn(
        "lifestyle_raw", row_mean([F.col(name) for name in signals])
    )


def with_place_signals(df: DataFrame) -> DataFrame:
    """Add the raw lifestyle and commute signals, which do not depend on sales."""
    return with_lifestyle(df).withColumn("commute_raw", -F.col("commute_minutes_cbd"))


def price_signals(settings: Settings) -> dict[str, Column]:
    """Return the raw affordability and growth signals, which are derived from sales."""
    headroom = budget_headroom(F.col("median_sale_price_12m"), settings.budget)
    return {"affordability_raw": headroom, "growth_raw": F.col("price_5yr_cagr")}


def with_raw_pillars(star: DataFrame, settings: Settings) -> DataFrame:
    """Add all four raw signals to every row of the star join."""
    return with_place_signals(star).withColumns(price_signals(settings))


def map_scores_to_raw_columns(*pillars: str) -> dict[str, str]:
    """Map each pillar's score column name to its raw signal column name."""
    return {f"{pillar}_norm": f"{pillar}_raw" for pillar in pillars}


def build_fact_table(pillars: DataFrame, settings: Settings) -> DataFrame:
    """Normalise the raw signals to scores, then drop suburbs without a median price.

    The order matters: a suburb without sales still counts towards the commute and lifestyle
    clip bounds.
    """
    scored = with_scores(pillars, map_scores_to_raw_columns(*PILLARS), settings.clip)
    return FACT.conform(scored.filter(is_priced()))
