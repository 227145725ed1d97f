"""Suburb rankings under alternative price scenarios, such as prior-year or resampled sales.

Any number of scenarios are processed together, keyed by a ``scenario`` column. Clip bounds and
ranks are computed per scenario.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.config import Settings, Weights
from areascore.functions.measures import rounded_sort_key
from areascore.operators.joins import lookup_join
from areascore.operators.ranking import with_rank
from areascore.operators.scaling import with_scores
from areascore.runtime.scratch import materialize
from areascore.stages.pillars import (
    price_signals,
    map_scores_to_raw_columns,
    with_place_signals,
)
from areascore.stages.scoring import composite


def rank_scenarios(
    places: DataFrame, prices: DataFrame, settings: Settings, weights: Weights
) -> DataFrame:
    """Return the best ``composite`` and ``rank`` for each scenario and suburb in ``prices``.

    ``places`` holds the star join's columns that do not depend on sales, and ``prices`` the price
    metrics per ``scenario`` and suburb. All rows are ranked, then each suburb's best is kept.
    """
    # Commute and lifestyle are scaled over all suburbs, priced or not, so do not vary by scenario.
    static_sources = map_scores_to_raw_columns("commute", "lifestyle")
    static_scores = with_scores(
        with_place_signals(places), static_sources, settings.clip
    )
    # A suburb's rows differ only in lifestyle, so the same row is best in every scenario.
    lifestyle_window = Window.partitionBy("suburb_id").orderBy(
        F.desc_nulls_last("lifestyle_norm")
    )
    is_best = (F.row_number().over(lifestyle_window) == 1).alias("is_best")
    static_scores = materialize(
        static_scores.select("suburb_id", *static_sources, is_best)
    )

    signals = price_signals(settings)
    scenario_signals = prices.withColumns(signals).select(
        "scenario", "suburb_id", *signals
    )
    joined = materialize(
        lookup_join(scenario_signals, static_scores, ["suburb_id"], "left")
    )
    price_sources = map_scores_to_raw_columns("affordability", "growth")
    scored = with_scores(joined, price_sources, settings.clip, ["scenario"]).select(
        "scenario", "suburb_id", "is_best", composite(weights).alias("composite")
    )
    ranked = with_rank(scored, rounded_sort_key(F.col("composite")), keys=["scenario"])
    return ranked.filter("is_best").drop("is_best")


def compute_rank_changes(
    places: DataFrame,
    current_prices: DataFrame,
    previous_prices: DataFrame,
    settings: Settings,
    weights: Weights,
) -> DataFrame:
    """Compute the change in each suburb's best rank between previous and current prices."""
    prices = current_prices.withColumn("scenario", F.lit("now"))
    prices = prices.unionByName(previous_prices.withColumn("scenario", F.lit("before")))

    def when_scenario(scenario: str, column: str) -> Column:
        return F.when(F.col("scenario") == scenario, F.col(column))

    rank_gain = F.col("rank_before") - F.col("rank_now")
    movement = (
        F.when(F.col("rank_before").isNull(), "entered")
        .when(F.col("rank_now").isNull(), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return (
        rank_scenarios(places, prices, settings, weights)
        .groupBy("suburb_id")
        .agg(
            *(
                F.min(when_scenario(name, "rank")).alias(f"rank_{name}")
                for name in ("now", "before")
            ),
            *(
                F.max(when_scenario(name, "composite")).alias(f"composite_{name}")
                for name in ("now", "before")
            ),
        )
        .withColumns({"rank_gain": rank_gain, "movement": movement})
    )
