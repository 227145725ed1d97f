"""Buyer-specific weighted scores, ranks and shortlists computed from the fact table.

Suburbs are ranked before the buyer's filters apply, so a shortlist shows each suburb's
market-wide rank and its ranks can have gaps.
"""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Buyer, Weights
from areascore.functions.measures import rounded_sort_key, row_sum, strict_row_sum
from areascore.operators.ranking import top_rows, with_rank, with_rank_among
from areascore.stages.pillars import SCORE_COLUMNS

# The last column breaks ties between rows of a suburb with multiple spellings in the crime data.
TIE_BREAKERS = ("suburb_name", "suburb_id", "offences_12mo")
KEY_METRICS = (
    "median_sale_price_12m",
    "commute_minutes_cbd",
    "crime_per_1000",
    "price_5yr_cagr",
)


def weighted_sum(weights: Weights) -> Column:
    """Return the weighted sum of the pillar scores, treating null scores as 0."""
    return row_sum(_weighted_scores(weights))


def composite(weights: Weights) -> Column:
    """Return the weighted mean score. A null score keeps its weight, which lowers the mean."""
    return weighted_sum(weights) / weights.divisor


def strict_composite(weights: Weights) -> Column:
    """Return the weighted mean score, or null if any score is null or all weights are 0."""
    return F.try_divide(strict_row_sum(_weighted_scores(weights)), F.lit(weights.total))


def under_budget(buyer: Buyer) -> Column:
    return F.col("median_sale_price_12m") <= buyer.budget


def passes_budget(buyer: Buyer) -> Column:
    """Return whether a suburb passes the budget filter; always true if the filter is disabled."""
    return under_budget(buyer) if buyer.under_budget_only else F.lit(True)


def is_eligible(buyer: Buyer) -> Column:
    """Return whether a suburb passes the buyer's filters. A null population always fails."""
    return (passes_budget(buyer) & (F.col("total_pop") >= buyer.min_pop)).eqNullSafe(
        True
    )


def ranking_order(score_col: str = "composite") -> list[Column | str]:
    """Return the shortlist sort order: descending score, then the tie-breakers."""
    return [rounded_sort_key(F.col(score_col)).desc(), *TIE_BREAKERS]


def rank_suburbs(fact: DataFrame, weights: Weights, suffix: str = "") -> DataFrame:
    """Add ``composite`` and ``rank`` to every fact row; ``suffix`` distinguishes weightings."""
    scored = fact.withColumn(f"composite{suffix}", composite(weights))
    return with_rank(
        scored, rounded_sort_key(F.col(f"composite{suffix}")), f"rank{suffix}"
    )


def get_top_eligible(fact: DataFrame, buyer: Buyer, k: int) -> DataFrame:
    """Return the buyer's top ``k`` eligible fact rows, with ``position`` and ``composite``."""
    scored = fact.filter(is_eligible(buyer)).withColumn(
        "composite", composite(buyer.weights)
    )
    return top_rows(scored, ranking_order(), k)


def shortlist(fact: DataFrame, buyer: Buyer, k: int = 20) -> DataFrame:
    """Return the buyer's top ``k`` suburbs with overall rank, pillar scores and key metrics."""
    score = rounded_sort_key(composite(buyer.weights))
    ranked = with_rank_among(get_top_eligible(fact, buyer, k), fact, score)
    leading_cols = "position", "rank", "suburb_id", "suburb_name", "composite"
    return ranked.select(*leading_cols, *SCORE_COLUMNS, *KEY_METRICS)


def compute_summary_metrics(fact: DataFrame, buyer: Buyer) -> DataFrame:
    """Return one row with the eligible suburb count, the top suburb and the top five's medians."""
    n_eligible = fact.filter(is_eligible(buyer)).agg(F.count("*")).scalar()
    top_five = get_top_eligible(fact, buyer, 5).agg(
        F.min_by("suburb_name", "position").alias("top_suburb"),
        F.min_by("composite", "position").alias("top_score"),
        F.median("median_sale_price_12m").alias("top5_median_price"),
        F.median("commute_minutes_cbd").alias("top5_median_commute"),
    )
    return top_five.select(n_eligible.alias("n_in_scope"), "*")


def score_by_name(fact: DataFrame, weights: Weights, *metric_cols: str) -> DataFrame:
    """Average scores and ``metric_cols`` by exact suburb name, then add the strict composite."""
    means = [F.avg(name).alias(name) for name in (*metric_cols, *SCORE_COLUMNS)]
    aggregated = fact.groupBy("suburb_name").agg(F.count("*").alias("n_rows"), *means)
    return aggregated.withColumn("composite", strict_composite(weights))


def _weighted_scores(weights: Weights) -> list[Column]:
    return [
        F.col(name) * weight for name, weight in zip(SCORE_COLUMNS, astuple(weights))
    ]
