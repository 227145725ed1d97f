"""Jobs that measure ranking sensitivity to buyer preferences, as-of date and sampling error."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.analysis import buyers, scenarios
from areascore.config import (
    DEFAULT_BUYER,
    DEFAULT_SETTINGS,
    LIFESTYLE_FIRST_WEIGHTS,
    Buyer,
    Settings,
    Weights,
)
from areascore.functions.dates import years_before
from areascore.functions.measures import rounded_sort_key
from areascore.models.bootstrap import bootstrap_rank_intervals
from areascore.operators.skyline import skyline
from areascore.plans.study import PointInTimeAnalysis, Study
from areascore.sources.tables import BUYER_PROFILES
from areascore.stages.pillars import SCORE_COLUMNS
from areascore.stages.scoring import is_eligible, rank_suburbs


def reweighted_rank_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    lifestyle_weights: Weights = LIFESTYLE_FIRST_WEIGHTS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each eligible suburb's rank gain under lifestyle-first weights."""
    ranked = rank_suburbs(
        Study(spark, data_dir, settings).fact, buyer.weights, "_default"
    )
    ranked = rank_suburbs(ranked, lifestyle_weights, "_lifestyle")
    return ranked.filter(is_eligible(buyer)).select(
        "suburb_id",
        "suburb_name",
        "composite_default",
        "rank_default",
        "composite_lifestyle",
        "rank_lifestyle",
        (F.col("rank_default") - F.col("rank_lifestyle")).alias("rank_gain"),
    )


def profile_shortlists(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top ``k`` suburbs for every saved buyer profile in a single run."""
    analysis = Study(spark, data_dir, settings)
    return buyers.get_top_k_with_overall_rank(
        analysis.fact, analysis.read(BUYER_PROFILES), k
    )


def weight_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    steps: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each suburb's top-five frequency over a weight grid with step size ``1 / steps``."""
    return buyers.compute_top_five_frequency(
        Study(spark, data_dir, settings).fact, buyer, steps
    )


def pareto_suburbs(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the Pareto frontier of eligible suburbs across the four pillar scores."""
    eligible = Study(spark, data_dir, settings).fact.filter(is_eligible(buyer))
    df = eligible.select(
        "suburb_id", "suburb_name", *SCORE_COLUMNS, "median_sale_price_12m"
    )
    return skyline(
        df, [rounded_sort_key(F.coalesce(name, F.lit(0.0))) for name in SCORE_COLUMNS]
    )


def rank_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report rank changes, entries and exits against a ranking based on sales known a year ago."""
    analysis = Study(spark, data_dir, settings)
    prior_settings = replace(settings, as_of=years_before(settings.as_of, 1))
    prior_prices = PointInTimeAnalysis(spark, data_dir, prior_settings).prices
    return scenarios.compute_rank_changes(
        analysis.places, analysis.prices, prior_prices, settings, buyer.weights
    )


def rank_uncertainty(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    resamples: int = 200,
    coverage: float = 0.9,
    top: int = 20,
    seed: int = 1,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bootstrap an interval for each suburb's rank to identify top ranks based on few sales."""
    analysis = Study(spark, data_dir, settings)
    return bootstrap_rank_intervals(
        analysis.staged_sales(*settings.price_windows),
        analysis.places,
        settings,
        buyer.weights,
        resamples=resamples,
        coverage=coverage,
        top=top,
        seed=seed,
    )
