"""Buyer dashboard jobs: rankings, shortlists, KPIs and map data.

When ``output_dir`` is given, jobs read the export there, so changing buyer preferences needs no
rebuild. In that case the inputs are read only if no export exists yet, and any explicit
``settings`` must match those of the export.
"""

from contextvars import Context
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascore.config import DEFAULT_BUYER, DEFAULT_SETTINGS, PILLARS, Buyer, Settings
from areascore.functions.labels import (
    decimal_label,
    dollar_label,
    minutes_label,
    percent_label,
)
from areascore.functions.measures import rounded_sort_key
from areascore.operators.ranking import top_rows
from areascore.plans.stored import StoredBuild
from areascore.plans.study import Study
from areascore.runtime.scratch import materialize_if_needed
from areascore.sources.score_csv import export_scores, read_exported_scores
from areascore.sources.tables import SCORES_CSV
from areascore.sources.warehouse import Warehouse
from areascore.stages import scoring
from areascore.stages.pillars import SCORE_COLUMNS


def ranked_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    k: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the buyer's top ``k`` suburbs with overall rank, pillar scores and key metrics."""
    return scoring.shortlist(
        _load_published_fact(Study(spark, data_dir, settings), output_dir), buyer, k
    )


def shortlist_table(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    k: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the shortlist with all metrics formatted for display."""
    fact = _load_published_fact(Study(spark, data_dir, settings), output_dir)
    pillar_cols = zip(PILLARS, SCORE_COLUMNS)
    return scoring.shortlist(fact, buyer, k).select(
        "position",
        "rank",
        "suburb_name",
        decimal_label(F.col("composite")).alias("score"),
        *(
            decimal_label(F.col(score_col)).alias(pillar)
            for pillar, score_col in pillar_cols
        ),
        dollar_label(F.col("median_sale_price_12m")).alias("median_price"),
        minutes_label(F.col("commute_minutes_cbd")).alias("travel_time"),
        decimal_label(F.col("crime_per_1000")).alias("crime_per_1000"),
        percent_label(F.col("price_5yr_cagr")).alias("yearly_growth"),
    )


def eligible_suburbs(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the full fact rows that pass the buyer's budget and population filters."""
    fact = _load_fact(Study(spark, data_dir, settings), output_dir)
    return fact.filter(scoring.is_eligible(buyer))


def composite_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each priced suburb's composite score and rank, with budget and eligibility flags."""
    fact = _load_fact(Study(spark, data_dir, settings), output_dir)
    ranked = scoring.rank_suburbs(fact, buyer.weights)
    return ranked.select(
        "suburb_id",
        "suburb_name",
        "composite",
        "rank",
        scoring.under_budget(buyer).alias("under_budget"),
        scoring.is_eligible(buyer).alias("eligible"),
    )


def shortlist_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return KPIs: eligible suburb count, top suburb, and price and commute of the top five."""
    return scoring.compute_summary_metrics(
        _load_fact(Study(spark, data_dir, settings), output_dir), buyer
    )


def map_points(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return eligible suburbs with their coordinates, score, rank and formatted tooltip labels."""
    fact = _load_fact(Study(spark, data_dir, settings), output_dir)
    ranked = scoring.rank_suburbs(fact, buyer.weights)
    coordinate_cols = ["centroid_lat", "centroid_lon"]
    return (
        ranked.filter(scoring.is_eligible(buyer))
        .dropna(subset=coordinate_cols)
        .select(
            "suburb_id",
            "suburb_name",
            *coordinate_cols,
            "composite",
            "rank",
            decimal_label(F.col("composite")).alias("score_label"),
            dollar_label(F.col("median_sale_price_12m")).alias("price_label"),
            decimal_label(F.col("commute_minutes_cbd")).alias("commute_label"),
            decimal_label(F.col("crime_per_1000")).alias("crime_label"),
            percent_label(F.col("price_5yr_cagr")).alias("growth_label"),
        )
    )


def persona_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    k: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Preview a build's top ``k`` suburbs within budget, ignoring the population filter.

    The score is the weighted sum, not normalized by the total weight.
    """
    fact = _load_fact(Study(spark, data_dir, settings), output_dir)
    affordable = fact.filter(scoring.passes_budget(buyer))
    scored = affordable.withColumn("composite", scoring.weighted_sum(buyer.weights))
    top_k = top_rows(scored, scoring.ranking_order(), k)
    return top_k.select("position", "suburb_name", *scoring.KEY_METRICS, "composite")


def grouped_composite(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score one map point per suburb name from averaged pillars; null if any pillar is missing."""
    fact = _load_fact(Study(spark, data_dir, settings), output_dir)
    return scoring.score_by_name(fact, buyer.weights, "centroid_lat", "centroid_lon")


def grouped_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    k: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the top ``k`` suburb names among those within budget with all four pillar scores."""
    fact = _load_published_fact(Study(spark, data_dir, settings), output_dir)
    metric_cols = "median_sale_price_12m", "commute_minutes_cbd"
    affordable = fact.filter(scoring.passes_budget(buyer))
    scores_by_name = scoring.score_by_name(affordable, buyer.weights, *metric_cols)
    score_order = rounded_sort_key(F.col("composite")).desc()
    top_k = (
        scores_by_name.dropna(subset="composite")
        .orderBy(score_order, "suburb_name")
        .limit(k)
    )
    # Any row that outranks a top-k row is also in the top k, so ranking after the limit is safe.
    rank = F.rank().over(Window.orderBy(score_order)).cast("bigint").alias("rank")
    return top_k.select(rank, "suburb_name", "composite", *SCORE_COLUMNS, *metric_cols)


def _load_fact(analysis: Study, output_dir: str | None) -> DataFrame:
    """Load the fact table exported to ``output_dir`` if given, else compute it from the inputs."""
    return _load_published_fact(analysis, output_dir) if output_dir else analysis.fact


def _load_published_fact(analysis: Study, output_dir: str | None) -> DataFrame:
    """Load the exported fact table, building and exporting it first if it does not exist."""
    warehouse = Warehouse(analysis.spark, output_dir, analysis.settings)
    if not warehouse.exists(SCORES_CSV):
        export_scores(warehouse, analysis.fact)
    StoredBuild(analysis.spark, warehouse.root, analysis.settings).check(SCORES_CSV)
    return _read_export_cached(
        analysis.spark, warehouse.root, warehouse.version_of(SCORES_CSV)
    )


@lru_cache(maxsize=8)
def _read_export_cached(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Read the export, cached so that a large one is parsed once per session and ``version``."""
    # Use an empty context so the caller's scratch scope does not clean up the cached data.
    return Context().run(
        lambda: materialize_if_needed(read_exported_scores(Warehouse(spark, root)))
    )
