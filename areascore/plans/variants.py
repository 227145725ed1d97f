"""Jobs that build alternative rankings from higher-quality data, alongside the standard build."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.analysis import market, names, offences, places, transit
from areascore.analysis.curation import curate_sales
from areascore.analysis.sale_audits import OUTLIER_THRESHOLD
from areascore.config import (
    BUSINESS_CENTRES,
    DEFAULT_BUYER,
    DEFAULT_SETTINGS,
    METRO_REGION,
    Anchor,
    Buyer,
    Settings,
)
from areascore.functions.measures import rounded_sort_key, suppressed_rate
from areascore.operators.joins import left_join_all
from areascore.operators.ranking import with_rank
from areascore.operators.scaling import with_scores
from areascore.plans.geography import ARRIVAL_RADIUS_KM, NINE_O_CLOCK
from areascore.plans.study import Study
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize
from areascore.sources import tables
from areascore.sources.score_csv import export_scores
from areascore.sources.tables import Table
from areascore.sources.warehouse import Warehouse
from areascore.stages import census, crime, pillars, scoring
from areascore.stages.prices import compute_price_metrics
from areascore.stages.sales import DELIVERY_COLUMNS, DWELLING_COLUMNS, SALE_KEY
from areascore.stages.suburbs import filter_suburbs_by_id

UPGRADED_RANKING = Table(
    "upgraded_ranking",
    {
        "suburb_id": "string",
        "dwelling_type": "string",
        "suburb_name": "string",
        "median_sale_price_12m": "double",
        "commute_minutes": "double",
        "current_pop": "double",
        **dict.fromkeys(pillars.SCORE_COLUMNS, "double"),
        "composite": "double",
        "rank": "bigint",
        "eligible": "boolean",
    },
)
UPGRADED_CSV = Table("upgraded_ranking_csv", UPGRADED_RANKING.columns)
CURATED_SALES = Table(
    "curated_sales",
    {
        **tables.PROPERTY_SALES.only(*SALE_KEY, "property_locality").columns,
        "matched_by": "string",
        **tables.STAGED_SALES.only("suburb_id", "contract_date", "price").columns,
    },
)
CURATED_FACT = Table("curated_suburb_metrics", tables.FACT.columns)


def rebuild_upgraded_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = METRO_REGION,
    anchors: Sequence[Anchor] = BUSINESS_CENTRES,
    estimate_column: str = "erp_2025",
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write and export separate house and unit rankings using the best available sources.

    The scope is an official region rather than a bounding box. Commutes use transit timetables,
    crime rates use current population estimates, and lifestyle includes the owner-occupier share.
    """
    analysis = _RegionalAnalysis(spark, data_dir, settings, region, estimate_column)
    valid_df = analysis.valid_sales(*settings.price_windows)
    prices_df = market.compute_affordability_by_type(
        valid_df, analysis.suburbs, settings
    )
    group_keys = ["dwelling_type"]
    prices_df = with_scores(
        prices_df, {"growth_norm": "price_5yr_cagr"}, settings.clip, group_keys
    )
    joined_df = prices_df.join(
        _compute_location_scores(analysis, anchors, estimate_column), "suburb_id"
    )
    scored_df = materialize(
        joined_df.withColumn("composite", scoring.composite(buyer.weights))
    )
    ranked_df = with_rank(
        scored_df, rounded_sort_key(F.col("composite")), keys=group_keys
    )
    ranked_df = ranked_df.withColumn("total_pop", F.round("current_pop", 6))

    warehouse = Warehouse(spark, output_dir)
    output_df = ranked_df.withColumn("eligible", scoring.is_eligible(buyer))
    with warehouse.publication():
        stored_df = warehouse.replace(UPGRADED_RANKING, output_df)
        export_scores(warehouse, stored_df, table=UPGRADED_CSV, single_file=single_file)
    return warehouse.read(UPGRADED_RANKING)


def rebuild_curated_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    max_edits: int = 2,
    outlier_threshold: float = OUTLIER_THRESHOLD,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank suburbs from curated sales and compare prices and ranks with the uncurated baseline.

    Curation removes duplicates, bulk dealings and price outliers, and fuzzy-matches misspelt
    localities. The curated sales and their fact table are written as separate tables.
    """
    analysis = Study(spark, data_dir, settings, SALE_KEY + DELIVERY_COLUMNS)
    baseline_fact_df = analysis.fact
    raw_sales_df = analysis.read(tables.PROPERTY_SALES)
    other_source_dfs = analysis.read(tables.CRIME_COUNTS), analysis.read(
        tables.SUBURB_BOUNDARIES
    )
    unmatched_df = names.find_unmatched_names(raw_sales_df, *other_source_dfs, settings)
    suggestions_df = names.suggest_suburbs(unmatched_df, analysis.suburbs, max_edits)
    cleaned_df, counts = curate_sales(
        raw_sales_df, analysis.suburbs, suggestions_df, settings, outlier_threshold
    )
    log_metrics(CURATED_SALES.name, **counts)

    warehouse = Warehouse(spark, output_dir)
    sales_df = warehouse.replace(CURATED_SALES, cleaned_df)
    star_df = pillars.join_star(
        analysis.places, [compute_price_metrics(sales_df, settings)]
    )
    fact_df = pillars.build_fact_table(
        pillars.with_raw_pillars(star_df, settings), settings
    )
    curated_df = _get_best_score_per_suburb(
        warehouse.replace(CURATED_FACT, fact_df), buyer
    )
    baseline_df = _get_best_score_per_suburb(baseline_fact_df, buyer).select(
        "suburb_id", "median_sale_price_12m", "rank"
    )
    comparison_df = curated_df.join(
        baseline_df.toDF("suburb_id", "plain_median", "plain_rank"), "suburb_id", "full"
    )
    with_counts_df = comparison_df.join(
        sales_df.groupBy("suburb_id").count(), "suburb_id", "left"
    )
    n_kept = F.coalesce("count", F.lit(0)).alias("n_kept")
    return with_counts_df.select("suburb_id", n_kept, *comparison_df.columns[1:])


class _RegionalAnalysis(Study):
    """An analysis scoped to an official region, with crime aggregated across name spellings."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        region: str,
        estimate_column: str,
    ) -> None:
        super().__init__(
            spark, data_dir, settings, [*DWELLING_COLUMNS, estimate_column]
        )
        self._region = region

    @cached_property
    def suburbs(self) -> DataFrame:
        regions_df = places.get_primary_regions(self.read(tables.MESH_BLOCKS))
        region_suburbs_df = regions_df.filter(F.col("gccsa_code") == self._region)
        boundaries_df = self.read(tables.SUBURB_BOUNDARIES)
        return materialize(
            filter_suburbs_by_id(boundaries_df, region_suburbs_df, self.settings)
        )

    @cached_property
    def crime_rates(self) -> DataFrame:
        grouped_by_name = crime.filter_named_records(self.crime_records).groupBy(
            "name_key"
        )
        totals_df = grouped_by_name.agg(F.sum("offences").alias("offences_12mo"))
        return crime.with_crime_rates(
            self.suburbs, totals_df, self.population, self.settings
        )


def _compute_location_scores(
    analysis: Study, anchors: Sequence[Anchor], estimate_column: str
) -> DataFrame:
    """Compute commute and lifestyle scores for all in-scope suburbs, including unpriced ones."""
    timetable_dfs = analysis.read(tables.TRANSIT_STOPS), analysis.read(
        tables.TRANSIT_STOP_TIMES
    )
    commutes_df = transit.compute_transit_commutes(
        places.get_suburb_points(analysis.suburbs),
        *timetable_dfs,
        anchors,
        NINE_O_CLOCK,
        ARRIVAL_RADIUS_KM,
    )
    mesh_blocks_df = analysis.read(tables.MESH_BLOCKS)
    estimates_df = analysis.read(tables.REGIONAL_POPULATION)
    metric_dfs = [
        commutes_df.groupBy("suburb_id").agg(
            F.min("commute_minutes").alias("commute_minutes")
        ),
        offences.estimate_current_population(
            mesh_blocks_df, estimates_df, estimate_column
        ),
        analysis.household_medians,
        census.compute_owner_shares(analysis.read(tables.CENSUS_TENURE)),
    ]
    min_population = analysis.settings.crime_min_pop
    enriched_df = left_join_all(
        analysis.crime_rates, metric_dfs, "suburb_id"
    ).withColumns(
        {
            "crime_per_1000": suppressed_rate(
                F.col("offences_12mo"), F.col("current_pop"), min_population
            ),
            "commute_raw": -F.col("commute_minutes"),
        }
    )
    raw_pillars_df = pillars.with_lifestyle(
        enriched_df, {"owner_z": F.col("owner_share")}
    )
    return with_scores(
        raw_pillars_df,
        pillars.map_scores_to_raw_columns("commute", "lifestyle"),
        analysis.settings.clip,
    )


def _get_best_score_per_suburb(fact_df: DataFrame, buyer: Buyer) -> DataFrame:
    """Return each suburb's price metrics with the best score and rank across its fact rows."""
    price_columns = "n_sales_12m", "median_sale_price_12m", "price_5yr_cagr"
    grouped_by_suburb = scoring.rank_suburbs(fact_df, buyer.weights).groupBy(
        "suburb_id", *price_columns
    )
    return grouped_by_suburb.agg(
        F.max("composite").alias("composite"), F.min("rank").alias("rank")
    )
