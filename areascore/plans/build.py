"""Jobs that build the star schema, either one table at a time or as a full rebuild."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.operators.scaling import with_scores
from areascore.plans.builder import STAGE_INPUTS, STAGES, Builder, sort_stages
from areascore.plans.stored import StoredBuild, read_output
from areascore.plans.study import Study
from areascore.sources import tables
from areascore.sources.inputs import check_inputs
from areascore.sources.score_csv import export_scores, read_exported_scores
from areascore.sources.warehouse import Warehouse
from areascore.stages.census import compute_owner_shares
from areascore.stages.pillars import with_lifestyle
from areascore.stages.sales import STAGING_COLUMNS

# The column summed as each build output's control total, a quick check for changed content.
CONTROL_COLUMNS = {
    tables.DIM_SUBURB: "centroid_lat",
    tables.STAGED_SALES: "price",
    tables.STAGED_POPULATION: "total_pop",
    tables.STAGED_MEDIANS: "median_hhd_inc_weekly",
    tables.STAGED_CRIME: "offences_12mo",
    tables.STAGED_COMMUTE: "distance_km",
    tables.STAGED_PRICES: "median_sale_price_12m",
    tables.FACT: "lifestyle_norm",
    tables.SCORES_CSV: "affordability_norm",
}


def area_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``dim_suburb``: the name and centroid of each suburb in the study area, sorted by name."""
    return _builder(Study(spark, data_dir, settings), output_dir).store_suburbs()


def sales_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``stg_vg_sales``: recent residential sales, cleaned and matched to suburbs by name."""
    analysis = Study(spark, data_dir, settings, STAGING_COLUMNS)
    return _builder(analysis, output_dir).store_sales(analysis.suburbs)


def census_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write census population and medians for in-scope suburbs, and return their full outer join."""
    analysis = Study(spark, data_dir, settings)
    population, medians = _builder(analysis, output_dir).store_census(analysis.suburbs)
    join_keys = ["suburb_id", "suburb_name"]
    flags = ["in_g01", "in_g02"]
    joined = population.withColumn("in_g01", F.lit(True)).join(
        medians.withColumn("in_g02", F.lit(True)), join_keys, "full"
    )
    metrics = [name for name in joined.columns if name not in join_keys + flags]
    return joined.fillna(False, subset=flags).select(*join_keys, *flags, *metrics)


def crime_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``stg_crime``: each suburb's offences per 1,000 residents over the last 12 months."""
    analysis = Study(spark, data_dir, settings)
    return _builder(analysis, output_dir).store_crime(
        analysis.suburbs, analysis.population
    )


def commute_proxy(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``stg_commute``: each suburb's straight-line distance and minutes to the anchor."""
    analysis = Study(spark, data_dir, settings)
    return _builder(analysis, output_dir).store_commute(analysis.suburbs)


def price_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``stg_sales_agg``: each suburb's median price over the last 12 months and its growth."""
    prices = Study(spark, data_dir, settings).prices
    return Warehouse(spark, output_dir, settings).replace(tables.STAGED_PRICES, prices)


def star_join(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join census, price, crime and commute metrics for all in-scope suburbs, even unpriced ones."""
    return Study(spark, data_dir, settings).star


def stored_star_join(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the star join of the build in ``output_dir``, using bucketed joins to avoid a shuffle.

    If ``output_dir`` is omitted, a temporary build is created from the inputs.
    """
    return open_or_build(Study(spark, data_dir, settings), output_dir).star


def lifestyle_index(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the low-crime and income z-scores and their mean, the raw lifestyle signal."""
    lifestyle = with_lifestyle(_lifestyle_inputs(Study(spark, data_dir, settings)))
    return lifestyle.select("suburb_id", "low_crime_z", "income_z", "lifestyle_raw")


def lifestyle_with_tenure(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the lifestyle pillar with the owner-occupier share as a third signal."""
    analysis = Study(spark, data_dir, settings)
    owner_shares = compute_owner_shares(analysis.read(tables.CENSUS_TENURE))
    inputs = _lifestyle_inputs(analysis).join(owner_shares, "suburb_id", "left")
    lifestyle = with_lifestyle(inputs, {"owner_z": F.col("owner_share")})
    signals = lifestyle.select("suburb_id", "owner_share", "owner_z", "lifestyle_raw")
    return with_scores(signals, {"lifestyle_norm": "lifestyle_raw"}, settings.clip)


def fact_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write and export ``fact_suburb_metrics``: every priced suburb with its four 0-100 scores."""
    analysis = Study(spark, data_dir, settings)
    return _builder(analysis, output_dir, single_file).store_fact(analysis.star)


def score_csv_handoff(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the fact table as CSV, then read it back as a dashboard would."""
    warehouse = Warehouse(spark, output_dir, settings)
    export_scores(
        warehouse, Study(spark, data_dir, settings).fact, single_file=single_file
    )
    return read_exported_scores(warehouse)


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    single_file: bool = False,
) -> DataFrame:
    """Build all eight tables and the export, and return control totals for the stored outputs.

    Inputs are validated before anything is written. Each stage is published on completion, so an
    interrupted job can be rerun in full or for only the remaining ``stages``.
    """
    stages = sort_stages(stages)
    required_tables = [table for stage in stages for table in STAGE_INPUTS[stage]]
    inputs = check_inputs(spark, data_dir, required_tables, STAGING_COLUMNS)
    warehouse = Warehouse(spark, output_dir, settings)
    Builder(inputs.__getitem__, warehouse, settings, single_file).run(stages)
    existing_tables = filter(warehouse.exists, tables.OUTPUTS)
    return control_totals(
        spark, {table: read_output(warehouse, table) for table in existing_tables}
    )


def control_totals(
    spark: SparkSession, outputs: Mapping[tables.Table, DataFrame]
) -> DataFrame:
    """Return the row count, distinct suburb count and control total of each output, even if empty."""

    def select_control_columns(table: tables.Table, df: DataFrame) -> DataFrame:
        control = F.col(CONTROL_COLUMNS[table]).cast("double").alias("control")
        return df.select(F.lit(table.name).alias("output_name"), "suburb_id", control)

    output_names = F.explode(F.lit([table.name for table in outputs])).alias(
        "output_name"
    )
    combined = reduce(DataFrame.union, starmap(select_control_columns, outputs.items()))
    return (
        combined.unionByName(
            spark.range(1).select(output_names), allowMissingColumns=True
        )
        .groupBy("output_name")
        .agg(
            F.count("suburb_id").alias("n_rows"),
            F.count_distinct("suburb_id").alias("n_suburbs"),
            F.coalesce(F.sum("control"), F.lit(0.0)).alias("control_total"),
        )
    )


def open_or_build(analysis: Study, output_dir: str | None) -> StoredBuild:
    """Open the build in ``output_dir``, or create a temporary build if no directory is given."""
    root = Warehouse(analysis.spark, output_dir).root
    if not output_dir:
        full_rebuild(
            analysis.spark,
            analysis.data_dir,
            settings=analysis.settings,
            output_dir=root,
        )
    return StoredBuild(analysis.spark, root, analysis.settings)


def _builder(
    analysis: Study, output_dir: str | None, single_file: bool = False
) -> Builder:
    warehouse = Warehouse(analysis.spark, output_dir, analysis.settings)
    return Builder(analysis.read, warehouse, analysis.settings, single_file)


def _lifestyle_inputs(analysis: Study) -> DataFrame:
    return analysis.places.select(
        "suburb_id", "crime_per_1000", "median_hhd_inc_weekly"
    )
