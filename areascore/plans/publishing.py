"""Jobs for downstream consumers of a stored build: external tools, operators and analysts."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.analysis.build_audits import (
    profile_columns,
    check_data_quality,
    check_referential_integrity,
)
from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.dates import years_before
from areascore.plans import reports
from areascore.plans.build import full_rebuild, open_or_build
from areascore.plans.builder import BUILD_INPUTS, Builder
from areascore.plans.stored import StoredBuild
from areascore.plans.study import PointInTimeAnalysis, Study
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize
from areascore.sources.inputs import check_inputs
from areascore.sources.score_csv import SINGLE_FILE_NAME, read_scores
from areascore.sources.tables import FACT, OUTPUTS, SCORES_CSV, STAR_SCHEMA
from areascore.sources.warehouse import Warehouse
from areascore.stages.pillars import SCORE_COLUMNS
from areascore.stages.sales import DELIVERY_COLUMNS

READ_BACK_COLUMNS = (
    "suburb_id",
    "suburb_name",
    "median_sale_price_12m",
    "n_sales_12m",
    *SCORE_COLUMNS,
)
# Each of these reports returns at most ten rows.
AUDIT_REPORTS = (
    reports.busiest_suburbs,
    reports.top_income_suburbs,
    reports.crime_match_coverage,
    reports.crime_extremes,
    reports.commute_summary,
    reports.commute_extremes,
)


def fixed_path_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the fact table as of a year ago, overwrite it with current data, and read back both.

    The table is always written to ``fact_suburb_metrics`` and the export to
    ``scores_csv/scores.csv``. The result shows what a consumer reads from those fixed paths after
    each publication.
    """
    check_inputs(spark, data_dir, BUILD_INPUTS, DELIVERY_COLUMNS)
    prior_settings = replace(settings, as_of=years_before(settings.as_of, 1))
    root = Warehouse(spark, output_dir).root
    prior_snapshot = _publish(
        PointInTimeAnalysis(spark, data_dir, prior_settings), root
    )
    return prior_snapshot.union(_publish(Study(spark, data_dir, settings), root))


def stored_build_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count a build's orphaned keys, missing data, duplicates, stale prices and unexported rows.

    Reads only the outputs in ``output_dir``, validates them against their stored settings and logs
    the summary reports. Without that directory, a temporary build is audited instead.
    """
    build = open_or_build(Study(spark, data_dir, settings), output_dir)
    build.check(*OUTPUTS)
    for job in AUDIT_REPORTS:
        rows = job(
            spark, data_dir, settings=settings, output_dir=build.warehouse.root
        ).collect()
        log_metrics(job.__name__, rows=[row.asDict() for row in rows])
    outputs = {table: build.read(table) for table in OUTPUTS}
    current_sales = build.staged_sales(build.settings.current_window)
    return check_referential_integrity(outputs).union(
        check_data_quality(outputs, current_sales, build.settings)
    )


def named_table_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Register the eight stored tables as SQL views and profile their columns.

    If ``sql`` is given, return its result instead. The tables are built first only if
    ``output_dir`` contains none of them. The views reflect later rebuilds in that directory.
    """
    build = StoredBuild(
        spark, _ensure_build(spark, data_dir, settings, output_dir), settings
    )
    build.check(*STAR_SCHEMA)
    for table in STAR_SCHEMA:
        build.warehouse.register_view(table)
    if sql:
        return spark.sql(sql)
    profiles = (
        profile_columns(table.name, spark.table(table.name)) for table in STAR_SCHEMA
    )
    return reduce(DataFrame.union, profiles)


def _ensure_build(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> str:
    """Return the build directory, running a full rebuild first if none of its tables exist."""
    warehouse = Warehouse(spark, output_dir)
    if not any(map(warehouse.exists, STAR_SCHEMA)):
        full_rebuild(spark, data_dir, settings=settings, output_dir=warehouse.root)
    return warehouse.root


def _publish(analysis: Study, root: str) -> DataFrame:
    """Overwrite the fact table and export, and return a snapshot of both read back by path."""
    spark = analysis.spark
    settings = analysis.settings
    warehouse = Warehouse(spark, root, settings)
    Builder(analysis.read, warehouse, settings, single_file=True).store_fact(
        analysis.star
    )
    outputs = {
        FACT: spark.read.parquet(warehouse.path(FACT)),
        SCORES_CSV: read_scores(
            spark, f"{warehouse.path(SCORES_CSV)}/{SINGLE_FILE_NAME}"
        ),
    }
    as_of = F.lit(settings.as_of.isoformat()).cast("date").alias("as_of")
    labelled = (
        df.select(as_of, F.lit(table.name).alias("output_name"), *READ_BACK_COLUMNS)
        for table, df in outputs.items()
    )
    return materialize(reduce(DataFrame.union, labelled))
