"""Jobs that manage build retention and roll back a bad publication without rebuilding."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.plans.build import control_totals
from areascore.plans.builder import BUILD_INPUTS, Builder
from areascore.plans.stored import read_output_by_path
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize, scratch_scope
from areascore.sources.history import BuildHistory
from areascore.sources.inputs import check_inputs
from areascore.sources.tables import OUTPUTS, PROPERTY_SALES
from areascore.sources.warehouse import Warehouse
from areascore.stages.sales import (
    DELIVERY_COLUMNS,
    STAGING_COLUMNS,
    is_delivered_before,
)

HALF_YEARLY_DATES = (date(2025, 5, 17), date(2025, 11, 17), date(2026, 5, 17))
HISTORY_SCHEMA = pa.schema(
    {
        "build": pa.int64(),
        "as_of": pa.date32(),
        "is_current": pa.bool_(),
        "settings": pa.string(),
    }
)


def publish_build(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    backdated: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Stage all nine outputs, publish them atomically, and return their control totals.

    Unlike with ``full_rebuild``, readers never see a mix of tables from two builds, but an
    interrupted run cannot be resumed. A ``backdated`` build uses only the sales delivered before
    its as-of date.
    """
    warehouse = Warehouse(spark, output_dir, settings)
    _publish(warehouse, data_dir, settings, backdated, single_file)
    return _published_totals(warehouse)


def list_builds(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the builds retained in ``output_dir`` with their settings, flagging the current one."""
    rows = [
        (build.number, build.settings.as_of, build.is_current, repr(build.settings))
        for build in BuildHistory(spark, output_dir).builds()
    ]
    records = [dict(zip(HISTORY_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, HISTORY_SCHEMA))


def prune_builds(spark: SparkSession, output_dir: str, *, keep: int = 2) -> DataFrame:
    """Prune all builds except the latest ``keep`` and the current one, and list those retained.

    A run deletes only the files it wrote. Paths written by other runs are logged instead.
    """
    if stale_paths := BuildHistory(spark, output_dir).prune(keep):
        log_metrics("safe_to_delete", level=logging.WARNING, paths=stale_paths)
    return list_builds(spark, output_dir)


def roll_back_build(
    spark: SparkSession, output_dir: str, *, build: int = 0
) -> DataFrame:
    """Roll back to a retained build, by default the previous one, and list all builds."""
    BuildHistory(spark, output_dir).roll_back(build or None)
    return list_builds(spark, output_dir)


def build_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[date] = HALF_YEARLY_DATES,
    keep: int = 2,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a backdated build for each date, prune the history, then roll back the last build.

    The result contains a snapshot taken after each action: the control totals read from the nine
    fixed output paths, the as-of date of the current build and the number of retained builds.
    """
    warehouse = Warehouse(spark, output_dir)
    history = BuildHistory(spark, warehouse.root)
    snapshots = []

    def record_snapshot() -> None:
        builds = history.builds()
        (as_of,) = (build.settings.as_of for build in builds if build.is_current)
        snapshot = _published_totals(warehouse).select(
            F.lit(len(snapshots) + 1).alias("action_no"),
            "output_name",
            F.lit(as_of.isoformat()).cast("date").alias("as_of"),
            F.lit(len(builds)).alias("n_builds"),
            "n_rows",
            "n_suburbs",
            "control_total",
        )
        snapshots.append(materialize(snapshot))

    for build_date in dates:
        build_settings = replace(settings, as_of=build_date)
        _publish(
            Warehouse(spark, warehouse.root, build_settings),
            data_dir,
            build_settings,
            backdated=True,
        )
        record_snapshot()
    history.prune(keep)
    record_snapshot()
    history.roll_back()
    record_snapshot()
    return reduce(DataFrame.union, snapshots)


def _publish(
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings,
    backdated: bool,
    single_file: bool = False,
) -> None:
    required_columns = STAGING_COLUMNS + (DELIVERY_COLUMNS if backdated else ())
    inputs = check_inputs(warehouse.spark, data_dir, BUILD_INPUTS, required_columns)
    if backdated:
        inputs[PROPERTY_SALES] = inputs[PROPERTY_SALES].filter(
            is_delivered_before(settings.as_of)
        )
    with scratch_scope(), warehouse.publication():
        Builder(inputs.__getitem__, warehouse, settings, single_file).run()


def _published_totals(warehouse: Warehouse) -> DataFrame:
    outputs = {table: read_output_by_path(warehouse, table) for table in OUTPUTS}
    return control_totals(warehouse.spark, outputs)
