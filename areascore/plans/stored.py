"""Readers for the stored outputs of a completed build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.dates import Period, year_overlaps_periods, in_periods
from areascore.sources import tables
from areascore.sources.inputs import InputError
from areascore.sources.score_csv import read_exported_scores, read_scores
from areascore.sources.tables import Table
from areascore.sources.warehouse import Warehouse
from areascore.stages.pillars import join_star

STAR_JOIN_TABLES = (
    tables.STAGED_POPULATION,
    tables.STAGED_MEDIANS,
    tables.STAGED_PRICES,
    tables.STAGED_CRIME,
    tables.STAGED_COMMUTE,
)


class StoredBuild:
    """Read-only access to a build's stored tables, using the same attribute names as ``Analysis``.

    Input tables are never read. With custom ``settings``, tables built with different settings are
    rejected. With the default, the build is accepted as is, and the ``settings`` attribute holds
    the settings stored with its price metrics.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.warehouse = Warehouse(spark, output_dir, settings)
        self._insists = settings is not DEFAULT_SETTINGS
        outputs = tables.STAGED_PRICES, tables.STAGED_SALES, *tables.OUTPUTS
        stored = next(filter(None, map(self.warehouse.rules_of, outputs)), None)
        self.settings = (
            Settings.from_record(stored) if stored and not self._insists else settings
        )

    def read(self, table: Table) -> DataFrame:
        self.check(table)
        return read_output(self.warehouse, table)

    def check(self, *outputs: Table) -> None:
        """Raise an :class:`InputError` if any of the outputs is missing or has other settings."""
        warehouse = self.warehouse
        if missing := [table.name for table in outputs if not warehouse.exists(table)]:
            raise InputError(
                f"{warehouse.root} lacks {', '.join(missing)}; run full_rebuild first"
            )
        mismatched = [
            table.name for table in outputs if not warehouse.follows_rules(table)
        ]
        if mismatched and self._insists:
            raise InputError(
                f"{warehouse.root} holds {', '.join(mismatched)} for other settings"
            )

    def staged_sales(self, *periods: Period) -> DataFrame:
        self.check(tables.STAGED_SALES)
        return read_staged_sales(self.warehouse, *periods)

    @property
    def suburbs(self) -> DataFrame:
        return self.read(tables.DIM_SUBURB)

    @property
    def population(self) -> DataFrame:
        return self.read(tables.STAGED_POPULATION)

    @property
    def household_medians(self) -> DataFrame:
        return self.read(tables.STAGED_MEDIANS)

    @property
    def crime_rates(self) -> DataFrame:
        return self.read(tables.STAGED_CRIME)

    @property
    def commutes(self) -> DataFrame:
        return self.read(tables.STAGED_COMMUTE)

    @property
    def star(self) -> DataFrame:
        self.check(tables.DIM_SUBURB, *STAR_JOIN_TABLES)
        return read_star_join(self.warehouse)

    @property
    def fact(self) -> DataFrame:
        return self.read(tables.FACT)


def read_output(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read one of a build's tables or its CSV export."""
    return (
        read_exported_scores(warehouse)
        if table is tables.SCORES_CSV
        else warehouse.read(table)
    )


def read_output_by_path(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read an output as an external tool would, using only its fixed path, format and schema."""
    if table is tables.SCORES_CSV:
        return read_scores(warehouse.spark, warehouse.path(table))
    return table.conform(
        warehouse.spark.read.schema(table.ddl).parquet(warehouse.path(table))
    )


def read_star_join(warehouse: Warehouse) -> DataFrame:
    """Return the star join of the stored tables. Bucketed tables are joined without a shuffle."""
    has_copy = warehouse.figures(tables.DIM_SUBURB).get("has_bucketed_copy")
    suburbs = warehouse.read_bucketed(
        tables.SUBURBS_BY_ID if has_copy else tables.DIM_SUBURB
    )
    return join_star(
        suburbs, (warehouse.read_bucketed(t).hint("merge") for t in STAR_JOIN_TABLES)
    )


def read_staged_sales(warehouse: Warehouse, *periods: Period) -> DataFrame:
    """Read the staged sales for the given periods, pruning partitions by contract year."""
    sales = warehouse.read(
        tables.STAGED_SALES, year_overlaps_periods(F.col("contract_year"), *periods)
    )
    return sales.filter(in_periods(F.col("contract_date"), *periods))
