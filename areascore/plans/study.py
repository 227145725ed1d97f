"""Shared intermediate DataFrames used by all jobs."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.dates import Period
from areascore.operators.joins import left_join_all
from areascore.sources import tables
from areascore.sources.inputs import read_input
from areascore.sources.tables import Table
from areascore.stages import census, commute, crime, pillars, prices, sales
from areascore.stages.suburbs import filter_suburbs_in_scope


class Study:
    """Lazily computed intermediate results for one input directory and its settings.

    This class publishes no output, and a job reads only the inputs it uses. ``needs`` lists the
    optional columns that the job requires from those inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        needs: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._needs = needs
        self._scans: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table not in self._scans:
            self._scans[table] = read_input(
                self.spark, self.data_dir, table, self._needs
            )
        return self._scans[table]

    def valid_sales(self, *periods: Period) -> DataFrame:
        """Return residential sales with a price and date in any locality (default: all dates)."""
        return sales.valid_sales(
            self.read(tables.PROPERTY_SALES), self.settings, *periods
        )

    def staged_sales(self, *periods: Period) -> DataFrame:
        """Return valid sales joined to in-scope suburbs (default: the full retained history)."""
        valid_df = self.valid_sales(*(periods or [self.settings.history]))
        return sales.join_suburbs(valid_df, self.suburbs)

    @cached_property
    def suburbs(self) -> DataFrame:
        """The suburb dimension."""
        return filter_suburbs_in_scope(
            self.read(tables.SUBURB_BOUNDARIES), self.settings
        )

    @cached_property
    def prices(self) -> DataFrame:
        """Median price and growth of each suburb with a sale in the last year."""
        valid_df = self.valid_sales(*self.settings.price_windows)
        return prices.compute_price_metrics_by_name(
            valid_df, self.suburbs, self.settings
        )

    @cached_property
    def population(self) -> DataFrame:
        """Census population by suburb ID, including out-of-scope suburbs."""
        return census.population(self.read(tables.CENSUS_PERSONS))

    @cached_property
    def household_medians(self) -> DataFrame:
        """Census median income, rent and age by suburb ID, including out-of-scope suburbs."""
        return census.household_medians(self.read(tables.CENSUS_MEDIANS))

    @cached_property
    def crime_records(self) -> DataFrame:
        """Crime records with their offence counts for the last year."""
        return crime.compute_recent_offences(
            self.read(tables.CRIME_COUNTS), self.settings
        )

    @cached_property
    def crime_rates(self) -> DataFrame:
        """Suburbs with population and crime rates, one row per matching crime data spelling."""
        offences_df = crime.sum_offences_by_spelling(self.crime_records)
        return crime.with_crime_rates(
            self.suburbs, offences_df, self.population, self.settings
        )

    @cached_property
    def commutes(self) -> DataFrame:
        """The suburb dimension with distance and commute minutes to the anchor."""
        return commute.with_commute(self.suburbs, self.settings)

    @cached_property
    def places(self) -> DataFrame:
        """All suburb attributes in the star join except price metrics."""
        enriched_df = left_join_all(
            self.crime_rates, [self.household_medians], "suburb_id"
        )
        return commute.with_commute(enriched_df, self.settings)

    @cached_property
    def star(self) -> DataFrame:
        """Census, price, crime and commute metrics for every in-scope suburb."""
        return pillars.join_star(self.places, [self.prices])

    @cached_property
    def raw_pillars(self) -> DataFrame:
        """The star join with the four raw pillar values, including suburbs without prices."""
        return pillars.with_raw_pillars(self.star, self.settings)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table of priced suburbs and their four scores. Cheap to scan repeatedly."""
        return pillars.build_fact_table(self.raw_pillars, self.settings)


class PointInTimeAnalysis(Study):
    """An analysis restricted to sale records delivered before its as-of date."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        super().__init__(spark, data_dir, settings, sales.DELIVERY_COLUMNS)

    def valid_sales(self, *periods: Period) -> DataFrame:
        return (
            super()
            .valid_sales(*periods)
            .filter(sales.is_delivered_before(self.settings.as_of))
        )
