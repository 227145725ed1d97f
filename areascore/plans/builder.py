"""Batch build pipeline: seven stages that each read persisted tables and overwrite their outputs.

Each stage records its row counts in the table metadata. The final stage collects them into
``build_steps`` and records the completed build in the output directory's history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.dates import in_periods
from areascore.plans.stored import read_staged_sales, read_star_join
from areascore.runtime.limits import get_input_size_bytes
from areascore.runtime.reporting import get_observed_metrics, log_metrics
from areascore.sources import tables
from areascore.sources.layout import compute_bucket_count, repartition_by_bucket
from areascore.sources.score_csv import export_scores
from areascore.sources.tables import Table
from areascore.sources.warehouse import Warehouse
from areascore.stages import census, commute, crime, pillars, prices, sales
from areascore.stages.suburbs import compute_scope_counts, filter_suburbs_in_scope

# Stages in execution order, mapped to the input tables they read.
STAGE_INPUTS = {
    "suburbs": (tables.SUBURB_BOUNDARIES,),
    "sales": (tables.PROPERTY_SALES,),
    "census": (tables.CENSUS_PERSONS, tables.CENSUS_MEDIANS),
    "crime": (tables.CRIME_COUNTS,),
    "commute": (),
    "prices": (),
    "fact": (),
}
STAGES = tuple(STAGE_INPUTS)
BUILD_INPUTS = tuple(table for inputs in STAGE_INPUTS.values() for table in inputs)
# Steps within the stages, mapped to (table holding the metrics, input count, output count).
STEPS = {
    "boundaries_with_shape": (tables.DIM_SUBURB, "n_records", "n_with_shape"),
    "boundaries_in_state": (tables.DIM_SUBURB, "n_with_shape", "n_in_state"),
    "boundaries_in_box": (tables.DIM_SUBURB, "n_in_state", "n_in_scope"),
    "sales_valid": (tables.STAGED_SALES, "n_raw", "n_valid"),
    "sales_staged": (tables.STAGED_SALES, "n_valid", "n_stored"),
    "population_in_scope": (tables.STAGED_POPULATION, "n_read", "n_stored"),
    "medians_in_scope": (tables.STAGED_MEDIANS, "n_read", "n_stored"),
    "crime_named": (tables.STAGED_CRIME, "n_read", "n_named"),
    "crime_summed": (tables.STAGED_CRIME, "n_named", "n_spellings"),
    "crime_joined": (tables.STAGED_CRIME, "n_suburbs", "n_stored"),
    "crime_matched": (tables.STAGED_CRIME, "n_stored", "n_matched"),
    "crime_rated": (tables.STAGED_CRIME, "n_matched", "n_rated"),
    "commutes": (tables.STAGED_COMMUTE, "n_stored", "n_measured"),
    "sales_in_windows": (tables.STAGED_PRICES, "n_staged", "n_in_windows"),
    "prices_per_suburb": (tables.STAGED_PRICES, "n_in_windows", "n_stored"),
    "star_joined": (tables.FACT, "n_suburbs", "n_joined"),
    "facts_priced": (tables.FACT, "n_joined", "n_stored"),
}
# Staged data is about a tenth of the raw size and is split across several year partitions.
RAW_BYTES_PER_WRITER = 2 * 2**30
PREVIEW_ROWS = 5


class Builder:
    """Builds and writes the output tables from the inputs supplied by ``read``.

    Each ``store_*`` method takes its upstream results, publishes its outputs atomically and
    returns the written data.
    """

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        warehouse: Warehouse,
        settings: Settings,
        single_file: bool = False,
    ) -> None:
        self.read = read
        self.warehouse = warehouse
        self.settings = settings
        self.single_file = single_file

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages in order. They share only persisted tables, so any can be rerun."""
        read_table = self.warehouse.read
        windows = self.settings.price_windows

        def read_suburbs() -> DataFrame:
            return read_table(tables.DIM_SUBURB)

        stage_runners = {
            "suburbs": self._store_dimensions,
            "sales": lambda: self.store_sales(read_suburbs()),
            "census": lambda: self.store_census(read_suburbs()),
            "crime": lambda: self.store_crime(
                read_suburbs(), read_table(tables.STAGED_POPULATION)
            ),
            "commute": lambda: self.store_commute(read_suburbs()),
            "prices": lambda: self.store_prices(
                read_staged_sales(self.warehouse, *windows)
            ),
            "fact": self._finish,
        }
        for stage in sort_stages(stages):
            with self.warehouse.publication():
                stage_runners[stage]()
            log_metrics("stage_done", stage=stage, output=self.warehouse.root)

    def store_suburbs(self) -> DataFrame:
        boundaries = self.read(tables.SUBURB_BOUNDARIES)
        table = tables.DIM_SUBURB
        sort_cols = "suburb_name", "suburb_id"
        suburbs = filter_suburbs_in_scope(boundaries, self.settings).orderBy(*sort_cols)
        counts = compute_scope_counts(boundaries, self.settings).first().asDict()
        with self.warehouse.publication():
            self.warehouse.replace(table, suburbs)
            self.warehouse.annotate(table, **counts)
        stored = self.warehouse.read(table)
        preview = [
            row.asDict() for row in stored.orderBy(*sort_cols).take(PREVIEW_ROWS)
        ]
        log_metrics(
            table.name, **counts, n_stored=counts["n_in_scope"], preview=preview
        )
        return stored

    def store_sales(self, suburbs: DataFrame) -> DataFrame:
        raw = self.read(tables.PROPERTY_SALES)
        table = tables.STAGED_SALES
        valid = sales.valid_sales(raw, self.settings)
        observation = Observation()
        # Count valid rows with an observation to avoid parsing the largest input twice.
        observed = valid.observe(observation, F.count("*").alias("n_valid"))
        recent = observed.filter(
            in_periods(F.col("contract_date"), self.settings.history)
        )
        parallelism = raw.sparkSession.sparkContext.defaultParallelism
        n_writers = max(
            parallelism, min(get_input_size_bytes(raw) // RAW_BYTES_PER_WRITER, 2**30)
        )
        staged = sales.stage_sales(recent, suburbs).coalesce(n_writers)
        with self.warehouse.publication():
            n_stored = self._store(table, staged, bucketed=False)["n_stored"]
            # If a join is empty, Spark may prune the observed scan from the plan.
            n_valid = observation.get["n_valid"] if n_stored else valid.count()
            self.warehouse.annotate(table, n_raw=raw.count(), n_valid=n_valid)
        log_metrics(table.name, **self.warehouse.figures(table))
        return self.warehouse.read(table)

    def store_census(self, suburbs: DataFrame) -> list[DataFrame]:
        outputs = {
            tables.STAGED_POPULATION: census.population(
                self.read(tables.CENSUS_PERSONS)
            ),
            tables.STAGED_MEDIANS: census.household_medians(
                self.read(tables.CENSUS_MEDIANS)
            ),
        }
        with self.warehouse.publication():
            for table, df in outputs.items():
                metrics = self._store(table, census.stage_census(df, suburbs))
                self.warehouse.annotate(table, n_read=(n_read := df.count()))
                log_metrics(table.name, n_read=n_read, **metrics)
        return [self.warehouse.read(table) for table in outputs]

    def store_crime(self, suburbs: DataFrame, population: DataFrame) -> DataFrame:
        counts = self.read(tables.CRIME_COUNTS)
        table = tables.STAGED_CRIME
        months = crime.get_recent_month_columns(counts, self.settings)
        offences = crime.sum_offences_by_spelling(
            crime.compute_recent_offences(counts, self.settings)
        )
        rates = crime.with_crime_rates(suburbs, offences, population, self.settings)
        name_counts = counts.agg(
            F.count("*"), F.count("suburb"), F.count_distinct("suburb")
        )
        input_metrics = (
            name_counts.toDF("n_read", "n_named", "n_spellings").first().asDict()
        )
        matched_count = F.count("offences_12mo")
        rated_count = F.count("crime_per_1000")
        with self.warehouse.publication():
            self._store(table, rates, n_matched=matched_count, n_rated=rated_count)
            self.warehouse.annotate(table, **input_metrics)
        log_metrics(table.name, first_month=months[0], last_month=months[-1])
        return self.warehouse.read(table)

    def store_commute(self, suburbs: DataFrame) -> DataFrame:
        commutes = commute.with_commute(suburbs, self.settings)
        self._store(tables.STAGED_COMMUTE, commutes, n_measured=F.count("distance_km"))
        return self.warehouse.read(tables.STAGED_COMMUTE)

    def store_prices(self, window_sales: DataFrame) -> DataFrame:
        with self.warehouse.publication():
            self._store(
                tables.STAGED_PRICES,
                prices.compute_price_metrics(window_sales, self.settings),
            )
            self.warehouse.annotate(
                tables.STAGED_PRICES, n_in_windows=window_sales.count()
            )
        return self.warehouse.read(tables.STAGED_PRICES)

    def store_fact(self, star_join: DataFrame) -> DataFrame:
        """Score the star join, then write and export the fact table."""
        raw_pillars = pillars.with_raw_pillars(star_join, self.settings)
        warehouse = self.warehouse
        fact = pillars.build_fact_table(raw_pillars, self.settings)
        n_joined = raw_pillars.count()
        with warehouse.publication():
            n_stored = self._store(tables.FACT, fact, bucketed=False)["n_stored"]
            warehouse.annotate(tables.FACT, n_joined=n_joined)
            stored = warehouse.read(tables.FACT)
            export = export_scores(warehouse, stored, single_file=self.single_file)
        log_metrics(
            tables.FACT.name, n_dropped_unpriced=n_joined - n_stored, export=export
        )
        return warehouse.read(tables.FACT)

    def _store(
        self, table: Table, df: DataFrame, bucketed: bool = True, **counts: Column
    ) -> dict[str, int]:
        """Overwrite a table and record ``n_stored`` and any ``counts`` observed on write."""
        count_exprs = (count.alias(name) for name, count in counts.items())
        observation = Observation()
        warehouse = self.warehouse
        buckets = (
            warehouse.figures(tables.SUBURBS_BY_ID).get("buckets") if bucketed else None
        )
        output = (
            repartition_by_bucket(table.conform(df), buckets)
            if buckets
            else table.conform(df)
        )
        # Observe after the shuffle so rows recomputed after executor loss are not counted twice.
        observed = output.observe(
            observation, F.count("*").alias("n_stored"), *count_exprs
        )
        with warehouse.publication():
            warehouse.replace(table, observed, buckets)
            metrics = dict.fromkeys(["n_stored", *counts], 0) | get_observed_metrics(
                observation
            )
            warehouse.annotate(table, **metrics)
        return metrics

    def _store_dimensions(self) -> None:
        suburbs = self.store_suburbs()
        warehouse = self.warehouse
        buckets = compute_bucket_count(
            warehouse.spark, warehouse.figures(tables.DIM_SUBURB)["n_in_scope"]
        )
        warehouse.replace(
            tables.SUBURBS_BY_ID, repartition_by_bucket(suburbs, buckets), buckets
        )
        warehouse.annotate(tables.DIM_SUBURB, has_bucketed_copy=True)

    def _finish(self) -> None:
        """Write the fact table, and record a build if all stages have run with these settings."""
        warehouse = self.warehouse
        self.store_fact(read_star_join(warehouse))
        is_incremental = any(map(warehouse.is_claimed, tables.OUTPUTS))
        if all(map(warehouse.follows_rules, tables.OUTPUTS)) and not is_incremental:
            with warehouse.publication(as_build=True):
                warehouse.replace(tables.BUILD_STEPS, self._steps())
        elif warehouse.exists(tables.BUILD_STEPS):
            warehouse.start_over([tables.BUILD_STEPS])

    def _steps(self) -> DataFrame:
        """Return the ``build_steps`` rows. Counts are null for tables no stage has written."""
        get_metrics = self.warehouse.figures
        shared_counts = {
            "n_suburbs": get_metrics(tables.DIM_SUBURB).get("n_in_scope", "NULL"),
            "n_staged": get_metrics(tables.STAGED_SALES).get("n_stored", "NULL"),
        }
        rows = []
        for step_number, (step, (table, in_key, out_key)) in enumerate(
            STEPS.items(), 1
        ):
            counts = (
                {in_key: "NULL", out_key: "NULL"} | shared_counts | get_metrics(table)
            )
            rows.append(
                f"({step_number}, '{step}', {counts[in_key]}, {counts[out_key]})"
            )
        steps = self.warehouse.spark.sql(f"VALUES {', '.join(rows)}")
        return steps.toDF(*tables.BUILD_STEPS.columns).coalesce(1)


def sort_stages(stages: Sequence[str]) -> list[str]:
    """Validate and deduplicate the stage names, and return them in execution order."""
    if unknown := sorted(set(stages) - set(STAGES)):
        raise ValueError(f"unknown stages {unknown}; choose from {list(STAGES)}")
    return [stage for stage in STAGES if stage in stages]
