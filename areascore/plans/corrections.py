"""Apply sale corrections to a persisted build incrementally, one delivery at a time.

Alongside the usual outputs, the warehouse stores the latest record for each sale and the number of
sales at each price. Earlier deliveries therefore need no reprocessing: a delivery retracts the
staged rows of the records it supersedes and inserts its own. All tables are published atomically.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.measures import row_sum
from areascore.operators.joins import lookup_join
from areascore.plans.builder import BUILD_INPUTS, Builder
from areascore.plans.incremental import update_price_counts
from areascore.plans.stored import read_output_by_path, read_star_join
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize, scratch_scope
from areascore.sources import tables
from areascore.sources.inputs import check_inputs
from areascore.sources.intake import define_file_ledger, iter_pending_deliveries
from areascore.sources.tables import PROPERTY_SALES, STAGED_PRICES, STAGED_SALES, Table
from areascore.sources.warehouse import Warehouse
from areascore.stages import deliveries, sales
from areascore.stages.prices import in_either_window
from areascore.stages.sales import DELIVERY_COLUMNS, SALE_KEY, STAGING_COLUMNS

RECORD = PROPERTY_SALES.only(*SALE_KEY, *deliveries.RECORD_COLUMNS)
LATEST_RECORDS = Table("winning_records", RECORD.columns, key=SALE_KEY)
CORRECTION_FILES = define_file_ledger("correcting_files")
TRACKED_SCORE_COLUMNS = ("affordability_norm", "growth_norm")
DELIVERY_METRICS = Table(
    "delivery_readings",
    {
        "delivery": "int",
        **STAGED_PRICES.columns,
        "n_staged": "bigint",
        "n_fact_rows": "bigint",
        **dict.fromkeys(TRACKED_SCORE_COLUMNS, "double"),
    },
)
STAGES_WITHOUT_SALES = ("suburbs", "census", "crime", "commute")


class CorrectedBuild:
    """Incremental build in ``output_dir``, initialized from ``data_dir`` without sales if new."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        single_file: bool = False,
    ) -> None:
        self.warehouse = Warehouse(spark, output_dir, settings)
        self.settings = settings
        inputs: dict[Table, DataFrame] = {}
        self._builder = Builder(
            inputs.__getitem__, self.warehouse, settings, single_file
        )
        with scratch_scope(), self.warehouse.publication():
            is_new = not self.warehouse.is_claimed(LATEST_RECORDS)
            for table in (
                LATEST_RECORDS,
                STAGED_SALES,
                tables.PRICE_COUNTS,
                STAGED_PRICES,
            ):
                self.warehouse.claim(table, "corrections", settings)
            if is_new:
                non_sales_tables = (
                    table for table in BUILD_INPUTS if table is not PROPERTY_SALES
                )
                inputs.update(check_inputs(spark, data_dir, non_sales_tables))
                self._builder.run(STAGES_WITHOUT_SALES)

    def apply(self, raw: DataFrame, delivery: str) -> None:
        """Propagate raw records to all outputs, unless ``delivery`` has already been applied.

        A record can change a sale's price or suburb; an invalid record retracts the sale.
        Records without a sale key are not treated as corrections and are not deduplicated.
        """
        warehouse = self.warehouse
        with scratch_scope(), warehouse.publication():
            if warehouse.has_batch(LATEST_RECORDS, delivery):
                return
            changes = self._staged_changes(RECORD.conform(raw), delivery)
            retractions = changes.filter(F.col("n_copies") < 0)
            warehouse.revise(
                STAGED_SALES,
                retractions,
                lambda df: deliveries.apply_changes(df, changes),
                delivery,
            )
            self._renew_prices(changes, delivery)
            self._builder.store_fact(read_star_join(warehouse))
        log_metrics("delivery_applied", delivery=delivery, output=warehouse.root)

    def _staged_changes(self, records: DataFrame, delivery: str) -> DataFrame:
        """Upsert the latest records and return the net ``n_copies`` delta per staged row."""
        has_key = deliveries.has_sale_key()
        incoming = materialize(deliveries.winning_records(records.filter(has_key)))
        existing = self.warehouse.read_matching(LATEST_RECORDS, incoming)
        changes = deliveries.compute_changes(incoming, existing)
        # The first delivery supersedes nothing: its changes are the already materialized records.
        if self.warehouse.exists(LATEST_RECORDS):
            changes = materialize(changes)
        upserts = changes.filter(F.col("n_copies") > 0)
        self.warehouse.add_batch(LATEST_RECORDS, upserts, delivery, is_stored=True)

        all_changes = changes.unionByName(
            records.filter(~has_key).withColumn("n_copies", F.lit(1))
        )
        valid = sales.valid_sales(all_changes, self.settings, self.settings.history)
        staged = sales.stage_sales(valid, self.warehouse.read(tables.DIM_SUBURB))
        column_types = STAGED_SALES.columns.items()
        columns = (F.col(name).cast(dtype).alias(name) for name, dtype in column_types)
        net_changes = staged.groupBy(*columns).agg(F.sum("n_copies").alias("n_copies"))
        return materialize(net_changes.filter(F.col("n_copies") != 0))

    def _renew_prices(self, changes: DataFrame, delivery: str) -> None:
        """Recompute price metrics for affected suburbs, dropping any left without recent sales."""
        affected = (
            changes.filter(in_either_window(self.settings))
            .select("suburb_id")
            .distinct()
        )
        recomputed = update_price_counts(
            self.warehouse, changes, delivery, self.settings, F.col("n_copies")
        )

        def replace_affected(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected, ["suburb_id"], "left_anti").unionByName(
                recomputed
            )

        self.warehouse.revise(STAGED_PRICES, affected, replace_affected, delivery)


def follow_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Apply new sales files to a build that keeps only the latest version of each sale.

    Returns the fact table. Rerun with the same ``output_dir`` whenever new files arrive.
    """
    check_inputs(spark, data_dir, [PROPERTY_SALES], RECORD.columns)
    build = CorrectedBuild(spark, data_dir, output_dir, settings, single_file)
    for delivery, raw in iter_pending_deliveries(
        build.warehouse, CORRECTION_FILES, data_dir, RECORD
    ):
        build.apply(raw, delivery)
    return build.warehouse.read_or_empty(tables.FACT)


def correction_propagation(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_starts: Sequence[date] = (date(2026, 1, 1), date(2026, 4, 1)),
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay sales as deliveries by download date and snapshot the published outputs after each.

    The first delivery covers everything before the first date in ``delivery_starts``. Each snapshot
    has one row per priced suburb, with its metrics and its staged sales and fact row counts.
    """
    required_cols = SALE_KEY + DELIVERY_COLUMNS + STAGING_COLUMNS
    raw = check_inputs(spark, data_dir, BUILD_INPUTS, required_cols)[PROPERTY_SALES]
    build = CorrectedBuild(spark, data_dir, output_dir, settings)
    warehouse = build.warehouse
    warehouse.claim(DELIVERY_METRICS, "deliveries from", delivery_starts)
    started_flags = (
        (~sales.is_delivered_before(start)).cast("int") for start in delivery_starts
    )
    delivery_number = row_sum([F.lit(1), *started_flags])
    for number in range(1, len(delivery_starts) + 2):
        delivery = f"downloads-{number}"
        build.apply(raw.filter(delivery_number == number), delivery)
        metrics = _compute_delivery_metrics(warehouse).withColumn(
            "delivery", F.lit(number)
        )
        warehouse.add_batch(DELIVERY_METRICS, metrics, delivery)
    return warehouse.read(DELIVERY_METRICS)


def _compute_delivery_metrics(warehouse: Warehouse) -> DataFrame:
    staged, prices, fact = (
        read_output_by_path(warehouse, table)
        for table in (STAGED_SALES, STAGED_PRICES, tables.FACT)
    )
    score_aggs = (F.max(name).alias(name) for name in TRACKED_SCORE_COLUMNS)
    staged_counts = staged.groupBy("suburb_id").agg(F.count("*").alias("n_staged"))
    fact_metrics = fact.groupBy("suburb_id").agg(
        F.count("*").alias("n_fact_rows"), *score_aggs
    )
    joined = prices.join(staged_counts, "suburb_id", "left").join(
        fact_metrics, "suburb_id", "left"
    )
    return joined.fillna(0, subset=["n_staged", "n_fact_rows"])
