"""Jobs that update persisted tables incrementally instead of rebuilding them.

Progress is tracked per input file, so files may arrive at any time and contain records of any date.
Each step is a named batch that the warehouse applies idempotently, so an interrupted job can safely
be rerun with the same ``output_dir``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.plans.study import Study
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize, materialize_if_needed
from areascore.sources.inputs import check_inputs
from areascore.sources.intake import (
    DELIVERY_PREFIX,
    define_file_ledger,
    iter_pending_deliveries,
)
from areascore.sources.tables import (
    PRICE_COUNTS,
    PROPERTY_SALES,
    STAGED_PRICES,
    STAGED_SALES,
    Table,
)
from areascore.sources.warehouse import Warehouse
from areascore.stages import deliveries, sales
from areascore.stages.prices import price_counts
from areascore.stages.sales import SALE_KEY

_VERSION = PROPERTY_SALES.only(*SALE_KEY, *deliveries.VERSION_COLUMNS)
CURRENT_SALES = Table(
    "current_sales",
    {**_VERSION.columns, "first_seen": "timestamp_ntz"},
    key=SALE_KEY,
    merge=deliveries.merge_versions,
)
KEYLESS_SALES = Table("sales_without_key", PROPERTY_SALES.columns)
PRICE_CHANGES = Table("price_changes", {**STAGED_PRICES.columns, "change": "string"})
UPSERTED_FILES = define_file_ledger("upserted_files")
REFRESHED_FILES = define_file_ledger("refreshed_files")
BACKLOG_BATCH_PREFIX = "known-before-"


def sales_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new files into a table of each sale's latest version, one batch per download year.

    Records without a sale key are written to a separate table.
    """
    check_inputs(spark, data_dir, [PROPERTY_SALES], needs=PROPERTY_SALES.columns)
    warehouse = Warehouse(spark, output_dir)
    for delivery, raw in iter_pending_deliveries(
        warehouse, UPSERTED_FILES, data_dir, PROPERTY_SALES
    ):
        # Assign records with a null download time to year 0.
        with_year = raw.withColumn(
            "year", F.coalesce(F.year("download_date_time"), F.lit(0))
        )
        # Partition the delivery once to avoid a full scan for each year.
        splits = _split_by_key(with_year, "year")
        keyed, keyless = (
            materialize_if_needed(df, partition_by="year") for df in splits
        )
        for (year,) in sorted(with_year.select("year").distinct().collect()):
            in_year = F.col("year") == year
            batch = f"{delivery}-{year}"
            _store_delivery(
                warehouse, keyed.filter(in_year), keyless.filter(in_year), batch
            )
    return warehouse.read_or_empty(CURRENT_SALES)


def price_growth_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_from: date = date(2026, 4, 1),
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage new sales files and update price metrics for the affected suburbs only.

    Returns metrics for all suburbs, with the ``change`` made by the latest delivery. The first run
    backfills records downloaded before ``delivery_from`` and treats the rest as that delivery.
    It can also take over an existing build in ``output_dir`` that has the same settings.
    """
    analysis = Study(
        spark, data_dir, settings, sales.STAGING_COLUMNS + sales.DELIVERY_COLUMNS
    )
    source = PROPERTY_SALES.only(*analysis.read(PROPERTY_SALES).columns)
    suburbs = analysis.suburbs
    warehouse = _claim_refresh_tables(Warehouse(spark, output_dir, settings), settings)
    for delivery, raw in iter_pending_deliveries(
        warehouse, REFRESHED_FILES, data_dir, source
    ):
        staged = sales.stage_sales(
            sales.valid_sales(raw, settings, settings.history), suburbs
        )
        if delivery == f"{DELIVERY_PREFIX}1":
            # On retry, reuse the cutoff date from the first attempt.
            cutoff = (
                warehouse.last_batch(STAGED_SALES, BACKLOG_BATCH_PREFIX)
                or delivery_from.isoformat()
            )
            is_backlog = sales.is_delivered_before(date.fromisoformat(cutoff))
            refresh_prices(
                warehouse,
                staged.filter(is_backlog),
                BACKLOG_BATCH_PREFIX + cutoff,
                settings,
            )
            staged = staged.filter(~is_backlog.eqNullSafe(True))
        refresh_prices(warehouse, staged, delivery, settings)
    changes = warehouse.read_appended(PRICE_CHANGES)
    price_metrics = warehouse.read(STAGED_PRICES)
    joined = price_metrics.join(
        changes.select("suburb_id", "change"), "suburb_id", "left"
    )
    return joined.fillna("unchanged", subset="change")


def upsert_sales(warehouse: Warehouse, raw: DataFrame, batch: str) -> None:
    """Upsert a delivery's sales, writing records without a sale key to a separate table."""
    _store_delivery(warehouse, *_split_by_key(raw), batch)


def refresh_prices(
    warehouse: Warehouse, staged: DataFrame, batch: str, settings: Settings
) -> None:
    """Append a staged delivery and upsert price metrics for the affected suburbs.

    The metrics are also recorded with their ``change`` type: 'inserted' or 'updated'.
    """
    with warehouse.publication():
        if warehouse.has_batch(STAGED_SALES, batch):
            return
        warehouse.add_batch(STAGED_SALES, staged, batch)
        recomputed = update_price_counts(
            warehouse, warehouse.read_appended(STAGED_SALES), batch, settings
        )
        existing = warehouse.read_or_empty(STAGED_PRICES).select("suburb_id")
        changes = recomputed.join(
            existing.withColumn("change", F.lit("updated")), "suburb_id", "left"
        )
        warehouse.add_batch(
            PRICE_CHANGES, changes.fillna("inserted", subset="change"), batch
        )
        warehouse.add_batch(
            STAGED_PRICES, warehouse.read_appended(PRICE_CHANGES), batch
        )


def update_price_counts(
    warehouse: Warehouse,
    staged: DataFrame,
    batch: str,
    settings: Settings,
    weight: Column | int = 1,
) -> DataFrame:
    """Add a staged delivery to the price counts and return the affected suburbs' new metrics."""
    deltas = materialize(price_counts(staged, settings, weight))
    warehouse.add_batch(PRICE_COUNTS, deltas, batch, is_stored=True)
    return deliveries.recompute_affected_prices(
        warehouse.read_touched(PRICE_COUNTS, deltas), deltas, settings
    )


def _claim_refresh_tables(warehouse: Warehouse, settings: Settings) -> Warehouse:
    """Claim ownership of the tables that the refresh job maintains.

    A full build does not track its input files, so sales are restaged when taking over from one.
    """
    targets = STAGED_SALES, STAGED_PRICES
    if any(
        warehouse.follows_rules(table) and not warehouse.is_claimed(table)
        for table in targets
    ):
        warehouse.start_over([REFRESHED_FILES, PRICE_COUNTS, PRICE_CHANGES, *targets])
    for table in (*targets, PRICE_COUNTS):
        warehouse.claim(table, "refresh", settings)
    return warehouse


def _split_by_key(raw: DataFrame, *extra_cols: str) -> tuple[DataFrame, DataFrame]:
    """Split into keyed records (merge columns plus ``extra_cols``) and full keyless records."""
    has_key = deliveries.has_sale_key()
    return raw.filter(has_key).select(*_VERSION.columns, *extra_cols), raw.filter(
        ~has_key
    )


def _store_delivery(
    warehouse: Warehouse, keyed: DataFrame, keyless: DataFrame, batch: str
) -> None:
    with warehouse.publication():
        warehouse.add_batch(KEYLESS_SALES, keyless, batch)
        warehouse.add_batch(CURRENT_SALES, deliveries.get_latest_versions(keyed), batch)
    log_metrics(CURRENT_SALES.name, batch=batch)
