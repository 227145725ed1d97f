"""Streaming jobs. Each processes all available input, stops, and returns its stored result.

Rerun a job with the same ``output_dir`` and ``settings`` to resume it or to ingest new files. No
job uses a watermark: sales can be published years late, and late records must not be dropped.
"""

from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_BUYER, DEFAULT_SETTINGS, Buyer, Settings
from areascore.operators.joins import lookup_join
from areascore.plans.incremental import update_price_counts
from areascore.plans.study import Study
from areascore.runtime.scratch import materialize, materialize_if_needed
from areascore.sources import landing
from areascore.sources.archives import filter_accepted_records, is_archive
from areascore.sources.inputs import check_inputs
from areascore.sources.tables import FACT, PRICE_COUNTS, STAGED_PRICES, STAGED_SALES
from areascore.sources.warehouse import Warehouse
from areascore.stages import pillars
from areascore.stages.sales import stage_sales, valid_sales
from areascore.stages.scoring import shortlist
from areascore.stages.suburbs import build_name_index
from areascore.streaming import tables, updates
from areascore.streaming.runner import (
    BACKLOG_BATCHES,
    run_stream,
    stream_input,
    stream_landed_files,
)


def stream_sales_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BACKLOG_BATCHES,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean incoming sales, join them to suburbs and append them to the staging table."""
    check_inputs(spark, data_dir, [tables.SALES_FEED])
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim(STAGED_SALES, "staging", settings)
    suburbs = materialize_if_needed(Study(spark, data_dir, settings).suburbs)

    def append_batch(valid: DataFrame, batch_name: str) -> None:
        warehouse.add_batch(STAGED_SALES, stage_sales(valid, suburbs), batch_name)

    raw = stream_input(warehouse, data_dir, tables.SALES_FEED, batches)
    valid = valid_sales(raw, settings, settings.history)
    run_stream(valid, warehouse, "staging", append_batch)
    return warehouse.read_or_empty(STAGED_SALES)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BACKLOG_BATCHES,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest each newly landed sales archive exactly once, and return the load ledger."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim(tables.LOAD_LEDGER, "archives", settings)

    def filter_new_archives(files: DataFrame) -> DataFrame:
        processed = warehouse.read_or_empty(tables.LOAD_LEDGER).select("file_path")
        return lookup_join(
            files.filter(is_archive("sales")), processed, ["file_path"], "left_anti"
        )

    def load_batch(files: DataFrame, batch_name: str) -> None:
        new_files = filter_new_archives(files)
        scan = landing.scan_sales(new_files)
        warehouse.add_batch(
            tables.LANDED_SALES, filter_accepted_records(scan), batch_name
        )
        entries = updates.build_ledger_entries(new_files, scan, settings)
        warehouse.add_batch(tables.LOAD_LEDGER, entries, batch_name)

    run_stream(
        stream_landed_files(warehouse, data_dir, batches),
        warehouse,
        "archives",
        load_batch,
    )
    # The streaming source skips zero-byte files, but the ledger must record failed downloads.
    empty_files = materialize(
        filter_new_archives(landing.list_empty_files(spark, data_dir, "sales"))
    )
    for page in landing.paginate_with_modified_at(empty_files, data_dir):
        load_batch(page, f"empty-{uuid4().hex}")
    return warehouse.read_or_empty(tables.LOAD_LEDGER)


def stream_sale_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BACKLOG_BATCHES,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each distinct version of a sale once, no matter how late its duplicates arrive."""
    check_inputs(spark, data_dir, [tables.SALES_FEED])
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim(tables.SALE_VERSIONS, "versions", settings)

    def append_batch(versions: DataFrame, batch_name: str) -> None:
        warehouse.add_batch(tables.SALE_VERSIONS, versions.filter("is_new"), batch_name)

    raw = stream_input(warehouse, data_dir, tables.SALES_FEED, batches)
    versions = updates.deduplicate_sale_versions(valid_sales(raw, settings))
    run_stream(versions, warehouse, "versions", append_batch, stateful=True)
    return warehouse.read_or_empty(tables.SALE_VERSIONS)


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BACKLOG_BATCHES,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert monthly sales metrics per suburb, updating past months when late records arrive."""
    check_inputs(spark, data_dir, [tables.SALES_FEED])
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim(tables.MONTHLY_ACTIVITY, "months", settings)
    suburb_ids = materialize_if_needed(
        build_name_index(Study(spark, data_dir, settings).suburbs)
    )

    def upsert_batch(changed_months: DataFrame, batch_name: str) -> None:
        per_suburb = lookup_join(changed_months, suburb_ids, ["name_key"])
        warehouse.add_batch(tables.MONTHLY_ACTIVITY, per_suburb, batch_name)

    raw = stream_input(warehouse, data_dir, tables.SALES_FEED, batches)
    monthly_metrics = updates.aggregate_monthly_metrics(
        valid_sales(raw, settings, settings.history), settings
    )
    run_stream(monthly_metrics, warehouse, "months", upsert_batch, stateful=True)
    return warehouse.read_or_empty(tables.MONTHLY_ACTIVITY)


def stream_sale_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BACKLOG_BATCHES,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 price history, and return it for sales whose price was corrected.

    A late record can split a version or merge two, so the full history of each sale in a batch is
    rebuilt from its stored quotes.
    """
    check_inputs(spark, data_dir, [tables.SALES_FEED])
    warehouse = Warehouse(spark, output_dir)
    warehouse.claim(tables.PRICE_QUOTES, "revisions", settings)

    def update_history(valid: DataFrame, batch_name: str) -> None:
        new_quotes = materialize(updates.price_quotes(valid))
        warehouse.add_batch(tables.PRICE_QUOTES, new_quotes, batch_name)
        quotes = warehouse.read_touched(tables.PRICE_QUOTES, new_quotes)
        warehouse.add_batch(
            tables.PRICE_HISTORY,
            updates.build_price_history(quotes, new_quotes),
            batch_name,
        )

    raw = stream_input(warehouse, data_dir, tables.SALES_FEED, batches)
    valid = valid_sales(raw, settings).select(*tables.PRICE_QUOTES.columns)
    run_stream(valid, warehouse, "revisions", update_history)
    was_corrected = (F.col("version_no") > 1) | F.col("valid_to").isNotNull()
    return warehouse.read_or_empty(tables.PRICE_HISTORY).filter(was_corrected)


def stream_shortlist_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    k: int = 20,
    batches: int = BACKLOG_BATCHES,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a new fact table and shortlist after each micro-batch; return the latest shortlist.

    Each batch's staged sales are written once and never rescanned by later batches: medians are
    recomputed from per-price counts, and only for the suburbs in the batch. Scores and ranks are
    recomputed for all suburbs, since one suburb's price can shift every clip bound. Changing
    ``buyer`` or ``k`` republishes the shortlist even if no new sales have arrived.
    """
    check_inputs(spark, data_dir, [tables.SALES_FEED])
    warehouse = Warehouse(spark, output_dir, settings)
    analysis = Study(spark, data_dir, settings)
    suburbs = materialize_if_needed(analysis.suburbs)
    places = pillars.with_place_signals(analysis.places)
    for table in (STAGED_PRICES, PRICE_COUNTS, tables.RECEIVED_SALES):
        warehouse.claim(table, "shortlist", settings)
    shortlist_params = {"buyer": asdict(buyer), "k": k}

    def publish_shortlist() -> None:
        with warehouse.publication():
            warehouse.replace(
                tables.SHORTLIST, shortlist(warehouse.read(FACT), buyer, k)
            )
            warehouse.annotate(tables.SHORTLIST, **shortlist_params)

    def refresh_tables(valid: DataFrame, batch_name: str) -> None:
        if warehouse.has_batch(tables.RECEIVED_SALES, batch_name):
            return
        warehouse.add_batch(
            tables.RECEIVED_SALES, stage_sales(valid, suburbs), batch_name
        )
        staged = warehouse.read_appended(tables.RECEIVED_SALES)
        warehouse.add_batch(
            STAGED_PRICES,
            update_price_counts(warehouse, staged, batch_name, settings),
            batch_name,
        )
        star = places.join(warehouse.read(STAGED_PRICES), "suburb_id", "left")
        signals = materialize(star.withColumns(pillars.price_signals(settings)))
        warehouse.replace(FACT, pillars.build_fact_table(signals, settings))
        publish_shortlist()

    raw = stream_input(warehouse, data_dir, tables.SALES_FEED, batches)
    run_stream(
        valid_sales(raw, settings, settings.history),
        warehouse,
        "shortlist",
        refresh_tables,
    )
    if (
        warehouse.exists(FACT)
        and warehouse.figures(tables.SHORTLIST) != shortlist_params
    ):
        publish_shortlist()
    return warehouse.read_or_empty(tables.SHORTLIST)
