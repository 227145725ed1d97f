"""Ingest input files exactly once, regardless of arrival time or order.

A delivery's files are recorded before any of their rows are applied, and the delivery is marked
complete once all rows are. A job interrupted in between replays the same delivery.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.runtime.folders import HadoopFolder
from areascore.runtime.footers import find_missing_columns
from areascore.runtime.scratch import scratch_scope
from areascore.sources.inputs import InputError, input_path, escape_glob_path
from areascore.sources.tables import Table
from areascore.sources.warehouse import Warehouse

DELIVERY_PREFIX = "delivery-"
MAX_DELIVERY_FILES = 10_000


def define_file_ledger(name: str) -> Table:
    """Define a ledger table that tracks the files one job has ingested."""
    return Table(
        name, {"file": "string", "size_bytes": "bigint", "modified_millis": "bigint"}
    )


def iter_pending_deliveries(
    warehouse: Warehouse, ledger: Table, data_dir: str, table: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and rows of each pending delivery of ``table``.

    Advancing the iterator marks the previous delivery as applied and frees its scratch tables. A
    file modified after ingestion is rejected, since its old rows cannot be retracted.
    """
    folder = HadoopFolder(warehouse.spark, data_dir)
    last_delivery_no = int(warehouse.last_batch(ledger, DELIVERY_PREFIX) or 1)
    for delivery_no in count(last_delivery_no):
        delivery_name = f"{DELIVERY_PREFIX}{delivery_no}"
        if warehouse.figures(ledger).get("applied") == delivery_name:
            continue
        if not warehouse.has_batch(ledger, delivery_name):
            pending_df = _find_pending_files(warehouse, ledger, folder, table)
            if pending_df is None:
                return
            warehouse.add_batch(ledger, pending_df, delivery_name)
        ledger_rows = warehouse.read_appended(ledger).collect()
        paths = [f"{folder.path}/{escape_glob_path(row.file)}" for row in ledger_rows]
        with scratch_scope():
            yield delivery_name, warehouse.spark.read.schema(table.ddl).parquet(*paths)
        warehouse.annotate(ledger, applied=delivery_name)


def _find_pending_files(
    warehouse: Warehouse, ledger: Table, folder: HadoopFolder, table: Table
) -> DataFrame | None:
    """Return the ledger rows for the next delivery, or None if no files are pending."""
    reader = warehouse.spark.read.format("binaryFile")
    listing_df = reader.load(
        input_path(folder.path, table), recursiveFileLookup=True
    ).select(
        F.substr("path", F.lit(len(f"{folder.qualified_path}/") + 1)).alias("file"),
        F.col("length").alias("size_bytes"),
        F.unix_millis("modificationTime").alias("modified_millis"),
    )
    ingested_df = warehouse.read_or_empty(ledger)
    pending_df = listing_df.join(ingested_df, list(ledger.columns), "left_anti")
    flagged_df = pending_df.join(
        ingested_df.select("file", F.lit(True).alias("changed")), "file", "left"
    )
    delivery_files = (
        flagged_df.orderBy(F.desc("changed"), "file")
        .limit(MAX_DELIVERY_FILES)
        .toArrow()
    )
    if not len(delivery_files):
        return None
    paths = [
        f"{folder.path}/{escape_glob_path(file)}"
        for file in delivery_files["file"].to_pylist()
    ]
    if delivery_files["changed"][0].as_py():
        raise InputError(
            f"{paths[0]} changed after it was loaded; deliver new rows as new files"
        )
    for path in paths:
        df = warehouse.spark.read.schema(table.ddl).parquet(path)
        if missing_columns := find_missing_columns(df, table.columns):
            raise InputError(f"{path} lacks {', '.join(missing_columns)}")
    return warehouse.spark.createDataFrame(delivery_files).coalesce(1)
