"""Ingestion jobs that read landed archives rather than tables.

``data_dir`` either contains the ``landed_files`` table or is the landing directory itself, with one
subdirectory per source. Invalid files are reported and skipped without failing the job.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.parsing import parse_field
from areascore.operators.ranking import top_rows_per_group
from areascore.plans.builder import Builder
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize, scratch_scope
from areascore.sources import catalogs, landing, tables
from areascore.sources.archives import (
    FileStatus,
    filter_accepted_records,
    rejected_parts,
)
from areascore.sources.inputs import InputError
from areascore.sources.landing import read_landed_files
from areascore.sources.tables import Table
from areascore.sources.warehouse import Warehouse

SCAN_ERRORS = Table(
    "scan_errors",
    {"file_path": "string", "part": "string", "status": "string", "detail": "string"},
)
REJECTED_FILES = Table(
    "rejected_files",
    {
        "file_path": "string",
        "source": "string",
        "size_bytes": "bigint",
        "status": "string",
    },
)
# Named after the input table so that other jobs can use the output directory as their input.
RAW_SALES = Table(
    f"{tables.PROPERTY_SALES.name}.parquet",
    {"record_no": "bigint", **tables.PROPERTY_SALES.columns},
)
MAX_LOGGED_ERRORS = 5


def zip_csv_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    headers: Sequence[str] = landing.SALE_HEADERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the selected columns of every record in the zipped sales files as raw strings."""
    scan = landing.scan_sales(read_landed_files(spark, data_dir, "sales"), headers)
    (records,) = _decode([scan], Warehouse(spark, output_dir))
    return records.drop("part")


def load_sales_archive(
    spark: SparkSession, archive: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the full sales history from one archive of any size into the typed raw sales table.

    All records are kept and numbered in file order. Empty fields and unparseable numbers and
    timestamps become null. A corrupt archive or missing header raises :class:`InputError` and
    leaves the table unchanged.
    """
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope():
        scan = landing.scan_bulk_sales(spark, archive)
        if error := rejected_parts(scan).first():
            raise InputError(f"cannot load {archive}: {error.detail} ({error.status})")
        column_types = tables.PROPERTY_SALES.columns.items()
        parsed = {name: parse_field(F.col(name), dtype) for name, dtype in column_types}
        stored = warehouse.replace(
            RAW_SALES, filter_accepted_records(scan).withColumns(parsed)
        )
    log_metrics(tables.PROPERTY_SALES.name, archive=archive, n_loaded=stored.count())
    return stored


def zip_table_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    census_tables: Mapping[str, Sequence[str]] = landing.CENSUS_HEADERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the selected tables and columns from the multi-table census archives."""
    scan = landing.scan_census(
        read_landed_files(spark, data_dir, "census"), census_tables
    )
    (records,) = _decode([scan], Warehouse(spark, output_dir))
    return records.withColumnRenamed("part", "table_id")


def shapefile_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the attributes and bounding box of each shape in the zipped boundary shapefiles."""
    scan = landing.scan_boundaries(read_landed_files(spark, data_dir, "boundaries"))
    (records,) = _decode([scan], Warehouse(spark, output_dir))
    return records.drop("part")


def crime_archive_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Sum offences by suburb over the latest months of each zipped crime file."""
    scan = landing.scan_crime(
        read_landed_files(spark, data_dir, "crime"), settings.crime_months
    )
    (records,) = _decode([scan], Warehouse(spark, output_dir))
    return (
        records.dropna(subset="suburb")
        .groupBy("file_path", "suburb", "first_month", "last_month")
        .agg(F.count("*").alias("n_records"), F.sum("offences").alias("offences_12mo"))
    )


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members and sizes of every landed archive, flagging suburb-level census tables."""
    return catalogs.list_archive_members(read_landed_files(spark, data_dir))


def csv_header_catalog(
    spark: SparkSession, data_dir: str, *, n_records: int = 3
) -> DataFrame:
    """Preview the header and first rows of each landed CSV (plain or zipped) for schema drift."""
    return catalogs.preview_csv_files(read_landed_files(spark, data_dir), n_records)


def shapefile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each valid boundary archive's shapefile, attribute names, record count and extent."""
    return catalogs.profile_shapefiles(read_landed_files(spark, data_dir, "boundaries"))


def landing_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each landed file against its loader's requirements and record the rejected files."""
    statuses = materialize(
        catalogs.check_file_statuses(read_landed_files(spark, data_dir))
    )
    rejected = statuses.filter(F.col("status") != FileStatus.OK.value)
    Warehouse(spark, output_dir).replace(REJECTED_FILES, rejected)
    return statuses


def archive_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build all tables and the export directly from landed archives, and return the fact table.

    All districts are combined. Boundary and census records are deduplicated by code, keeping the
    last record of the last file in path order. Sales and offences are not deduplicated, so
    redelivered records are double-counted.
    """
    read_files = partial(read_landed_files, spark, data_dir)
    warehouse = Warehouse(spark, output_dir, settings)
    scans = [
        landing.scan_boundaries(read_files("boundaries")),
        landing.scan_sales(read_files("sales")),
        landing.scan_census(read_files("census")),
        landing.scan_crime(read_files("crime"), settings.crime_months),
    ]
    shapes, sales, census, crime = _decode(scans, warehouse)
    census = _get_latest_records(census, "part", "suburb_id")
    # The latest months differ between files, so use their sum as the table's only month column.
    labels = [F.lit("all").alias(name) for name in ("offence_category", "subcategory")]
    inputs = {
        tables.SUBURB_BOUNDARIES: _get_latest_records(
            shapes.dropna(subset="sal_name21"), "sal_code21"
        ),
        tables.PROPERTY_SALES: sales,
        tables.CENSUS_PERSONS: census.filter(F.col("part") == "G01"),
        tables.CENSUS_MEDIANS: census.filter(F.col("part") == "G02"),
        tables.CRIME_COUNTS: crime.select(
            "suburb", *labels, F.col("offences").alias("per_file")
        ),
    }
    Builder(inputs.__getitem__, warehouse, settings, single_file).run()
    return warehouse.read(tables.FACT)


def _decode(scans: Sequence[DataFrame], warehouse: Warehouse) -> list[DataFrame]:
    """Write and log scan errors, and return the accepted records of each scan."""
    errors = warehouse.replace(
        SCAN_ERRORS, reduce(DataFrame.union, map(rejected_parts, scans))
    )
    if examples := [row.asDict() for row in errors.take(MAX_LOGGED_ERRORS)]:
        path = warehouse.path(SCAN_ERRORS)
        log_metrics(
            SCAN_ERRORS.name, level=logging.WARNING, full_list=path, examples=examples
        )
    return [filter_accepted_records(scan) for scan in scans]


def _get_latest_records(records: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with null keys and deduplicate by key, keeping the last record of the last file."""
    order_by = [F.desc("file_path"), F.desc("record_no")]
    return top_rows_per_group(records.dropna(subset=keys), keys, order_by, 1)
