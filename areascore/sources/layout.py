"""Parquet file layout for stored tables: partitioning, sorting and bucketing for data skipping."""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.functions.arrays import constant_array, count_below
from areascore.runtime.folders import HadoopFolder
from areascore.runtime.limits import BUCKET_ROWS, MAX_FILE_ROWS, SMALL_INPUT_BYTES
from areascore.runtime.session import session_settings
from areascore.sources.switching import KeyRanges
from areascore.sources.tables import Table

BUCKET_KEY = "suburb_id"
# An open cost this high prevents Spark from packing two files into one input partition.
ONE_FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": str(2**34)}


def write_in_place(table: Table, rows: DataFrame, path: str) -> None:
    """Write the rows from their current Spark partitions, without a shuffle.

    Each task sorts locally, so it has one file open at a time and writes one per table partition,
    subject to the per-file row limit. The sort order within a file lets readers skip pages.
    """
    _write_files(table, rows, path, "errorifexists")
    if table.partitions:
        _write_schema_if_empty(rows.sparkSession, table, path)


def write_by_range(
    table: Table, rows: DataFrame, path: str, staying: DataFrame | None = None
) -> KeyRanges:
    """Write files range-partitioned by the table's leading column and return their key ranges.

    Ranges are omitted for a small write, so the next update compacts its files and small files do
    not accumulate. ``staying`` holds the rows retained from existing files. Each of those files is
    rewritten separately, without a shuffle, so its key range can only shrink.
    """
    spark = rows.sparkSession
    ranges = {}
    copied_bytes = 0
    if staying is not None:
        with session_settings(spark, ONE_FILE_PER_TASK_CONF):
            _write_files(table, staying, path, "errorifexists")
        ranges = _collect_key_ranges(spark, table, path)
        copied_bytes = HadoopFolder(spark, path).total_bytes()
    mode = "errorifexists" if staying is None else "append"
    _write_files(table, rows.orderBy(*(table.key or table.order)), path, mode)
    if table.partitions:
        _write_schema_if_empty(spark, table, path)
    if HadoopFolder(spark, path).total_bytes() - copied_bytes <= SMALL_INPUT_BYTES.get(
        spark
    ):
        return ranges
    return _collect_key_ranges(spark, table, path)


def source_file_name(table: Table) -> Column:
    """Return each row's source file as the relative path used in the table's key ranges."""
    return F.substring_index(F.input_file_name(), "/", -1 - len(table.partitions))


def find_overlapping_files(table: Table, files: KeyRanges, rows: DataFrame) -> set[str]:
    """Return files whose key range is unknown or contains a leading-column value from ``rows``.

    Only the maximum key between each pair of adjacent range bounds needs checking, so the driver
    collects roughly two keys per file at most, regardless of the row count.
    """
    ranges = {file: key_range for file, key_range in files.items() if key_range}
    if not ranges:
        return set(files)
    bounds = sorted({bound for pair in ranges.values() for bound in pair})
    key = _range_key(table)
    bounds_col = constant_array(
        bounds, "string" if isinstance(bounds[0], str) else "bigint"
    )
    max_df = rows.groupBy(count_below(bounds_col, len(bounds), key).alias("gap")).agg(
        F.max(key)
    )
    keys = sorted(max_key for _, max_key in max_df.collect())

    def has_key_in_range(lower: str | int, upper: str | int) -> bool:
        index = bisect_left(keys, lower)
        return index < len(keys) and keys[index] <= upper

    return {
        file for file in files if file not in ranges or has_key_in_range(*ranges[file])
    }


def compute_bucket_count(spark: SparkSession, n_suburbs: int) -> int:
    """Return the bucket count for per-suburb tables, given the size of the suburb dimension."""
    return max(math.ceil(n_suburbs / BUCKET_ROWS.get(spark)), 1)


def repartition_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition by the bucket key so that each bucket is written as a single file."""
    return rows.repartition(buckets, BUCKET_KEY)


def write_bucketed(table: Table, rows: DataFrame, buckets: int, path: str) -> None:
    """Write files hash-bucketed by ``suburb_id``. Other tools can read them as plain Parquet."""
    spark = rows.sparkSession
    writer = table.conform(rows).write.bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
    with _temp_catalog_table(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=HadoopFolder(spark, path).qualified_path
        )
    _write_schema_if_empty(spark, table, path)


def is_bucket_file(file: str) -> bool:
    """Check whether the file name has a bucket ID. An empty table's schema-only file has none."""
    return bool(re.search(r"_\d+\.c\d+", file))


def read_bucketed(
    spark: SparkSession, table: Table, buckets: int, path: str
) -> DataFrame:
    """Read a bucketed table. Joins on ``suburb_id`` avoid a shuffle when bucket counts match."""
    location = (
        HadoopFolder(spark, path)
        .qualified_path.replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet CLUSTERED BY ({BUCKET_KEY}) "
            f"SORTED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def _write_files(table: Table, rows: DataFrame, path: str, mode: str) -> None:
    spark = rows.sparkSession
    conformed_df = table.conform(rows)
    df = conformed_df.withColumns(
        {name: F.expr(sql) for name, sql in table.partitions.items()}
    )
    if table.partitions:
        df = df.sortWithinPartitions(*table.partitions, *table.order[:1])
    writer = df.write.option("maxRecordsPerFile", MAX_FILE_ROWS.get(spark))
    writer.parquet(path, mode=mode, partitionBy=list(table.partitions))


def _collect_key_ranges(spark: SparkSession, table: Table, path: str) -> KeyRanges:
    file = F.substring_index("_metadata.file_path", "/", -1 - len(table.partitions))
    written_df = spark.read.schema(table.ddl).parquet(path)
    key = _range_key(table)
    ranges_df = written_df.groupBy(file).agg(F.min(key), F.max(key))
    return {file: key_range for file, *key_range in ranges_df.collect()}


def _write_schema_if_empty(spark: SparkSession, table: Table, path: str) -> None:
    """Write a schema-only file for an empty table so that other tools can infer its schema."""
    if all(name[0] in "_." for name in HadoopFolder(spark, path).names()):
        spark.createDataFrame([], table.ddl).limit(0).write.parquet(path, mode="append")


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary catalog table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    name = f"areascore_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _range_key(table: Table) -> Column:
    """Cast the leading column to bigint or string so it sorts identically in Spark and Python."""
    name = (table.key or table.order)[0]
    return F.col(name).cast(
        "bigint" if table.columns[name] in ("int", "bigint") else "string"
    )
