"""Read inputs as file streams and run streaming queries with exactly-once semantics.

Spark's checkpoint records which files make up a micro-batch, and an unfinished batch is replayed
with the same batch ID. Warehouse writes are idempotent per batch. Together, these let a job stop
at any point and resume without losing or duplicating rows.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from areascore.runtime.folders import HadoopFolder
from areascore.runtime.limits import MAX_BATCH_BYTES, SHUFFLE_PARTITIONS
from areascore.runtime.scratch import materialize, scratch_scope
from areascore.runtime.session import is_local
from areascore.sources.inputs import InputError, input_path, read_input
from areascore.sources.landing import list_landed_files, has_landed_table
from areascore.sources.tables import LANDED_FILES, Table
from areascore.sources.warehouse import Warehouse

BACKLOG_BATCHES = 3
MIN_ROWS_PER_TASK = 25_000
# Duplicates and corrections can arrive at any time, so state never expires. RocksDB keeps it on
# disk rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], None]


def stream_input(
    warehouse: Warehouse, data_dir: str, table: Table, batches: int
) -> DataFrame:
    """Read an input table as a stream of at least ``batches`` size-limited micro-batches.

    A directory is streamed in place, so later runs pick up new files. A single file cannot be
    streamed directly; it is split into batch files in the warehouse and must not change afterwards.
    """
    spark = warehouse.spark
    path = input_path(data_dir, table)
    df = read_input(spark, data_dir, table)
    if (source := HadoopFolder(spark, path)).is_file():
        path = _split_into_batch_files(warehouse, source, df, table, batches)
    return (
        _build_rate_limited_reader(spark, path, batches).schema(table.ddl).parquet(path)
    )


def stream_landed_files(warehouse: Warehouse, data_dir: str, batches: int) -> DataFrame:
    """Like :func:`stream_input`, for the landed files table or, if absent, the landing folder."""
    folder = HadoopFolder(warehouse.spark, data_dir)
    if has_landed_table(folder):
        return stream_input(warehouse, data_dir, LANDED_FILES, batches)
    return list_landed_files(
        folder, _build_rate_limited_reader(warehouse.spark, data_dir, batches)
    )


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: BatchHandler,
    *,
    stateful: bool = False,
) -> None:
    """Pass each micro-batch of available input and its unique name to ``batch_handler``.

    All changes from a batch are published together. A ``stateful`` stream is a streaming
    aggregation run in update mode, so its batches contain only the updated rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully evaluated. A handler cannot guarantee that,
        # because it skips replayed batches that were already written.
        with scratch_scope(), warehouse.publication():
            batch_handler(
                materialize(batch_df) if stateful else batch_df, f"{name}-{batch_id}"
            )

    writer = (
        stream.writeStream.outputMode("update" if stateful else "append")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_progress/{name}")
        .trigger(availableNow=True)
    )
    spark = warehouse.spark
    defaults = dict(STATE_STORE_CONF)
    if is_local(spark):
        # Each shuffle partition opens a state store, so the default 200 is excessive in local mode.
        defaults[SHUFFLE_PARTITIONS.setting] = str(
            spark.sparkContext.defaultParallelism
        )
    with _session_defaults(spark, defaults):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_rate_limited_reader(
    spark: SparkSession, folder: str, batches: int
) -> DataStreamReader:
    # Files are not split across batches, so overestimate the size to avoid a tiny final batch.
    bytes_per_batch = math.ceil(
        HadoopFolder(spark, folder).total_bytes() / (batches - 0.5)
    )
    # By default, Spark would ignore a late file that is a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option(
        "maxBytesPerTrigger", max(min(bytes_per_batch, MAX_BATCH_BYTES.get(spark)), 1)
    )


def _split_into_batch_files(
    warehouse: Warehouse,
    source: HadoopFolder,
    df: DataFrame,
    table: Table,
    batches: int,
) -> str:
    """Write ``df`` as enough files for ``batches`` batches, and to read large ones in parallel."""
    fingerprint = source.total_bytes(), source.modified_millis()
    split_warehouse = Warehouse(warehouse.spark, warehouse.root, rules=fingerprint)
    split_table = Table(f"{table.name}_deliveries", table.columns)
    if not split_warehouse.exists(split_table):
        rows_per_batch = max(math.ceil(df.count() / batches), 1)
        cores = warehouse.spark.sparkContext.defaultParallelism
        rows_per_file = min(
            max(rows_per_batch // cores, MIN_ROWS_PER_TASK), rows_per_batch
        )
        split_warehouse.publish(
            split_table, df.write.option("maxRecordsPerFile", rows_per_file).parquet
        )
    elif not split_warehouse.follows_rules(split_table):
        raise InputError(
            f"{source.path} changed after it was loaded; deliver files into a folder"
        )
    return split_warehouse.path(split_table)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
