"""Size thresholds at which operators switch to their large-data plan.

Each is a session setting, so it can be tuned to a cluster's executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting and its default."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# On-disk size up to which rescanning is cheaper than materializing: an eighth of a scan split.
SMALL_INPUT_BYTES = IntSetting("spark.areascore.smallInputBytes", 16 * 2**20)
# Maximum measured in-memory size for broadcasting a lookup table.
MAX_BROADCAST_BYTES = IntSetting("spark.areascore.maxBroadcastBytes", 64 * 2**20)
# Maximum rows per group that a task may hold in memory at once.
MAX_GROUP_ROWS = IntSetting("spark.areascore.maxGroupRows", 500_000)
# Maximum on-disk input size per streaming micro-batch.
MAX_BATCH_BYTES = IntSetting("spark.areascore.maxBatchBytes", 32 * 2**30)
# Maximum rows per output file, which also caps the rows rewritten when updating one key.
MAX_FILE_ROWS = IntSetting("spark.areascore.maxFileRows", 4_000_000)
# Suburbs per bucket in the star join's input tables.
BUCKET_ROWS = IntSetting("spark.areascore.bucketRows", 1_000_000)
# Maximum uncompressed size of a ZIP member parsed by a single task.
MAX_MEMBER_BYTES = IntSetting("spark.areascore.maxMemberBytes", 16 * 2**20)
# Maximum compressed bytes of a deflated CSV member that a single task decompresses.
MAX_SPAN_BYTES = IntSetting("spark.areascore.maxSpanBytes", 16 * 2**20)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files are so small that extra jobs would cost more than they save.

    Compressed size is a poor estimate of row count or memory use, so do not use this to decide
    whether to broadcast a table or collect a group. Measure those directly.
    """
    return get_input_size_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data by ``keys`` with an explicit partition count.

    Otherwise, adaptive query execution would coalesce the partitions by size into a few tasks.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = (
        parallelism
        if is_small_input(df)
        else max(parallelism, SHUFFLE_PARTITIONS.get(spark))
    )
    return df.repartition(n_partitions, *keys)
