"""Materialize intermediate results on shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from areascore.runtime.folders import HadoopFolder
from areascore.runtime.limits import is_small_input
from areascore.runtime.session import is_local, session_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"
# Shuffle files are not needed once a result is materialized, so free the executor disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Scratch:
    """A set of scratch tables that can be deleted before the application exits."""

    def __init__(self) -> None:
        self._tables: list[tuple[HadoopFolder, str]] = []

    @contextmanager
    def collecting(self) -> Iterator["Scratch"]:
        """Track every table that :func:`materialize` creates inside the block."""
        token = _COLLECTORS.set((*_COLLECTORS.get(), self._tables))
        try:
            yield self
        finally:
            _COLLECTORS.reset(token)

    def free(self) -> None:
        """Delete the tables. DataFrames that read them must not be used again."""
        while self._tables:
            folder, name = self._tables.pop()
            folder.remove(name)


class IterationCheckpointer:
    """Manage scratch tables for a loop where each iteration reads only the previous one's."""

    def __init__(self) -> None:
        self._previous = Scratch()

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's scratch tables."""
        with Scratch().collecting() as current:
            yield
        self._previous.free()
        self._previous = current


_COLLECTORS: ContextVar[tuple[list[tuple[HadoopFolder, str]], ...]] = ContextVar(
    "scratch", default=()
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    scratch = Scratch()
    try:
        with scratch.collecting():
            yield
    finally:
        scratch.free()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{_get_scratch_folder(spark).path}/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, *, partition_by: str | None = None, rows_per_group: int | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage. Unlike a checkpoint, it allows column pruning and gives the
    planner accurate size statistics. ``partition_by`` enables partition pruning on that column.
    For very wide rows, set a low ``rows_per_group`` to cap the Parquet row group size and bound
    writer and reader memory.
    """
    spark = df.sparkSession
    folder = _get_scratch_folder(spark)
    name = f"rows-{uuid4().hex}"
    for tracked_tables in _COLLECTORS.get():
        tracked_tables.append((folder, name))
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(
            f"{folder.path}/{name}", partitionBy=partition_by
        )
    return spark.read.schema(df.schema).parquet(f"{folder.path}/{name}")


def materialize_if_needed(
    df: DataFrame, *, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is so small that recomputing is cheaper."""
    return df if is_small_input(df) else materialize(df, partition_by=partition_by)


def _get_scratch_folder(spark: SparkSession) -> HadoopFolder:
    return _get_app_folder(spark.sparkContext, _resolve_shared_root(spark))


def _resolve_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, or else the warehouse if all executors can access it."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get(WAREHOUSE_DIR)
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return warehouse_dir


@cache
def _get_app_folder(context: SparkContext, root: str) -> HadoopFolder:
    folder = HadoopFolder(context, f"{root.rstrip('/')}/areascore-{uuid4().hex}")
    folder.create_temporary()
    return folder
