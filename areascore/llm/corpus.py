"""Shared utilities and input conventions for document operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise:

* null text is treated as empty, and text is never truncated;
* rows with a null id cannot be referenced and are dropped;
* duplicate rows are counted and returned once per occurrence;
* other columns are never read, so their names cannot collide, and filters preserve them unchanged;
* an empty corpus gives an empty result with the usual schema.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.operators.joins import measured_join
from areascore.runtime.scratch import materialize
from areascore.runtime.session import session_settings

# Bytes of text a task processes at once. Intermediate arrays use about ten times as much memory.
CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 128
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and filling null text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return _drop_null_ids(docs).select(F.col("doc_id").cast("long"), text, *extra_cols)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns."""
    excluded_ids = excluded_docs.select(F.col("doc_id").alias("key")).distinct()
    return measured_join(
        key_by_doc_id(docs), excluded_ids, ["key"], "left_anti"
    ).select("row.*")


def key_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return each id as ``key`` and its document as a ``row`` struct to avoid name collisions."""
    return _drop_null_ids(docs).select(
        F.col("doc_id").alias("key"), F.struct("*").alias("row")
    )


def materialize_text_pass(df: DataFrame) -> DataFrame:
    """Materialize the result of a text-processing pass using small Arrow batches.

    With Spark's default 64 MiB batches, the JVM and Python worker would hold several large copies.
    """
    with session_settings(df.sparkSession, SMALL_BATCH_CONF):
        return materialize(df)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into chunks that exceed ``max_bytes`` of text by less than one row."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        offsets = sizes_to_offsets(sizes)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull())
