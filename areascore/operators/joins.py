"""Skew-aware equi-joins between a large DataFrame and a lookup table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from areascore.functions.measures import row_sum
from areascore.operators.frequent import frequent_values
from areascore.runtime.limits import (
    MAX_BROADCAST_BYTES,
    SHUFFLE_PARTITIONS,
    is_small_input,
)
from areascore.runtime.scratch import materialize, materialize_if_needed

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
MAX_SALTS = 1024
KEY_HASH = "_key_hash"
# Size of one hash entry in a broadcast table.
KEY_HASH_BYTES = 40


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    Delegates to :func:`measured_join` unless both inputs are small and ``costly_rows`` is false.
    In that case the size estimate is skipped and adaptive query execution picks the join strategy.
    """
    if (
        how in LOOKUP_JOIN_TYPES
        and is_small_input(lookup)
        and is_small_input(rows)
        and not costly_rows
    ):
        return rows.join(lookup, list(keys), how)
    return measured_join(rows, lookup, keys, how, costly_rows=costly_rows)


def measured_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly_rows: bool = False,
) -> DataFrame:
    """Broadcast-join ``lookup`` if its estimated size fits the limit, to avoid shuffling ``rows``.

    Otherwise both sides are shuffled and the hot keys are salted. Detecting hot keys takes an extra
    pass over ``rows``; set ``costly_rows`` to materialize them first and avoid recomputation.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    lookup = materialize_if_needed(lookup)
    if _estimate_memory_bytes(lookup) > MAX_BROADCAST_BYTES.get(rows.sparkSession):
        return _salted_join(
            materialize(rows) if costly_rows else rows, lookup, keys, how
        )
    return rows.join(F.broadcast(lookup), list(keys), how)


def left_join_all(base: DataFrame, tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-join each table to ``base``, adding only the columns that are not already present.

    All joins use the same join key, so ``base`` is shuffled at most once.
    """

    def join_new_columns(joined: DataFrame, table: DataFrame) -> DataFrame:
        existing_columns = set(joined.columns)
        new_columns = [name for name in table.columns if name not in existing_columns]
        return joined.join(table.select(key, *new_columns), key, "left")

    return reduce(join_new_columns, tables, base)


def find_shared_key_hashes(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return a superset of the key hashes common to both inputs, or None if too large to broadcast.

    Only hashes are shuffled, never full rows. The key types must match on both sides, and null
    keys compare equal.
    """
    max_hashes = MAX_BROADCAST_BYTES.get(rows.sparkSession) // KEY_HASH_BYTES
    hashes, other_hashes = (
        df.select(F.xxhash64(*keys).alias(KEY_HASH)).distinct()
        for df in (rows, other_rows)
    )
    if other_rows.count() <= max_hashes:
        return materialize(other_hashes)
    shared_hashes = materialize(
        hashes.join(other_hashes.hint("merge"), KEY_HASH, "left_semi")
    )
    return shared_hashes if shared_hashes.count() <= max_hashes else None


def split_by_hashes(
    rows: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by :func:`find_shared_key_hashes`, without a shuffle."""
    hashed = rows.withColumn(KEY_HASH, F.xxhash64(*keys))
    lookup = F.broadcast(hashes)
    matched, unmatched = (
        hashed.join(lookup, KEY_HASH, how) for how in ("left_semi", "left_anti")
    )
    return matched.drop(KEY_HASH), unmatched.drop(KEY_HASH)


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in Spark's row format, including hash table overhead."""
    fixed_bytes = F.lit(32 + 8 * len(df.columns))
    variable_bytes = [
        F.octet_length(df[field.name].cast("string"))
        for field in df.schema
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
    ]
    return df.agg(F.sum(row_sum([fixed_bytes, *variable_bytes]))).first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join after salting keys that exceed one partition's share and replicating their lookup rows."""
    num_salts = min(SHUFFLE_PARTITIONS.get(rows.sparkSession), MAX_SALTS)
    key_types = {name: rows.schema[name].dataType for name in keys}
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dtype) for name, dtype in key_types.items())
    )
    hot_hashes = [
        row.value for row in frequent_values(rows, key_hash, 1 / num_salts).collect()
    ]
    is_hot = key_hash.isin(hot_hashes)
    # Salting by partition ID also spreads exact duplicates and is stable across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_lookup = lookup.withColumn("_salt", lookup_salts).hint("merge")
    return (
        rows.withColumn("_salt", row_salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )
