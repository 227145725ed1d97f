"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task, which fails on large, skewed
groups. Here only groups within a size limit are collected. Larger groups use a distributed sort,
and only the values at the quantile positions are aggregated.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.functions.arrays import sorted_quantile
from areascore.operators.joins import lookup_join
from areascore.operators.ranking import compute_value_positions
from areascore.runtime.footers import most_rows
from areascore.runtime.limits import MAX_GROUP_ROWS
from areascore.runtime.scratch import materialize, materialize_if_needed


class Quantile(NamedTuple):
    """A quantile of a numeric column. ``fraction`` defaults to the median."""

    column: str
    fraction: float = 0.5


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *aggregates: Column,
) -> DataFrame:
    """Group by ``keys`` and compute the named ``quantiles`` and any additional ``aggregates``.

    Null values are ignored, and a group with only nulls has null quantiles. Without keys, the
    result is a single row.
    """
    flagged = _flag_large_groups(df, keys)
    if flagged is None:
        return _gathered(df, keys, quantiles, aggregates, F.lit(True))
    aggregated = _gathered(
        flagged, keys, quantiles, aggregates, F.col("_is_large").isNull()
    )
    large_quantiles = materialize(
        _sort_based_quantiles(flagged.filter("_is_large"), keys, quantiles)
    )
    if not keys:
        return aggregated.withColumns(
            {name: large_quantiles.select(name).scalar() for name in quantiles}
        )
    aliases = {name: f"_selected_{name}" for name in quantiles}
    joined = aggregated.withColumn("_group", _group_key(keys)).join(
        large_quantiles.withColumnsRenamed(aliases), "_group", "left"
    )
    coalesced = {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    return joined.withColumns(coalesced).select(*aggregated.columns)


def weighted_medians(
    counts: DataFrame, keys: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Compute ``n_values`` and ``median`` from a frequency table, grouped by non-null ``keys``.

    Each row represents ``weight`` occurrences of its value. Null values are ignored.
    """
    small_groups, large_groups = split_by_group_size(counts.dropna(subset=column), keys)
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positions = small_groups.select(
        *keys,
        column,
        (F.sum(weight).over(running_window) - F.col(weight)).alias("n_below"),
        F.sum(weight).over(group_window).alias("n_values"),
    )
    if large_groups is not None:
        large_positions = compute_value_positions(
            large_groups, column, keys, F.col(weight)
        )
        positions = positions.unionByName(large_positions.drop("n_equal"))
    median = quantile_from_positions(F.col(column).cast("double"), 0.5)
    return positions.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"), median.alias("median")
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], uses_per_row: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    The size limit is divided by ``uses_per_row`` for operations that process each row repeatedly.
    """
    flagged = _flag_large_groups(df, keys, uses_per_row)
    if flagged is None:
        return df, None
    is_small = F.col("_is_large").isNull()
    small_groups = flagged.filter(is_small)
    large_groups = flagged.filter(~is_small)
    return small_groups.drop("_is_large"), large_groups.drop("_is_large")


def quantile_from_positions(value: Column, fraction: float) -> Column:
    """Build an aggregate that interpolates a quantile from :func:`compute_value_positions` output."""
    position = (F.col("n_values") - 1) * float(fraction)
    lower = F.max(F.when(F.col("n_below") <= F.floor(position), value))
    upper = F.max(F.when(F.col("n_below") <= F.ceil(position), value))
    return lower + (upper - lower) * F.max(F.when(value.isNotNull(), position % 1))


def _flag_large_groups(
    df: DataFrame, keys: Sequence[str], uses_per_row: int = 1
) -> DataFrame | None:
    """Add an ``_is_large`` flag (true or null), or return None if no group exceeds the size limit."""
    max_rows = MAX_GROUP_ROWS.get(df.sparkSession) // uses_per_row
    if most_rows(df) <= max_rows:
        return None
    if not keys:
        return (
            df.withColumn("_is_large", F.lit(True)) if df.count() > max_rows else None
        )
    # A hash collision may flag a small group as large, which is slower but does not affect results.
    hashed = df.withColumn("_group_hash", F.xxhash64(*keys))
    size_flags = hashed.groupBy("_group_hash").agg(
        (F.count("*") > max_rows).alias("_is_large")
    )
    large_groups = materialize_if_needed(size_flags.filter("_is_large"))
    if large_groups.isEmpty():
        return None
    return lookup_join(hashed, large_groups, ["_group_hash"], "left").drop(
        "_group_hash"
    )


def _quantile_columns(quantiles: Mapping[str, Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.column for quantile in quantiles.values()))


def _group_key(keys: Sequence[str]) -> Column:
    """Wrap the keys in a struct to get a null-safe join key that matches grouping semantics."""
    return F.struct(F.lit(0).alias("_all"), *keys)


def _gathered(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column],
    fits_in_memory: Column,
) -> DataFrame:
    """Compute aggregates for all groups and quantiles for those that fit in memory, in one shuffle."""
    array_names = {
        column: f"_sorted_{column}" for column in _quantile_columns(quantiles)
    }
    sorted_arrays = [
        F.sort_array(F.collect_list(F.when(fits_in_memory, F.col(column)))).alias(name)
        for column, name in array_names.items()
    ]
    results = {
        name: sorted_quantile(array_names[q.column], q.fraction)
        for name, q in quantiles.items()
    }
    return (
        df.groupBy(*keys)
        .agg(*aggregates, *sorted_arrays)
        .withColumns(results)
        .drop(*array_names.values())
    )


def _sort_based_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute quantiles per ``_group`` using a distributed sort of the distinct values."""
    columns = _quantile_columns(quantiles)
    values = F.array(*(F.col(column).cast("double") for column in columns))
    unpivoted = df.select(_group_key(keys), F.posexplode(values)).toDF(
        "_group", "_column", "_value"
    )

    def build_quantile_expr(quantile: Quantile) -> Column:
        value = F.when(
            F.col("_column") == columns.index(quantile.column), F.col("_value")
        )
        return quantile_from_positions(value, quantile.fraction)

    positions = compute_value_positions(unpivoted, "_value", ["_group", "_column"])
    return positions.groupBy("_group").agg(
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items())
    )
