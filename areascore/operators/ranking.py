"""Exact ranking and top-k selection without sorting a whole table in a single task.

Values are range-partitioned into slices of roughly equal size. Rows are ranked within their slice
and offset by the size of all preceding slices. Each cut point gets its own slice, so a value that
is frequent enough to cause skew falls in a slice that needs no sorting.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.functions.arrays import constant_array, count_below
from areascore.operators.joins import lookup_join
from areascore.runtime.limits import SHUFFLE_PARTITIONS
from areascore.runtime.scratch import materialize, materialize_if_needed

# Error bound of the quantile sketch that picks the cut points, as a fraction of a slice.
SLICE_PRECISION = 0.05
# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
ROW_ID_BITS = 33
WORKING_COLUMNS = ("_order", "_cuts_below", "_slice", "_offset", "_total", "_spread")


def with_rank(
    df: DataFrame,
    value: Column,
    name: str = "rank",
    *,
    descending: bool = True,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the competition rank (1, 2, 2, 4) of a numeric ``value``. Null values get a null rank.

    Ranks are partitioned by ``keys``, which must not be null. The input is read three times,
    so it should be cheap to scan.
    """
    keyed = df.withColumn("_order", (-value if descending else value).cast("double"))
    sliced = _with_slices(keyed, _compute_slice_boundaries(keyed))
    is_tied_slice = F.col("_order").isNull() | (F.col("_slice") % 2 == 1)
    slice_window = Window.partitionBy(*keys, "_slice", "_spread").orderBy("_order")
    rank = F.col("_offset") + F.rank().over(slice_window)
    return (
        _with_offsets(sliced, keys, weight=F.lit(1))
        .withColumn("_spread", F.when(is_tied_slice, F.spark_partition_id()))
        .withColumn(name, F.when(F.col("_order").isNotNull(), rank))
        .drop(*WORKING_COLUMNS)
    )


def with_rank_among(
    shortlist: DataFrame, population: DataFrame, value: Column, name: str = "rank"
) -> DataFrame:
    """Add each ``shortlist`` row's descending competition rank within the full ``population``.

    Population rows are only counted against the shortlist's few values, never sorted or shuffled.
    """
    sort_key = (-value).cast("double")
    keyed = materialize_if_needed(shortlist).withColumn("_order", sort_key)
    cuts = sorted({row[0] for row in keyed.select("_order").collect()} - {None})
    sliced_population = _with_slices(population.select(sort_key.alias("_order")), cuts)
    n_higher = F.get(_slice_offsets(sliced_population, weight=F.lit(1)), "_slice")
    rank = F.when(F.col("_order").isNotNull(), n_higher + 1)
    return _with_slices(keyed, cuts).withColumn(name, rank).drop(*WORKING_COLUMNS)


def compute_value_positions(
    df: DataFrame, column: str, keys: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its sort position in the group.

    ``n_equal`` counts the rows with that value, ``n_below`` the rows with a smaller value, and
    ``n_values`` all non-null values in the group. Each row is counted ``weight`` times.
    """
    non_null = df.filter(F.col(column).isNotNull())
    counts = materialize(
        non_null.groupBy(*keys, column).agg(F.sum(F.lit(weight)).alias("n_equal"))
    )
    keyed = counts.withColumn("_order", F.col(column).cast("double"))
    sliced = _with_slices(keyed, _compute_slice_boundaries(keyed))
    running_window = Window.partitionBy(*keys, "_slice").orderBy(column)
    n_below = (
        F.col("_offset") + F.sum("n_equal").over(running_window) - F.col("n_equal")
    )
    with_offsets = _with_offsets(sliced, keys, weight=F.col("n_equal"))
    n_values = F.col("_total").alias("n_values")
    return with_offsets.select(*counts.columns, n_below.alias("n_below"), n_values)


def range_sort_with_index(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-sort the rows, adding the partition ID as ``_run`` and the index within it as ``_row``.

    Both are 0-based. The result is materialized so that task retries cannot change the numbering.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", ROW_ID_BITS).cast("int")
    row_index = F.col("_id") % 2**ROW_ID_BITS
    return sorted_df.withColumns({"_run": partition_id, "_row": row_index}).drop("_id")


def with_row_numbers(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Prepend a global, 1-based ``position`` by ``order``, without a single-partition sort."""
    sliced = range_sort_with_index(df, order).withColumnRenamed("_run", "_slice")
    position = (
        F.get(_slice_offsets(sliced, weight=F.lit(1)), "_slice") + F.col("_row") + 1
    )
    return sliced.select(position.alias("position"), *df.columns)


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a leading 1-based ``position`` column.

    Each task keeps only its local top ``k``, and the row-number window sees at most ``k`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_and_bottom_rows(
    df: DataFrame,
    value: Column,
    tie_breakers: Sequence[str],
    k: int,
    labels: tuple[str, str],
) -> DataFrame:
    """Return the ``k`` lowest and ``k`` highest rows, tagged with ``labels`` in column ``side``."""
    lowest, highest = (
        top_rows(df, [sort_key, *tie_breakers], k).select(
            F.lit(label).alias("side"), "*"
        )
        for label, sort_key in zip(
            labels, (value.asc_nulls_last(), value.desc_nulls_last())
        )
    )
    return lowest.unionByName(highest)


def _compute_slice_boundaries(df: DataFrame) -> list[float]:
    """Return the ``_order`` cut points that split the rows into one slice per shuffle partition."""
    num_slices = max(SHUFFLE_PARTITIONS.get(df.sparkSession), 2)
    fractions = constant_array([i / num_slices for i in range(1, num_slices)], "double")
    sketch = F.percentile_approx(
        "_order", fractions, round(num_slices / SLICE_PRECISION)
    )
    return sorted(set(df.agg(sketch).first()[0] or []))


def _with_slices(df: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Add an ordered ``_slice`` ID: even between cut points, odd on a cut point, and nulls last."""
    sort_key = F.col("_order")
    cut_values = constant_array(cuts, "double")
    cuts_below = F.col("_cuts_below")
    on_cut = F.get(cut_values, cuts_below).eqNullSafe(sort_key).cast("int")
    slice_id = F.when(sort_key.isNull(), 2 * len(cuts) + 1).otherwise(
        2 * cuts_below + on_cut
    )
    binned = df.withColumn("_cuts_below", count_below(cut_values, len(cuts), sort_key))
    return binned.withColumn("_slice", slice_id)


def _with_offsets(sliced: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Add the weight of the group's preceding slices as ``_offset`` and its total as ``_total``."""
    if not keys:
        slice_offsets = _slice_offsets(sliced, weight)
        offset = F.get(slice_offsets, "_slice")
        total = F.array_max(slice_offsets)
        return sliced.withColumns({"_offset": offset, "_total": total})
    group_window = Window.partitionBy(*keys)
    slice_weight = F.sum(weight)
    offsets = sliced.groupBy(*keys, "_slice").agg(
        (F.sum(slice_weight).over(group_window.orderBy("_slice")) - slice_weight).alias(
            "_offset"
        ),
        F.sum(slice_weight).over(group_window).alias("_total"),
    )
    return lookup_join(sliced, offsets, [*keys, "_slice"], "left")


def _slice_offsets(sliced: DataFrame, weight: Column) -> Column:
    """Return the prefix sums of the slice weights as a literal array, from 0 up to the total."""
    # Safe to collect: there is one row per slice, and the slice count is independent of data size.
    weights = dict(sliced.groupBy("_slice").agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(slice_id, 0) for slice_id in range(max(weights, default=0) + 1)
    )
    return constant_array(list(accumulate(ordered_weights, initial=0)), "bigint")
