"""Distributed skyline (Pareto front): the rows that no other row dominates.

A locally dominated point is also globally dominated, so each task first prunes its own batches.
The remaining candidates are regrouped into blocks of bounded size and pruned again while each
pass at least halves the block count. If more than one block remains, the points are
grid-partitioned so that each block has a small bounding box. A block is then compared only with
blocks whose maximum is at least its own minimum on every axis.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.functions.arrays import constant_array, count_below
from areascore.operators.joins import lookup_join
from areascore.operators.ranking import with_row_numbers
from areascore.runtime.scratch import materialize

BLOCK_ROWS = 20_000


def skyline(
    df: DataFrame, criteria: Sequence[Column], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the rows that are not dominated by any other row.

    A row dominates another if it is at least as high on all ``criteria`` and higher on at least one.
    The criteria must not be null. Rows that tie on all criteria are kept or dropped together.
    """
    axes = {
        f"_axis_{i}": criterion.cast("double") for i, criterion in enumerate(criteria)
    }
    axis_names = list(axes)

    def drop_dominated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                _non_dominated_mask(
                    np.column_stack([batch[name] for name in axis_names])
                )
            )

    rows = df.withColumns(axes)
    candidates = materialize(rows.mapInArrow(drop_dominated, rows.schema))
    front = candidates.select(*axes).distinct()
    num_blocks = math.ceil(front.count() / block_rows)
    prev_num_blocks = math.inf
    while 1 < num_blocks <= prev_num_blocks / 2:
        front = materialize(_compute_local_skylines(front, num_blocks))
        num_blocks, prev_num_blocks = math.ceil(front.count() / block_rows), num_blocks
    if num_blocks <= 1:
        front = _compute_local_skylines(front, 1)
    else:
        front = _filter_dominated_across_blocks(
            _assign_grid_blocks(front, num_blocks, block_rows)
        )
    return lookup_join(candidates, front, axis_names, "left_semi").select(*df.columns)


def _hash_block_id(points: DataFrame, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*points.columns), F.lit(num_blocks)).cast("int")


def _compute_local_skylines(points: DataFrame, num_blocks: int) -> DataFrame:
    axes = points.columns

    def drop_dominated(block: pd.DataFrame) -> pd.DataFrame:
        return block.loc[_non_dominated_mask(block[axes].to_numpy()), axes]

    grouped = points.withColumn("block", _hash_block_id(points, num_blocks)).groupBy(
        "block"
    )
    return grouped.applyInPandas(drop_dominated, points.schema)


def _assign_grid_blocks(
    points: DataFrame, num_blocks: int, block_rows: int
) -> DataFrame:
    """Assign ``block`` IDs in cell order, using a quantile grid with about one cell per block."""
    axes = points.columns
    num_bins = max(math.ceil(num_blocks ** (1 / len(axes))), 2)
    cuts = points.approxQuantile(axes, [i / num_bins for i in range(1, num_bins)], 0.01)
    cell_indices = [
        count_below(constant_array(axis_cuts, "double"), len(axis_cuts), F.col(axis))
        for axis, axis_cuts in zip(axes, cuts)
    ]
    block_id = F.floor((F.col("position") - 1) / block_rows).alias("block")
    return with_row_numbers(points, [*cell_indices, *axes]).select(*axes, block_id)


def _filter_dominated_across_blocks(df: DataFrame) -> DataFrame:
    """Drop dominated points by comparing blocks pairwise. A task holds two blocks at a time."""
    points = df.drop("block")
    axes = points.columns
    corners = (F.array(*map(agg_func, axes)) for agg_func in (F.min, F.max))
    # Collects only one row per block to the driver.
    _, mins, maxes = map(
        np.array, zip(*sorted(df.groupBy("block").agg(*corners).collect()))
    )
    possible_dominators = [
        np.flatnonzero((maxes >= block_min).all(axis=1)) for block_min in mins
    ]
    comparisons = pa.table(
        {"held": np.arange(len(possible_dominators)), "threats": possible_dominators}
    )
    block_pairs = df.sparkSession.createDataFrame(comparisons).select(
        "held", F.size("threats").alias("n_rivals"), F.explode("threats").alias("rival")
    )
    left_df = df.withColumnRenamed("block", "held").join(block_pairs, "held")
    right_df = df.withColumnRenamed("block", "rival").join(block_pairs, "rival")
    right_df = right_df.toDF(*right_df.columns)

    def drop_dominated(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        remaining = left_pdf[axes].to_numpy()
        for point in right_pdf[axes].to_numpy():
            remaining = remaining[~_dominated_by(point, remaining)]
        return pd.DataFrame(remaining, columns=axes).assign(
            n_rivals=left_pdf["n_rivals"].iloc[0]
        )

    cogrouped = left_df.groupBy("held", "rival").cogroup(
        right_df.groupBy("held", "rival")
    )
    candidates = cogrouped.applyInPandas(
        drop_dominated, f"{points.schema.toDDL()}, n_rivals int"
    )
    pass_counts = candidates.groupBy(*axes, "n_rivals").count()
    return pass_counts.filter(F.col("count") == F.col("n_rivals")).select(*axes)


def _non_dominated_mask(points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-dominated points.

    Relies on the last remaining point in lexicographic order always being non-dominated.
    """
    distinct, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    remaining = np.arange(len(distinct))
    mask = np.zeros(len(distinct), dtype=bool)
    while len(remaining):
        remaining, current = remaining[:-1], remaining[-1]
        mask[current] = True
        remaining = remaining[~_dominated_by(distinct[current], distinct[remaining])]
    return mask[inverse_indices.ravel()]


def _dominated_by(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (others <= point).all(axis=1) & (others < point).any(axis=1)
