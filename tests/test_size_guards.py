"""Tests that broadcast and group size limits apply regardless of a table's compression ratio."""

import math

import pytest
from pyspark.sql import functions as F

from areascore.operators.joins import lookup_join
from areascore.operators.quantiles import split_by_group_size
from areascore.runtime.footers import most_rows
from areascore.runtime.limits import is_small_input
from areascore.runtime.scratch import materialize


@pytest.fixture(scope="module")
def one_key(spark):
    """Return two million identical rows: a few KB as Parquet, but about 100 MB in a hash table."""
    df = materialize(spark.range(2_000_000).selectExpr("1 AS key", "5 AS value"))
    assert is_small_input(df)
    return df


def test_detects_large_group_in_small_file(one_key):
    small_groups_df, large_groups_df = split_by_group_size(one_key, ["key"])
    assert (small_groups_df.count(), large_groups_df.count()) == (0, 2_000_000)


@pytest.mark.parametrize("n_rows", [10, 10**9])
def test_omits_broadcast_hint_for_large_lookup_in_small_file(spark, one_key, n_rows):
    df = spark.range(n_rows).limit(10).select(F.col("id").cast("int").alias("key"))
    plan = lookup_join(df, one_key, ["key"])._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in plan


def test_row_count_is_unbounded_after_explode_or_union(one_key):
    assert most_rows(one_key.filter("value > 0").select("key")) == 2_000_000
    expanded_dfs = one_key.select(F.explode(F.array("key", "value"))), one_key.union(
        one_key
    )
    assert all(most_rows(df) == math.inf for df in expanded_dfs)
