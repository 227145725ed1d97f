"""Sketch estimates must stay within their stated error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from areascore import Settings
from areascore.analysis import estimates
from areascore.plans import approximate
from tests.support import (
    assert_rows_equal,
    create_local_df,
    sample_dir,
    run_reference_sql,
)


def assert_within_rank_error(estimate, values, quantile, rank_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n)
    assert (
        sorted_values[max(min_rank - 1, 0)]
        <= estimate
        <= sorted_values[min(max_rank, n - 1)]
    )


def test_approx_medians_on_edge_case_sales(spark, awkward_dir):
    prices = {
        (suburb, window): group.price
        for window in ("current", "base")
        for suburb, group in run_reference_sql(f"{window}_window_sales", awkward_dir)
        .to_pandas()
        .groupby("suburb_id")
    }
    rows = approximate.approx_suburb_medians(spark, awkward_dir).collect()
    assert {row[:2]: row.n_sales for row in rows} == {
        key: len(p) for key, p in prices.items()
    }
    for row in rows:
        assert_within_rank_error(row.approx_median, prices[row[:2]], 0.5, 0.001)


def test_sketches_stay_within_error_bounds_for_high_volume_suburb(spark):
    n = 200_000
    sales_df = spark.range(n).select(
        F.lit("hot").alias("name_key"),
        F.lit("2026-01-01").cast("date").alias("contract_date"),
        (F.col("id") * 7919 % n).alias("price"),
        (F.col("id") % (n // 2)).alias("property_id"),
    )
    suburbs_df = create_local_df(
        spark, [("1", "hot")], "suburb_id string, suburb_name_norm string"
    )
    median = (
        estimates.estimate_medians(sales_df, suburbs_df, Settings())
        .first()
        .approx_median
    )
    assert_within_rank_error(median, range(n), 0.5, 0.001)

    baseline_rows = (
        estimates.estimate_turnover(sales_df, suburbs_df).drop("n_sales").collect()
    )
    assert [row.approx_properties for row in baseline_rows] == pytest.approx(
        [n // 2] * 4, rel=0.03
    )
    with_duplicates_df = estimates.estimate_turnover(
        sales_df.union(sales_df).repartition(5), suburbs_df
    )
    assert_rows_equal(with_duplicates_df.drop("n_sales"), baseline_rows)


def test_distinct_properties_are_exact_in_small_groups(spark, awkward_dir):
    sales_pdf = (
        run_reference_sql("staged_sale_records", awkward_dir)
        .to_pandas()
        .dropna(subset="property_id")
    )
    sales_pdf = sales_pdf.assign(
        year=[str(day.year) for day in sales_pdf.sold], everywhere="all", ever="all"
    )
    expected = [
        (*key, len(group), group.property_id.nunique())
        for area_col in ("suburb_id", "everywhere")
        for period_col in ("year", "ever")
        for key, group in sales_pdf.groupby([area_col, period_col])
    ]
    assert_rows_equal(
        approximate.approx_distinct_properties(spark, awkward_dir), expected
    )


def test_pillar_scores_are_scaled_between_estimated_bounds(spark, awkward_dir):
    exact_pdf = run_reference_sql("raw_pillars", awkward_dir).to_pandas()
    scores_pdf = approximate.approx_pillar_scores(spark, awkward_dir).toPandas()
    assert (
        scores_pdf.pillar.nunique()
        == len(scores_pdf.groupby(["pillar", "clip_low", "clip_high"]))
        == 4
    )
    for (pillar, low, high), rows in scores_pdf.groupby(
        ["pillar", "clip_low", "clip_high"]
    ):
        values = exact_pdf[f"{pillar}_raw"].dropna()
        assert len(rows) == exact_pdf.median_sale_price_12m[values.index].count()
        assert_within_rank_error(round(low, 9), values.round(9), 0.01, 0.0001)
        assert_within_rank_error(round(high, 9), values.round(9), 0.99, 0.0001)
        scaled = 100 * (rows.raw_value.clip(low, high) - low) / (high - low)
        assert list(rows.score) == pytest.approx(list(scaled))


@pytest.mark.parametrize("size", [None, "sf0.1"], ids=["awkward", "sample"])
def test_busiest_localities(spark, awkward_dir, size):
    data_dir = sample_dir(size) if size else awkward_dir
    counts = (
        run_reference_sql("parsed_sales", data_dir)["name_key"]
        .to_pandas()
        .value_counts()
    )
    total = counts.sum()
    rows = approximate.approx_busiest_localities(spark, data_dir).collect()
    assert set(counts[counts > 0.002 * total].index) <= {row.name_key for row in rows}
    for name_key, approx_rows, total_rows in rows:
        assert counts[name_key] >= 0.001 * total
        assert approx_rows == pytest.approx(counts[name_key], abs=0.001 * total)
        assert total_rows == total
