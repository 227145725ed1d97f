"""Bootstrap confidence intervals for suburb ranks, reflecting sampling error in median prices.

Each resample draws every suburb's sales with replacement and recomputes the full ranking. The
resampled rows are never materialized. The middle order statistic of ``n`` uniform draws follows a
beta distribution, so the position of a resample's median in the sorted prices can be sampled
directly. For a suburb too large for one task, only the prices at those positions are collected.

The plain bootstrap underestimates uncertainty for small samples, and gives zero variance for a
single sale: it falls short by the variance of one price divided by ``n`` squared. Noise with that
variance is added, scaled by the standard deviation of log price in a typical suburb.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.analysis.scenarios import rank_scenarios
from areascore.config import Settings, Weights
from areascore.functions.arrays import count_below, sorted_quantile
from areascore.operators.joins import lookup_join
from areascore.operators.quantiles import (
    Quantile,
    grouped_quantiles,
    split_by_group_size,
)
from areascore.operators.ranking import compute_value_positions
from areascore.runtime import limits
from areascore.runtime.scratch import materialize
from areascore.stages.prices import compute_price_growth, with_price_window

# Scenario index of the original, non-resampled sales.
OBSERVED = 0
GROUP = ("suburb_id", "price_window")


def bootstrap_rank_intervals(
    sales: DataFrame,
    suburbs: DataFrame,
    settings: Settings,
    weights: Weights,
    *,
    resamples: int,
    coverage: float,
    top: int,
    seed: int,
) -> DataFrame:
    """Return the observed ``rank`` and its bootstrap interval for each suburb with prices.

    ``rank_low`` and ``rank_high`` bound the central ``coverage`` fraction of the resampled ranks.
    ``top_share`` is the fraction of resamples in which the suburb ranks ``top`` or better. A suburb
    with several fact rows gets its best rank.
    """
    if resamples < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "resamples must be positive, and coverage above 0 and at most 1"
        )
    windowed = materialize(with_price_window(sales, settings).select(*GROUP, "price"))
    samples = materialize(
        bootstrap_medians(windowed, resamples, _median_log_price_stddev(windowed), seed)
    )
    medians = (
        limits.spread(samples, "suburb_id")
        .select("*", F.posexplode("current").alias("scenario", "median_current"))
        .withColumn("median_base", F.get("base", "scenario"))
    )
    prices = compute_price_growth(medians, settings, ["scenario", "suburb_id"])
    ranks = rank_scenarios(suburbs, prices, settings, weights)
    is_observed = F.col("scenario") == OBSERVED
    rank = F.col("rank")
    per_suburb = ranks.groupBy("suburb_id").agg(
        F.min(F.when(is_observed, rank)).alias("rank"),
        F.sort_array(F.collect_list(F.when(~is_observed, rank))).alias("drawn"),
        (F.count_if(~is_observed & (rank <= top)) / resamples).alias("top_share"),
    )
    tail_prob = (1 - coverage) / 2
    suburb_names = suburbs.select("suburb_id", "suburb_name").distinct()
    return (
        per_suburb.join(samples, "suburb_id")
        .join(suburb_names, "suburb_id")
        .select(
            "suburb_id",
            "suburb_name",
            F.col("n_current").alias("n_sales_12m"),
            "rank",
            F.floor(sorted_quantile("drawn", tail_prob)).alias("rank_low"),
            sorted_quantile("drawn", 0.5).alias("rank_median"),
            F.ceil(sorted_quantile("drawn", 1 - tail_prob)).alias("rank_high"),
            "top_share",
        )
    )


def bootstrap_medians(
    prices: DataFrame, resamples: int, spread: float, seed: int
) -> DataFrame:
    """Return each suburb's sale count and medians (observed, then resampled) for both windows."""
    # Seed per group so that sampling is deterministic across partitionings and task retries.
    group_seed = F.xxhash64(F.lit(seed), *GROUP)
    n = F.col("n")
    small_groups, large_groups = split_by_group_size(prices, GROUP)
    sorted_prices = F.sort_array(F.collect_list("price"))
    cdf_steps = F.transform(
        sorted_prices, lambda price, index: _cdf_step(index.cast("bigint"), price)
    )
    cdfs = small_groups.groupBy(*GROUP).agg(
        F.count("*").alias("n"), cdf_steps.alias("ladder")
    )
    if large_groups is not None:
        cdfs = cdfs.union(_sample_cdf_steps(large_groups, group_seed, resamples))

    @F.arrow_udf("array<double>")
    def sample_medians(
        seeds: pa.Array, sizes: pa.Array, starts: pa.Array, values: pa.Array
    ) -> pa.Array:
        groups = zip(*(column.to_pylist() for column in (seeds, sizes, starts, values)))
        medians = [_resample_medians(*group, resamples, spread) for group in groups]
        return pa.array(medians, pa.list_(pa.float64()))

    sampled = cdfs.withColumn(
        "medians", sample_medians(group_seed, n, "ladder.n_below", "ladder.price")
    )
    agg_exprs = []
    for window in ("current", "base"):
        in_window = F.col("price_window") == window
        agg_exprs.append(F.sum(F.when(in_window, n).otherwise(0)).alias(f"n_{window}"))
        agg_exprs.append(
            F.first(F.when(in_window, F.col("medians")), True).alias(window)
        )
    return sampled.groupBy("suburb_id").agg(*agg_exprs)


def _cdf_step(start_position: Column, price: Column) -> Column:
    return F.struct(start_position.alias("n_below"), price.alias("price"))


def _sample_cdf_steps(
    prices: DataFrame, group_seed: Column, resamples: int
) -> DataFrame:
    """Return ``n`` and the CDF steps (``ladder``) at only the sampled positions, per large group."""

    @F.arrow_udf("array<bigint>")
    def sample_positions(seeds: pa.Array, sizes: pa.Array) -> pa.Array:
        groups = zip(seeds.to_pylist(), sizes.to_pylist())
        positions = [
            np.unique(_sample_median_positions(_make_rng(seed), n, resamples))
            for seed, n in groups
        ]
        return pa.array(positions, pa.list_(pa.int64()))

    group_sizes = prices.groupBy(*GROUP).agg(F.count("*").alias("n"))
    sampled_positions = materialize(
        group_sizes.withColumn("places", sample_positions(group_seed, "n"))
    )
    start = F.col("n_below")
    end = F.col("n_below") + F.col("n_equal")
    n_before_start, n_before_end = (
        count_below(F.col("places"), 2 * resamples + 2, x) for x in (start, end)
    )
    return (
        lookup_join(
            compute_value_positions(prices, "price", GROUP), sampled_positions, GROUP
        )
        .filter(n_before_start < n_before_end)
        .groupBy(*GROUP, "n")
        .agg(
            F.sort_array(F.collect_list(_cdf_step(start, F.col("price")))).alias(
                "ladder"
            )
        )
    )


def _median_log_price_stddev(prices: DataFrame) -> float:
    """Return the median standard deviation of log price across suburbs and windows."""
    stddevs = prices.groupBy(*GROUP).agg(F.stddev_samp(F.log("price")).alias("spread"))
    return (
        grouped_quantiles(stddevs, [], {"typical": Quantile("spread")}).first().typical
        or 0.0
    )


def _resample_medians(
    seed: int,
    n: int,
    starts: list[int],
    prices: list[int],
    resamples: int,
    spread: float,
) -> np.ndarray:
    """Return the observed median of ``n`` sorted prices, followed by each resample's median.

    ``starts`` holds the zero-based start position of each of the ``prices`` in sorted order.
    """
    rng = _make_rng(seed)
    step_indices = (
        np.searchsorted(
            starts, _sample_median_positions(rng, n, resamples), side="right"
        )
        - 1
    )
    noise = np.append(0, rng.normal(0, spread / n, resamples))
    return np.take(prices, step_indices).mean(axis=0) * np.exp(noise)


def _sample_median_positions(
    rng: np.random.Generator, n: int, resamples: int
) -> np.ndarray:
    """Return the two median positions among ``n`` sorted values: observed, then per resample."""
    lower = rng.beta((n + 1) // 2, n // 2 + 1, resamples)
    # For even n, the upper median is the minimum of the n / 2 draws above the lower median.
    upper = lower if n % 2 else lower + (1 - lower) * rng.beta(1, n // 2, resamples)
    positions = np.floor(np.stack([lower, upper]) * n)
    return np.column_stack([((n - 1) // 2, n // 2), positions]).astype(np.int64)


def _make_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % 2**64)
