"""Median prices for the last year, and their growth since the first year of retained history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.dates import in_periods
from areascore.functions.measures import guarded_cagr, positive_or_null
from areascore.operators.quantiles import Quantile, weighted_medians, grouped_quantiles
from areascore.runtime.scratch import materialize_if_needed
from areascore.stages.suburbs import join_suburbs_by_name


def in_current_window(settings: Settings) -> Column:
    """Return whether a sale is from the last year. The window has no upper bound."""
    return in_periods(F.col("contract_date"), settings.current_window)


def in_base_window(settings: Settings) -> Column:
    """Return whether a sale is from the oldest year of retained history."""
    return in_periods(F.col("contract_date"), settings.base_window)


def in_either_window(settings: Settings) -> Column:
    return in_periods(F.col("contract_date"), *settings.price_windows)


def with_price_window(sales: DataFrame, settings: Settings) -> DataFrame:
    """Explode each sale into one row per matching ``price_window`` ('current' or 'base')."""
    windows = F.array(
        F.when(in_current_window(settings), "current"),
        F.when(in_base_window(settings), "base"),
    )
    return sales.withColumn("price_window", F.explode(windows)).dropna(
        subset="price_window"
    )


def compute_window_medians(
    sales: DataFrame, settings: Settings, keys: Sequence[str]
) -> DataFrame:
    """Compute both windows' counts and exact median prices per group, in one scan and one shuffle.

    Sales outside both windows are ignored, and are best filtered out at the source.
    """
    prices = sales.select(
        *keys,
        F.when(in_current_window(settings), F.col("price")).alias("current"),
        F.when(in_base_window(settings), F.col("price")).alias("base"),
    )
    medians = {"median_current": Quantile("current"), "median_base": Quantile("base")}
    counts = F.count("current").alias("n_current"), F.count("base").alias("n_base")
    return grouped_quantiles(prices, keys, medians, *counts)


def compute_price_growth(
    medians: DataFrame, settings: Settings, keys: Sequence[str]
) -> DataFrame:
    """Derive price metrics from :func:`compute_window_medians` for groups with a current sale."""
    current = F.col("median_current")
    base = F.col("median_base")
    n_current = F.col("n_current")
    n_base = F.col("n_base")
    cagr = guarded_cagr(
        current,
        base,
        n_current,
        n_base,
        settings.growth_years,
        settings.min_window_sales,
    )
    return medians.filter(n_current > 0).select(
        *keys,
        current.alias("median_sale_price_12m"),
        n_current.alias("n_sales_12m"),
        positive_or_null(n_base).alias("n_sales_5yr_ago"),
        cagr.alias("price_5yr_cagr"),
    )


def compute_price_metrics(
    sales: DataFrame, settings: Settings, keys: Sequence[str] = ("suburb_id",)
) -> DataFrame:
    """Compute the current median price, sale counts and growth per group of staged sales."""
    return compute_price_growth(
        compute_window_medians(sales, settings, keys), settings, keys
    )


def price_counts(
    staged: DataFrame, settings: Settings, weight: Column | int = 1
) -> DataFrame:
    """Aggregate ``n_sales`` per suburb, window and price, enough to derive all price metrics.

    Each row contributes ``weight`` to the count; the weight is negative for retracted sales.
    """
    windowed = with_price_window(staged.filter(in_either_window(settings)), settings)
    n_sales = F.sum(F.lit(weight)).alias("n_sales")
    return windowed.groupBy("suburb_id", "price_window", "price").agg(n_sales)


def compute_price_metrics_from_counts(
    counts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute per-suburb price metrics from the output of :func:`price_counts`."""
    per_window = weighted_medians(
        counts, ["suburb_id", "price_window"], "price", "n_sales"
    )
    agg_exprs = []
    for window in ("current", "base"):
        in_window = F.col("price_window") == window
        agg_exprs.append(
            F.max(F.when(in_window, F.col("median"))).alias(f"median_{window}")
        )
        agg_exprs.append(
            F.max(F.when(in_window, F.col("n_values")).otherwise(0)).alias(
                f"n_{window}"
            )
        )
    return compute_price_growth(
        per_window.groupBy("suburb_id").agg(*agg_exprs), settings, ["suburb_id"]
    )


def compute_price_metrics_by_name(
    valid: DataFrame, suburbs: DataFrame, settings: Settings
) -> DataFrame:
    """Compute price metrics per ``name_key`` from valid sales, then join them to suburbs."""
    sales = materialize_if_needed(valid.select("name_key", "contract_date", "price"))
    return join_suburbs_by_name(
        compute_price_metrics(sales, settings, ["name_key"]), suburbs
    )
