"""Repeat-sales price growth, which is unaffected by changes in the mix of properties sold."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from areascore.functions.arrays import constant_array
from areascore.runtime.scratch import materialize

DAYS_PER_YEAR = 365.25
# Annualising a shorter holding period would exaggerate small price changes.
MIN_DAYS_FOR_RETURN = 180


def pair_repeat_sales(valid_sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same property.

    Sales are deduplicated by property and date, keeping the highest price. This also bounds each
    window partition to at most one row per day of history.
    """
    sales = (
        valid_sales.dropna(subset="property_id")
        .groupBy("property_id", F.col("contract_date").alias("sold_date"))
        .agg(F.max("price").alias("sold_price"))
    )
    property_window = Window.partitionBy("property_id").orderBy("sold_date")
    days_held = F.col("days_held")
    growth = (
        F.pow(F.col("sold_price") / F.col("bought_price"), DAYS_PER_YEAR / days_held)
        - 1
    )
    return (
        sales.select(
            "*",
            F.lag("sold_date").over(property_window).alias("bought_date"),
            F.lag("sold_price").over(property_window).alias("bought_price"),
        )
        .dropna(subset="bought_date")
        .withColumn("days_held", F.datediff("sold_date", "bought_date"))
        .withColumn("annual_return", F.when(days_held >= MIN_DAYS_FOR_RETURN, growth))
    )


def compute_quarterly_index(pairs: DataFrame, max_ratio: float) -> DataFrame:
    """Fit a quarterly price index by least squares, with the earliest quarter set to 100.

    This is the repeat-sales regression of Bailey, Muth and Nourse (1963). Pairs whose price ratio
    exceeds ``max_ratio`` are excluded as likely errors or rebuilt properties. Spark aggregates the
    pairs to a count and a sum per purchase and sale quarter, which is all the normal equations
    need, so the collected data is bounded by the number of quarter pairs.
    """
    bought = F.trunc("bought_date", "quarter")
    sold = F.trunc("sold_date", "quarter")
    prices = F.col("bought_price"), F.col("sold_price")
    is_plausible = F.greatest(*prices) <= F.least(*prices) * float(max_ratio)
    quarter_pairs = materialize(
        pairs.filter((bought != sold) & is_plausible)
        .groupBy(bought.alias("bought"), sold.alias("sold"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(F.log(prices[1] / prices[0])).alias("log_gain"),
        )
    )
    log_levels = _solve_log_levels(quarter_pairs.collect())
    log_level_by_quarter = F.map_from_arrays(
        constant_array([quarter.isoformat() for quarter in log_levels], "date"),
        constant_array(list(log_levels.values()), "double"),
    )
    return (
        quarter_pairs.withColumn("quarter_start", F.explode(F.array("bought", "sold")))
        .groupBy("quarter_start")
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .withColumn(
            "price_index", 100 * F.exp(log_level_by_quarter[F.col("quarter_start")])
        )
    )


def _solve_log_levels(quarter_pairs: Sequence[Row]) -> dict[date, float]:
    """Solve for the log price levels in the earliest quarter's connected component."""
    if not quarter_pairs:
        return {}
    connected = {min(row.bought for row in quarter_pairs)}
    edges = [{row.bought, row.sold} for row in quarter_pairs]
    while (
        frontier := set().union(*(edge for edge in edges if edge & connected))
        - connected
    ):
        connected |= frontier
    quarters = sorted(connected)

    gram = np.zeros((len(quarters), len(quarters)))
    rhs = np.zeros(len(quarters))
    for row in quarter_pairs:
        if row.sold in connected:
            design_row = np.array(
                [(q == row.sold) - (q == row.bought) for q in quarters]
            )
            gram += row.n_pairs * np.outer(design_row, design_row)
            rhs += row.log_gain * design_row
    return dict(zip(quarters, [0.0, *np.linalg.solve(gram[1:, 1:], rhs[1:])]))
