"""Expressions for rates, growth and scores, with explicit null handling."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed values are sorted at this precision so that floating-point error cannot break a tie.
TIE_DECIMALS = 9
# Score assigned when a pillar does not vary across suburbs.
NEUTRAL_SCORE = 50.0


def rounded_sort_key(value: Column, decimals: int = TIE_DECIMALS) -> Column:
    """Return a sort key that is equal for values that match when rounded to ``decimals`` places."""
    return F.rint(value * 10.0**decimals)


def strict_row_sum(values: Iterable[Column]) -> Column:
    """Return the row-wise sum, or null if any value is null."""
    return reduce(add, values)


def row_sum(values: Iterable[Column]) -> Column:
    """Return the row-wise sum, treating nulls as 0."""
    zero = F.lit(0)
    return strict_row_sum(F.coalesce(value, zero) for value in values)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of non-null values, or null if all are null."""
    return F.try_divide(
        row_sum(values), strict_row_sum(v.isNotNull().cast("int") for v in values)
    )


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def relative_change(now: Column, before: Column) -> Column:
    """Return the change as a fraction of ``before``, or null if ``before`` is null or 0."""
    return F.try_divide(now, before) - 1


def suppressed_rate(
    count: Column, population: Column, min_pop: int, per: int = 1000
) -> Column:
    """Return events ``per`` residents; null below ``min_pop``, where the rate is too noisy."""
    # Estimated populations are sums of fractions, which may fall just short of a whole number.
    meets_min_pop = F.round(population, 6) >= min_pop
    return F.when(meets_min_pop, F.try_divide(count, population) * per)


def guarded_cagr(
    now: Column, base: Column, n_now: Column, n_base: Column, years: float, min_n: int
) -> Column:
    """Return the CAGR between two positive medians; null if either has under ``min_n`` samples."""
    is_valid = (n_now >= min_n) & (n_base >= min_n) & (now > 0) & (base > 0)
    return F.when(is_valid, F.pow(now / base, 1 / years) - 1)


def budget_headroom(price: Column, budget: int) -> Column:
    """Return the remaining budget as a fraction of the price; negative when over budget."""
    return F.try_divide(budget - price, price)


def z_score(value: Column, mean: Column, deviation: Column) -> Column:
    """Return the z-score. A zero or null ``deviation`` gives 0 for all rows, including nulls."""
    return F.when(deviation > 0, (value - mean) / deviation).otherwise(0.0)


def winsorize(value: Column, low: Column, high: Column) -> Column:
    """Clamp to the bounds, preserving nulls, which ``greatest`` and ``least`` would skip."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clipped_score(value: Column, low: Column, high: Column) -> Column:
    """Clamp to the bounds and scale to 0-100. Equal bounds give 50 for all rows, even nulls."""
    scaled = 100 * F.try_divide(winsorize(value, low, high) - low, high - low)
    return F.when(low == high, NEUTRAL_SCORE).otherwise(scaled)
