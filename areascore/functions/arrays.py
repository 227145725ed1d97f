"""Lookups in sorted arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from areascore.functions.text import quote_name


def constant_array(values: Sequence[float | str], element_type: str) -> Column:
    """Build a constant array, sent to the JVM in one call instead of ``lit``'s one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count elements below ``value`` in an ascending array of size ``length`` by binary search."""
    strides = [2**power for power in reversed(range(length.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(constant_array(strides, "int"), F.lit(0), advance)


def sorted_quantile(array_col: str, fraction: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array column; null if empty."""
    values = quote_name(array_col)
    position = f"((size({values}) - 1) * {float(fraction)!r}D)"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")
