"""Locale-independent number formatting for display, with half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollar_label(amount: Column) -> Column:
    """Format an amount as whole dollars, e.g. '$1,050,000'."""
    return F.concat(F.lit("$"), _format_number(amount, "#,##0"))


def decimal_label(value: Column) -> Column:
    """Format a value with one decimal place and no thousands separators, e.g. '1234.5'."""
    return _format_number(value, "0.0")


def percent_label(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, e.g. '-0.5%'."""
    return F.concat(decimal_label(fraction * 100), F.lit("%"))


def minutes_label(minutes: Column) -> Column:
    """Format a duration as whole minutes, e.g. '42 min'."""
    return F.concat(_format_number(minutes, "0"), F.lit(" min"))


def _format_number(value: Column, pattern: str) -> Column:
    formatted = F.call_function("format_number", value, F.lit(pattern))
    # A small negative value would otherwise show as '-0.0'.
    return F.regexp_replace(formatted, r"^-(?=[0.]+$)", "")
