"""Strict parsers for raw string columns. Invalid values become null and never fail a job.

Spark's casts alone are too lenient: they accept 'NaN' and '1500d' as numbers and '2023' as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
WHOLE_NUMBER = r"\A[+-]?\d++\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
ISO_TIMESTAMP = r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?)?\z"
INFINITY = r"\A[+-]?(?i:inf|infinity)\z"
CLOCK_TIME = r"\A\d?\d:[0-5]\d:[0-5]\d\z"
# From this magnitude on, doubles lose cent precision, so the slower decimal type is used.
EXACT_DOUBLE_LIMIT = 1e12


def parse_number(text: Column) -> Column:
    """Parse decimal text within bigint range as a double, allowing a sign, exponent and padding."""
    number = text.try_cast("double")
    in_range = (F.abs(number) < EXACT_DOUBLE_LIMIT) | _round_as_decimal(
        text
    ).isNotNull()
    return F.when(text.rlike(DECIMAL_NUMBER) & in_range, number)


def parse_rounded_bigint(text: Column) -> Column:
    """Parse text accepted by :func:`parse_number` as a bigint, rounding half to even."""
    number = text.try_cast("double")
    is_exact = F.abs(number) < EXACT_DOUBLE_LIMIT
    return F.when(is_exact, round_to_whole(number)).otherwise(_round_as_decimal(text))


def parse_whole_number(text: Column) -> Column:
    """Parse a bigint, accepting only digits with an optional sign."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid date using the Spark ``pattern``, or strictly as YYYY-MM-DD by default."""
    if pattern is not None:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a CSV field as the Spark type ``dtype``: string, int, bigint, double or timestamp_ntz.

    Integers may end in '.0', as they do after being stored in a floating-point column.
    """
    if dtype in ("int", "bigint"):
        return parse_whole_number(
            F.regexp_replace(F.trim(text), r"\.0*\z", "")
        ).try_cast(dtype)
    patterns = {
        "double": f"{DECIMAL_NUMBER}|{INFINITY}",
        "timestamp_ntz": ISO_TIMESTAMP,
    }
    return (
        text
        if dtype == "string"
        else F.when(text.rlike(patterns[dtype]), text.try_cast(dtype))
    )


def parse_clock_seconds(text: Column) -> Column:
    """Parse H:MM:SS or HH:MM:SS as seconds since the start of the day. Hours may exceed 23."""
    parts = F.split(text, ":").try_cast("array<int>")
    hours, minutes, seconds = (F.get(parts, index) for index in range(3))
    return F.when(text.rlike(CLOCK_TIME), hours * 3600 + minutes * 60 + seconds)


def round_to_whole(number: Column) -> Column:
    """Round to the nearest bigint, half to even. A plain cast would truncate."""
    return F.rint(number).try_cast("bigint")


def nan_to_null(number: Column) -> Column:
    """Replace NaN so that null is the only missing value. Spark sorts NaN above every number."""
    return F.when(~F.isnan(number), number)


def _round_as_decimal(text: Column) -> Column:
    return F.bround(text.try_cast("decimal(38,18)")).try_cast("bigint")
