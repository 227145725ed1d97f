"""Name-based join keys and other text normalization."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Lowercased suffix that the boundary file appends to names that also exist in another state.
STATE_QUALIFIER = " (nsw)"
# Prefix of suburb codes in census tables.
CENSUS_CODE_TOKEN = "SAL"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    # Trimming by a character list is slow, so skip it when both ends are visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def source_name_key(name: Column) -> Column:
    """Build the suburb join key for a sale or crime record. Null becomes ''."""
    return F.lower(strip(F.coalesce(name, F.lit(""))))


def suburb_name_key(name: Column) -> Column:
    """Build the join key for a published suburb name.

    Unlike :func:`source_name_key`, this also drops the state qualifier and replaces double spaces
    with single ones. The replacement runs once, so three spaces become two.
    """
    unqualified = F.replace(F.lower(strip(name)), F.lit(STATE_QUALIFIER))
    return F.replace(unqualified, F.lit("  "), F.lit(" "))


def short_name(name_key: Column) -> Column:
    """Remove any parenthesized qualifier from a name key."""
    return F.substring_index(name_key, " (", 1)


def clean_postcode(postcode: Column) -> Column:
    """Drop the '.0' suffix left by storing a postcode in a floating-point column."""
    without_suffix = F.left(postcode, F.length(postcode) - len(".0"))
    return F.when(postcode.endswith(".0"), without_suffix).otherwise(postcode)


def strip_code_token(code: Column, token: str = CENSUS_CODE_TOKEN) -> Column:
    """Convert a census code to a suburb id by removing every occurrence of ``token``."""
    return F.replace(code, F.lit(token))


def column_name(header: str) -> str:
    """Convert a source header to lower snake case, matching the input tables' column names."""
    return re.sub(r"\W+", "_", header).strip("_").lower()


def quote_name(name: str) -> str:
    """Quote a column name found in the data so that Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"
