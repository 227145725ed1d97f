"""Read a CSV file in parallel, even when its quoted fields contain line breaks.

Spark's reader either assigns such a file to a single task or breaks multiline records apart. This
module reads the file as lines instead. In standard CSV, quotes only enclose fields or are doubled
inside them, so a line with an odd quote count opens or closes a multiline field. A first pass
counts those lines per input split to determine whether each split starts inside a quoted field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize
from areascore.sources.inputs import InputError
from areascore.sources.tables import Table
from areascore.sources.zipped_csv import BALANCED_QUOTES_RE

SPLIT_KEY = ["file", "split"]


class StrayQuoteError(Exception):
    """Raised when a non-standard quote prevents finding record boundaries by counting quotes."""


def read_split_csv(
    spark: SparkSession, path: str | list[str], table: Table, options: Mapping[str, str]
) -> DataFrame:
    """Read a UTF-8 CSV file or folder, parsing its records with Spark's CSV ``options``.

    Each file must start with the table's header; stray quotes raise :class:`StrayQuoteError`. Line
    endings are LF or CRLF, and blank lines between records are skipped. Lines are shuffled, once,
    only if there are multiline fields, and no task then holds more than one split at a time.
    """
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("text"),
        (n_quotes % 2).alias("odd"),
    )
    is_header = (F.col("split") == 0) & _matches_header(table)
    text = _strip_carriage_return(F.col("text"))
    has_header = F.min_by(is_header, F.when(text != "", F.col("line_no"))).alias(
        "has_header"
    )
    splits_df = materialize(
        lines_df.groupBy(*SPLIT_KEY).agg(F.sum("odd").alias("n_odd"), has_header)
    )
    records_df = (
        _reassemble_records(lines_df, splits_df)
        if _check_files(splits_df, table)
        else lines_df
    )
    parsed = F.from_csv(text, table.ddl, dict(options)).alias("record")
    return (
        records_df.filter((text != "") & ~is_header).select(parsed).select("record.*")
    )


def _check_files(splits_df: DataFrame, table: Table) -> bool:
    """Raise on a header mismatch or unclosed quote. Return whether any field is multiline."""
    files_df = splits_df.groupBy("file").agg(
        F.bool_or("has_header").alias("has_header"), F.sum("n_odd").alias("n_odd")
    )
    invalid_header_file, unclosed_quote_file, n_odd = files_df.agg(
        F.min(F.when(~F.col("has_header"), F.col("file"))),
        F.min(F.when(F.col("n_odd") % 2 == 1, F.col("file"))),
        F.sum("n_odd"),
    ).first()
    if invalid_header_file:
        raise InputError(
            f"{invalid_header_file} does not start with the header of {table.name}"
        )
    if unclosed_quote_file:
        raise StrayQuoteError(unclosed_quote_file)
    return bool(n_odd)


def _reassemble_records(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Merge lines into records, returning each record's ``text`` and starting ``split``."""
    preceding = Window.unboundedPreceding, -1
    file_window = Window.partitionBy("file").orderBy("split").rowsBetween(*preceding)
    split_window = (
        Window.partitionBy(*SPLIT_KEY).orderBy("line_no").rowsBetween(*preceding)
    )
    offsets_df = splits_df.select(
        *SPLIT_KEY, F.zeroifnull(F.sum("n_odd").over(file_window)).alias("n_before")
    )
    n_before = F.col("n_before") + F.zeroifnull(F.sum("odd").over(split_window))
    df = materialize(
        lookup_join(lines_df, offsets_df, SPLIT_KEY).withColumn("n_before", n_before)
    )
    starts_record = F.col("n_before") % 2 == 0
    has_stray_quote = (F.col("odd") == 1) & F.col("text").rlike(
        f"\\A{BALANCED_QUOTES_RE.pattern}\\z"
    )
    if (
        invalid_file := df.filter(starts_record & has_stray_quote)
        .agg(F.min("file"))
        .first()[0]
    ):
        raise StrayQuoteError(invalid_file)

    is_single_line = starts_record & (F.col("odd") == 0)
    # In a multiline record, only the first and last lines have an odd quote count.
    grouped_lines = df.filter(~is_single_line).groupBy(
        "file", F.floor(F.col("n_before") / 2)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "text")))[
        "text"
    ]
    merged_df = grouped_lines.agg(
        F.min("split").alias("split"), F.array_join(sorted_lines, "\n").alias("text")
    )
    return (
        df.filter(is_single_line)
        .select("split", "text")
        .union(merged_df.select("split", "text"))
    )


def _matches_header(table: Table) -> Column:
    header_pattern = ",".join(f'"?\\Q{name}\\E"?' for name in table.columns)
    return F.col("text").rlike(f"(?i)\\A{header_pattern}\\r?\\z")


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
