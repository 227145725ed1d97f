"""Read and write the fact table's CSV export, which dashboards consume."""

import logging

from pyspark.sql import DataFrame, SparkSession

from areascore.runtime.folders import HadoopFolder
from areascore.runtime.limits import is_small_input
from areascore.runtime.reporting import log_metrics
from areascore.sources.inputs import InputError
from areascore.sources.split_csv import StrayQuoteError, read_split_csv
from areascore.sources.tables import SCORES_CSV, Table
from areascore.sources.warehouse import Warehouse

# Standard CSV escapes a quote by doubling it, whereas Spark defaults to a backslash.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
# A non-empty null marker distinguishes a quoted empty string from an empty field.
CSV_PARSE_OPTIONS = {"escape": '"', "mode": "FAILFAST", "nullValue": "\0"}
SINGLE_FILE_NAME = "scores.csv"


def write_scores(
    fact_df: DataFrame,
    path: str,
    *,
    table: Table = SCORES_CSV,
    single_file: bool = False,
) -> None:
    """Write the fact rows to a new folder as CSV files with headers and nulls as empty fields.

    Set ``single_file`` to write one ``scores.csv`` from a single task, for use in desktop tools.
    """
    df = table.conform(fact_df)
    writer = (df.repartition(1) if single_file else df).write
    writer.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )
    if single_file:
        folder = HadoopFolder(fact_df.sparkSession, path)
        (part_file,) = (name for name in folder.names() if name.endswith(".csv"))
        folder.move(part_file, SINGLE_FILE_NAME)


def read_scores(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read an exported file or folder with the fact schema, failing on an invalid header or value.

    Each file is split across tasks, unless the export is small or has quotes in unquoted fields.
    """
    # Other tools write a count as 1234.0, which Spark can parse as a decimal but not as a bigint.
    columns = SCORES_CSV.columns.items()
    dtypes = {
        name: "decimal(19,0)" if dtype == "bigint" else dtype for name, dtype in columns
    }
    raw_table = Table(SCORES_CSV.name, dtypes)
    df = spark.read.csv(
        path,
        raw_table.ddl,
        multiLine=True,
        enforceSchema=False,
        **(CSV_OPTIONS | CSV_PARSE_OPTIONS),
    )
    if not is_small_input(df):
        try:
            df = read_split_csv(spark, path, raw_table, CSV_PARSE_OPTIONS)
        except StrayQuoteError as error:
            log_metrics(
                "undivided_export", level=logging.WARNING, stray_quote_in=str(error)
            )
    return SCORES_CSV.conform(df)


def export_scores(
    warehouse: Warehouse,
    fact_df: DataFrame,
    *,
    table: Table = SCORES_CSV,
    single_file: bool = False,
) -> str:
    """Replace the warehouse's export and return its folder path, which is stable across exports."""
    return warehouse.publish(
        table,
        lambda path: write_scores(fact_df, path, table=table, single_file=single_file),
    )


def read_exported_scores(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's latest complete export."""
    if not warehouse.exists(SCORES_CSV):
        raise InputError(f"no scores have been exported to {warehouse.root}")
    return read_scores(warehouse.spark, warehouse.locations(SCORES_CSV))
