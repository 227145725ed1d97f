"""Read the input tables, each a Parquet file or folder named ``<table>.parquet``."""

import re
from collections.abc import Collection, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from areascore.runtime.folders import HadoopFolder
from areascore.runtime.footers import find_missing_columns
from areascore.sources.tables import CRIME_COUNTS, Table


class InputError(ValueError):
    """An input is missing or does not meet a job's requirements."""


def input_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def escape_glob_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_input(
    spark: SparkSession, data_dir: str, table: Table, needs: Collection[str] = ()
) -> DataFrame:
    """Read an input with its declared schema, or infer it for the crime table's month columns.

    The result has the table's required columns plus the optional ones listed in ``needs``.
    Raises :class:`InputError` for a missing column, which would otherwise silently read as null.
    """
    projected_table = table.without(
        *(name for name in table.optional if name not in needs)
    )
    reader = (
        spark.read if table is CRIME_COUNTS else spark.read.schema(projected_table.ddl)
    )
    try:
        df = reader.parquet(input_path(data_dir, table))
    except AnalysisException as error:
        raise InputError(f"cannot read {table.name}: {error.getMessage()}") from error
    if missing_columns := find_missing_columns(df, projected_table.columns):
        raise InputError(f"{table.name} lacks {', '.join(missing_columns)}")
    if table is CRIME_COUNTS and len(df.columns) == len(table.columns):
        raise InputError(f"{table.name} lacks month columns")
    return df


def check_inputs(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    needs: Collection[str] = (),
) -> dict[Table, DataFrame]:
    """Read and validate several inputs, raising one :class:`InputError` that lists all failures."""
    folder = HadoopFolder(spark, data_dir)
    input_dfs = {}
    errors = []
    for table in tables:
        if not folder.contains(f"{table.name}.parquet"):
            errors.append(f"{table.name} is missing")
            continue
        try:
            input_dfs[table] = read_input(spark, data_dir, table, needs)
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError(f"cannot use the inputs in {data_dir}: {'; '.join(errors)}")
    return input_dfs
