"""Helpers for comparing results and overriding Spark session settings."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from areascore import plain_sql
from areascore.runtime import limits

# These thresholds force even tiny inputs to use the query plans intended for very large tables.
LARGE_DATA_CONF = {
    limits.SMALL_INPUT_BYTES.setting: "0",
    limits.MAX_BROADCAST_BYTES.setting: "0",
    limits.MAX_GROUP_ROWS.setting: "12",
    limits.MAX_FILE_ROWS.setting: "150",
    limits.BUCKET_ROWS.setting: "15",
    limits.MAX_MEMBER_BYTES.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# This prefix exposes local paths through a file system that has no link support and only Spark can read.
NO_SYMLINK_FS_URI = "viewfs://store/local"


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    statement = plain_sql.build_statement(query_name)
    paths = [
        path for path in Path(data_dir).glob("*.parquet") if path.stem in statement
    ]
    with duckdb.connect() as connection:
        for path in paths:
            # Load via PyArrow: DuckDB's own reader uses Parquet statistics and would miss NaN values.
            connection.register(path.stem, pq.read_table(path))
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the result of the named reference query."""
    expected = run_reference_sql(query_name, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_rows_equal(actual_df, _to_tuples(expected))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance, ignoring order."""
    left, right = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert _is_close(left_row, right_row), f"got {left_row}, expected {right_row}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> list:
    def key(value: object) -> tuple:
        return value is None, round(value, 6) if isinstance(value, float) else value

    return [key(value) for value in row]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
