"""Read Parquet footer metadata without triggering a Spark job."""

import math
import re
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

MAX_FOOTERS = 16
# Logical plan operators that never increase the row count.
NON_EXPANDING_OPERATORS = frozenset(
    {"Aggregate", "Deduplicate", "Filter", "Project", "Sort", "Window"}
)


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` absent from the first Parquet file's schema and partition path."""
    files = df._jdf.inputFiles()
    if not len(files):
        return list(columns)
    with closing(_open(df.sparkSession, files[0])) as reader:
        fields = reader.getFileMetaData().getSchema().getFields()
    existing_columns = {fields.get(i).getName().lower() for i in range(fields.size())}
    existing_columns.update(re.findall(r"/(\w+)=", files[0].lower()))
    return [name for name in columns if name not in existing_columns]


def most_rows(df: DataFrame) -> float:
    """Return an upper bound on the row count of ``df``, or infinity if none is cheap to compute.

    Sums the Parquet footer row counts when there are few files and the plan cannot add rows.
    """
    node = df._jdf.queryExecution().analyzed()
    while (node_name := node.nodeName()) in NON_EXPANDING_OPERATORS:
        node = node.child()
    if node_name != "LogicalRelation" or node.relation().toString() != "parquet":
        return math.inf
    files, n_rows = df._jdf.inputFiles(), 0
    if len(files) > MAX_FOOTERS:
        return math.inf
    for uri in files:
        with closing(_open(df.sparkSession, uri)) as reader:
            n_rows += reader.getRecordCount()
    return n_rows


def _open(spark: SparkSession, uri: str) -> JavaObject:
    def get_java_class(name: str) -> JavaObject:
        return getattr(spark._jvm, name)

    path = get_java_class("org.apache.hadoop.fs.Path")(
        get_java_class("java.net.URI")(uri)
    )
    reader_class = get_java_class("org.apache.parquet.hadoop.ParquetFileReader")
    return reader_class.open(spark._jsc.hadoopConfiguration(), path)
