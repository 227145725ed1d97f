"""Collect per-task read and shuffle row counts from a Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskRows(NamedTuple):
    read: int
    shuffled: int


@contextmanager
def task_rows(spark: SparkSession, folder: Path) -> Iterator[list[TaskRows]]:
    """Yield a list that is populated on exit with the row counts of each task run in the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=folder))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    tasks: list[TaskRows] = []
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            input_rows = metrics["Input Metrics"]["Records Read"]
            shuffle_read_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_write_rows = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            tasks.append(TaskRows(input_rows + shuffle_read_rows, shuffle_write_rows))
