"""Helpers for injecting storage failures and measuring bytes read."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from areascore.runtime.folders import HadoopFolder
from areascore.runtime.output_folders import MountedFolder, OutputFolder
from areascore.sources.warehouse import Warehouse

# All methods that modify the file system during a publish.
FILE_OPERATIONS = [
    (HadoopFolder, "move"),
    (MountedFolder, "share"),
    *(
        (folder_cls, method_name)
        for folder_cls in (OutputFolder, MountedFolder)
        for method_name in ("_write", "_rename_onto", "_delete")
    ),
]


class InjectedFailure(BaseException):
    """Simulates a process crash or an unhandled failure."""


def run_with_injected_failure(
    action: Callable[[], object], at: int, persistent: bool = True
) -> bool:
    """Fail the action's file operation at index ``at`` and return whether the failure was raised.

    If ``persistent`` is true, all later operations also fail, so the action cannot clean up.
    """
    call_counter = count()

    def inject_failure(operation: Callable) -> Callable:
        def wrapper(*args: object) -> object:
            if (call_index := next(call_counter)) == at or (
                persistent and call_index > at
            ):
                raise InjectedFailure
            return operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for folder_cls, method_name in FILE_OPERATIONS:
            patch.setattr(
                folder_cls, method_name, inject_failure(vars(folder_cls)[method_name])
            )
        try:
            action()
        except InjectedFailure:
            return True
    return False


@contextmanager
def stopping_at_write(number: int, committed: bool) -> Iterator[None]:
    """Fail a job at table write ``number`` (1-based), just before or just after the commit."""
    original_publish = Warehouse.publish
    write_counter = count(1)

    def fail():
        raise RuntimeError("stopped for the test")

    def publish_or_fail(self, table, write, *batch):
        if next(write_counter) != number:
            return original_publish(self, table, write, *batch)
        original_publish(
            self,
            table,
            write if committed else lambda path: (write(path), fail()),
            *batch,
        )
        return fail()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(Warehouse, "publish", publish_or_fail)
        yield


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes Spark reads from local files while running ``action``."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    action()
    return statistics.getLong("bytesRead") - bytes_before
