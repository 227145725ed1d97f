"""Open landed files inside Spark tasks.

Each row of a file table holds either the file's ``content`` or the ``folder_uri`` that its
``file_path`` is relative to. The latter uses range reads, so only the requested bytes are fetched
and files can be larger than memory.
"""

import io
import re
from collections.abc import Iterable, Iterator
from typing import IO, Any

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from areascore.runtime.folders import HadoopFolder

RANGE_BYTES = 2**20


class StorageError(Exception):
    """A storage failure, which does not imply a corrupt file. Spark retries the task."""


class RangedFile(io.RawIOBase):
    """A seekable file that fetches one byte range per read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
            whence
        ]
        if origin + offset < 0:
            raise OSError("a position before the start of the file")
        self._position = origin + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        try:
            data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def get_executor_uri(folder: HadoopFolder) -> str | None:
    """Return the folder's ``folder_uri``, or None if only Spark can read its file system."""
    uri = re.sub(r"^s3[an]:", "s3:", folder.uri)
    try:
        filesystem, path = FileSystem.from_uri(uri)
        return (
            uri if filesystem.get_file_info(path).type == FileType.Directory else None
        )
    except (OSError, pa.ArrowException):
        return None


def select_file_columns(files_df: DataFrame) -> DataFrame:
    """Select only the columns that :func:`iter_open_files` needs."""
    return files_df.select(
        "file_path", *sorted({"content", "folder_uri"} & set(files_df.columns))
    )


def iter_open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, IO[bytes]]]:
    """Yield each row's path and open file. The file is closed when the iterator advances."""
    filesystem_cache: dict[str, tuple[FileSystem, str]] = {}
    for row in iter_batch_rows(batches):
        if (uri := row.get("folder_uri")) is None:
            yield row["file_path"], io.BytesIO(row["content"])
            continue
        if uri not in filesystem_cache:
            filesystem_cache[uri] = FileSystem.from_uri(uri)
        filesystem, folder = filesystem_cache[uri]
        with filesystem.open_input_file(f"{folder}/{row['file_path']}") as file:
            yield row["file_path"], io.BufferedReader(RangedFile(file), RANGE_BYTES)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as Python dicts, converting one at a time because values can be large."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: value.as_py() for name, value in zip(batch.column_names, values)
            }


def get_file_size(file: IO[bytes]) -> int:
    """Return the file size in bytes. Call this before reading, as it rewinds the file."""
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    return size
