"""Read a DataFrame of landed ZIP files into rows.

Spark cannot open ZIP members, so this step runs in Python inside the tasks that scan the files.
Readers only split members into text fields; casting, filtering and aggregation stay in Spark.
Archives are streamed, never loaded into memory. A large CSV member is split into record-aligned
chunks that are parsed in parallel. Chunking is also parallel if the member can be split into
:mod:`~areascore.sources.spans`. Otherwise a single task streams it and reports any corruption.
"""

import io
import lzma
import math
import struct
import zipfile
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from enum import Enum
from functools import partial
from itertools import batched
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areascore.operators.joins import lookup_join
from areascore.runtime.limits import (
    MAX_MEMBER_BYTES,
    MAX_SPAN_BYTES,
    get_input_size_bytes,
)
from areascore.runtime.reporting import get_observed_metrics
from areascore.runtime.scratch import materialize
from areascore.sources.file_access import (
    select_file_columns,
    iter_open_files,
    iter_batch_rows,
    get_file_size,
)
from areascore.sources.spans import (
    SPAN_COLUMNS,
    Span,
    build_verified_spans,
    split_member_ranges,
    open_span_records,
    flat_map_with_file,
)

ROWS_PER_BATCH = 4096
BYTES_PER_BATCH = 2**20
READ_BYTES = 2**16
OUTCOME_COLUMNS = (
    "file_path string, part string, status string, detail string, record_no bigint"
)
CHUNK_COLUMNS = "header array<string>, text string"
COUNT_COLUMNS = "file_path string, part string, chunk_no bigint, n bigint"
CHUNKS_PER_ROW_GROUP = 4
# Sentinel status for an archive that the first pass defers for splitting.
LARGE = "large"
# The size of a Parquet row group, the smallest unit a scan can be split into.
MIN_BYTES_PER_CORE = 128 * 2**20
# The equivalent for materialized chunks, which use smaller row groups.
CHUNK_ROW_GROUP_BYTES = 16 * 2**20
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# A batch of records as equal-length columns. Omitted trailing columns are null.
Columns = Sequence[pa.Array | Sequence]
# Validates an archive eagerly, raising UnusableFileError, then yields its records lazily.
MemberReader = Callable[[zipfile.ZipFile], Iterable[Columns]]


class SplittableReader(ABC):
    """A CSV ``MemberReader`` whose decompression and parsing can be distributed across tasks."""

    def __call__(self, archive: zipfile.ZipFile) -> Iterable[Columns]:
        header, text_chunks = self.cut(archive)
        return map(partial(self.parse, header), text_chunks)

    def chunks(self, archive: zipfile.ZipFile) -> Iterable[Columns]:
        """Act as a ``MemberReader`` that yields unparsed chunks as ``CHUNK_COLUMNS`` records."""
        header, text_chunks = self.cut(archive)
        return ([[header], [text]] for text in text_chunks)

    @abstractmethod
    def member(self, archive: zipfile.ZipFile) -> zipfile.ZipInfo:
        """Return the archive member to read."""

    @abstractmethod
    def cut(self, archive: zipfile.ZipFile) -> tuple[list[str], Iterator[str]]:
        """Return the member's validated header and its text in bounded, record-aligned chunks."""

    @abstractmethod
    def cut_records(self, stream: IO[bytes]) -> Iterator[str]:
        """Split a stream of complete records from anywhere after the header into bounded chunks."""

    @abstractmethod
    def parse(self, header: list[str], text: str) -> Columns:
        """Parse one chunk into columns."""


class FileStatus(Enum):
    """The load status of a landed file. If several apply, the first takes precedence."""

    IGNORED = "ignored"
    EMPTY = "empty"
    UNREADABLE = "unreadable"
    MISSING_MEMBER = "missing_member"
    MISSING_COLUMN = "missing_column"
    OK = "ok"


class UnusableFileError(Exception):
    """A landed file cannot be loaded. The error is reported per file and never fails the job."""

    def __init__(self, status: FileStatus, detail: str) -> None:
        super().__init__(detail)
        self.status = status


class VerifyingArchive(zipfile.ZipFile):
    """A ZIP archive that raises :class:`UnusableFileError` on corruption and tracks fully read
    members so that verification does not decompress them again."""

    def __init__(self, file: IO[bytes]) -> None:
        if not get_file_size(file):
            raise UnusableFileError(FileStatus.EMPTY, "the file has no bytes")
        with _translate_zip_errors():
            super().__init__(file)
        self._verified: set[zipfile.ZipInfo] = set()

    def open(self, member: zipfile.ZipInfo, *args: object) -> io.BufferedReader:
        with _translate_zip_errors():
            stream = super().open(member, *args)
        return io.BufferedReader(
            _MemberStream(stream, partial(self._verified.add, member)), READ_BYTES
        )

    def verify_rest(self, skip_members: Collection[zipfile.ZipInfo] = ()) -> None:
        """Verify the checksums of members not yet fully read, except for ``skip_members``."""
        for member in self.infolist():
            if member not in self._verified and member not in skip_members:
                with self.open(member) as stream:
                    while stream.read(READ_BYTES):
                        pass


class _MemberStream(io.RawIOBase):
    """A member's byte stream. The checksum is verified before ``on_eof`` is called."""

    def __init__(self, stream: IO[bytes], on_eof: Callable[[], None]) -> None:
        self._stream, self._at_end = stream, on_eof

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        with _translate_zip_errors():
            data = self._stream.read(len(buffer))
        if len(data) < len(buffer):
            self._at_end()
        buffer[: len(data)] = data
        return len(data)


def is_archive(source: str | None = None) -> Column:
    """Return a predicate matching ``.zip`` paths, limited to the ``source`` folder if given."""
    path = F.col("file_path")
    return path.endswith(".zip") & path.startswith(f"{source}/" if source else "")


def flat_map_files(
    files_df: DataFrame,
    extract_rows: Callable[[str, IO[bytes]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``extract_rows(file_path, file)`` to each file, prepending ``file_path`` to its rows."""
    schema = StructType.fromDDL(f"file_path string, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (path, *row)
            for path, file in iter_open_files(batches)
            for row in extract_rows(path, file)
        )
        for batch_rows in batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return select_file_columns(files_df).mapInArrow(map_partition, schema)


def scan_archives(
    files_df: DataFrame, readers: Mapping[str, MemberReader], schema_ddl: str
) -> DataFrame:
    """Run each named reader over each archive.

    Returns ``file_path``, the reader's name as ``part``, ``status``, ``detail``, ``record_no`` and
    the reader columns in ``schema_ddl``. Records are numbered from 1 and have status 'ok'. An
    unreadable part produces a single row with the reason, so one pass yields both data and rejects.

    Members are verified as they are read. The result is materialized, and records from archives
    found to be corrupt are then filtered out.
    """
    is_splittable = all(
        isinstance(reader, SplittableReader) for reader in readers.values()
    )
    max_member_bytes = (
        MAX_MEMBER_BYTES.get(files_df.sparkSession) if is_splittable else math.inf
    )
    is_large = F.col("status") == LARGE
    observation = Observation()
    first_pass_df = _read_archives(files_df, readers, schema_ddl, max_member_bytes)
    scan = materialize(
        first_pass_df.observe(observation, F.count_if(is_large).alias("n_large"))
    )
    if not get_observed_metrics(observation).get("n_large"):
        return _drop_corrupt_records(scan)

    large_paths_df = scan.filter(is_large).select("file_path")
    large_files_df = lookup_join(files_df, large_paths_df, ["file_path"], "left_semi")
    chunks_df, rejects_df = _split_archives(large_files_df, readers)
    return (
        _drop_corrupt_records(scan.filter(~is_large))
        .unionByName(_parse_chunks(chunks_df, readers, schema_ddl))
        .unionByName(rejects_df, allowMissingColumns=True)
    )


def filter_accepted_records(scan: DataFrame) -> DataFrame:
    """Return the accepted records of a scan, without the status columns."""
    return scan.filter(F.col("status") == FileStatus.OK.value).drop("status", "detail")


def rejected_parts(scan: DataFrame) -> DataFrame:
    """Return the parts that a scan could not read, with the reason for each."""
    rejects_df = scan.filter(F.col("status") != FileStatus.OK.value)
    return rejects_df.select("file_path", "part", "status", "detail")


def open_parts(
    file: IO[bytes], readers: Mapping[str, MemberReader]
) -> dict[str, Iterable[Columns] | UnusableFileError]:
    """Map each reader's name to its lazily read records, or to the error that prevents reading."""
    try:
        archive = open_verified_archive(file)
    except UnusableFileError as error:
        return dict.fromkeys(readers, error)
    results: dict[str, Iterable[Columns] | UnusableFileError] = {}
    for part, reader in readers.items():
        try:
            results[part] = reader(archive)
        except UnusableFileError as error:
            results[part] = error
    return results


def open_verified_archive(file: IO[bytes]) -> zipfile.ZipFile:
    """Open an archive and verify all checksums up front, for readers that stop early."""
    archive = VerifyingArchive(file)
    archive.verify_rest()
    return archive


def read_central_directory(file: IO[bytes]) -> list[zipfile.ZipInfo]:
    """List entries using only the central directory. Return an empty list if it is unreadable."""
    try:
        return zipfile.ZipFile(file).infolist()
    except ZIP_ERRORS:
        return []


def find_first_member(
    archive: zipfile.ZipFile, wanted: Callable[[str], bool], description: str
) -> zipfile.ZipInfo:
    """Return the first member, in archive order, whose name matches the ``wanted`` predicate."""
    for member in archive.infolist():
        if wanted(member.filename):
            return member
    raise UnusableFileError(FileStatus.MISSING_MEMBER, f"no member like {description}")


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    try:
        yield
    except ZIP_ERRORS as error:
        raise UnusableFileError(FileStatus.UNREADABLE, str(error)) from error


def _read_archives(
    files_df: DataFrame,
    readers: Mapping[str, MemberReader],
    schema_ddl: str,
    max_member_bytes: float,
) -> DataFrame:
    """Read each archive in a single task, without yet dropping records from corrupt archives."""
    schema = StructType.fromDDL(f"{OUTCOME_COLUMNS}, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def read_archive(path: str, file: IO[bytes]) -> Iterator[pa.RecordBatch]:
        errors = {}
        try:
            archive = VerifyingArchive(file)
            if any(
                member.file_size > max_member_bytes for member in archive.infolist()
            ):
                yield _build_record_batch(arrow_schema, [path, None, LARGE], [], 1)
                return
            for part, reader in readers.items():
                try:
                    yield from _build_numbered_batches(
                        arrow_schema, path, part, reader(archive)
                    )
                except UnusableFileError as error:
                    errors[part] = error
            archive.verify_rest()
        except UnusableFileError as archive_error:
            errors = dict.fromkeys(readers, archive_error)
        for part, error in errors.items():
            yield _build_record_batch(
                arrow_schema, [path, part, error.status.value, str(error)], [], 1
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            batch for file in iter_open_files(batches) for batch in read_archive(*file)
        )

    return _repartition_for_parallelism(
        select_file_columns(files_df), "file_path"
    ).mapInArrow(read_partition, schema)


def _split_archives(
    files_df: DataFrame, readers: Mapping[str, SplittableReader]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized chunks of large archives, numbered in file order, and the rejects."""

    def chunk_span(span: Span, file: IO[bytes]) -> Iterator[Span]:
        text_chunks = readers[span["part"]].cut_records(open_span_records(span, file))
        try:
            for chunk_no, text in enumerate(text_chunks, span["span_no"] << 32):
                yield {
                    "status": FileStatus.OK.value,
                    "record_no": chunk_no,
                    "text": text,
                }
        except UnusableFileError as error:
            yield {"status": error.status.value, "detail": str(error)}

    def materialize_chunks(df: DataFrame) -> DataFrame:
        return _drop_corrupt_records(
            materialize(df, rows_per_group=CHUNKS_PER_ROW_GROUP)
        )

    chunk_readers = {part: reader.chunks for part, reader in readers.items()}
    ranges_df = (
        _plan_member_ranges(files_df, readers)
        if "folder_uri" in files_df.columns
        else None
    )
    if ranges_df is None or not (n_ranges := ranges_df.count()):
        chunks_df = materialize_chunks(
            _read_archives(files_df, chunk_readers, CHUNK_COLUMNS, math.inf)
        )
        return filter_accepted_records(chunks_df), rejected_parts(chunks_df)

    spans_df = build_verified_spans(ranges_df, n_ranges, len(readers))
    unsplit_files_df = lookup_join(
        files_df, spans_df.select("file_path"), ["file_path"], "left_anti"
    )
    schema_ddl = f"{OUTCOME_COLUMNS}, {CHUNK_COLUMNS}"
    span_chunks_df = flat_map_with_file(
        spans_df.repartition(n_ranges), chunk_span, schema_ddl
    )
    chunks_df = materialize_chunks(
        span_chunks_df.union(
            _read_archives(unsplit_files_df, chunk_readers, CHUNK_COLUMNS, math.inf)
        )
    )
    # Deduplicate rejects, since several spans of a member may report the same error.
    return filter_accepted_records(chunks_df), rejected_parts(chunks_df).distinct()


def _plan_member_ranges(
    files_df: DataFrame, readers: Mapping[str, SplittableReader]
) -> DataFrame:
    """Plan byte ranges of the members to read, for archives that need splitting and show no errors."""
    max_bytes = max(MAX_SPAN_BYTES.get(files_df.sparkSession), READ_BYTES)

    def iter_ranges(_: Span, file: IO[bytes]) -> Iterator[Span]:
        with suppress(UnusableFileError):
            archive = VerifyingArchive(file)
            members = {part: reader.member(archive) for part, reader in readers.items()}
            if all(member.compress_size <= max_bytes for member in members.values()):
                return
            headers = {part: reader.cut(archive)[0] for part, reader in readers.items()}
            archive.verify_rest(members.values())
            for part, member in members.items():
                for byte_range in split_member_ranges(file, archive, member, max_bytes):
                    yield {"part": part, "header": headers[part], **byte_range}

    repartitioned_df = _repartition_for_parallelism(
        select_file_columns(files_df), "file_path"
    )
    return materialize(flat_map_with_file(repartitioned_df, iter_ranges, SPAN_COLUMNS))


def _parse_chunks(
    chunks_df: DataFrame, readers: Mapping[str, SplittableReader], schema_ddl: str
) -> DataFrame:
    """Parse chunks in parallel and number the records consecutively within each file and part.

    A first pass only counts records. Parsing twice is much cheaper than materializing them.
    """
    schema = StructType.fromDDL(f"{OUTCOME_COLUMNS}, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)
    key_columns = ["file_path", "part", "chunk_no"]

    def count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_batch_rows(batches):
            columns = readers[row["part"]].parse(row.pop("header"), row.pop("text"))
            yield pa.RecordBatch.from_pylist([{**row, "n": len(columns[0])}])

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_batch_rows(batches):
            path, part = row["file_path"], row["part"]
            columns = readers[part].parse(row["header"], row["text"])
            yield from _build_numbered_batches(
                arrow_schema, path, part, [columns], row["first"]
            )

    text_df = chunks_df.withColumnRenamed("record_no", "chunk_no").select(
        *key_columns, "header", "text"
    )
    repartition_chunks = partial(
        _repartition_for_parallelism, group_bytes=CHUNK_ROW_GROUP_BYTES
    )
    counts_df = materialize(
        repartition_chunks(text_df, *key_columns).mapInArrow(
            count_records, COUNT_COLUMNS
        )
    )
    cumulative_window = Window.partitionBy("file_path", "part").orderBy("chunk_no")
    offsets_df = counts_df.select(
        *key_columns,
        (F.sum("n").over(cumulative_window) - F.col("n") + 1).alias("first"),
    )
    records_df = repartition_chunks(
        lookup_join(text_df, offsets_df, key_columns), *key_columns
    ).mapInArrow(parse_records, schema)
    # A literal status lets the optimizer skip parsing when a query selects only the rejects.
    return records_df.withColumn("status", F.lit(FileStatus.OK.value))


def _drop_corrupt_records(scan: DataFrame) -> DataFrame:
    is_record = F.col("status") == FileStatus.OK.value
    corrupt_paths_df = scan.filter(
        F.col("status") == FileStatus.UNREADABLE.value
    ).select("file_path")
    valid_df = lookup_join(
        scan.filter(is_record), corrupt_paths_df, ["file_path"], "left_anti"
    )
    return valid_df.union(scan.filter(~is_record))


def _repartition_for_parallelism(
    rows: DataFrame, *keys: str, group_bytes: int = MIN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition archives or chunks if splitting by compressed size would leave cores idle."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if get_input_size_bytes(rows) >= n_cores * group_bytes:
        return rows
    return rows.repartition(n_cores, *keys)


def _build_numbered_batches(
    schema: pa.Schema, path: str, part: str, chunks: Iterable[Columns], start: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield batches of accepted records, numbered consecutively from ``start``."""
    for columns in filter(None, chunks):
        n_rows = len(columns[0])
        record_numbers = np.arange(start, start + n_rows)
        yield _build_record_batch(
            schema,
            [path, part, FileStatus.OK.value, None],
            [record_numbers, *columns],
            n_rows,
        )
        start += n_rows


def _build_record_batch(
    schema: pa.Schema, constants: Sequence[object], columns: Columns, n_rows: int
) -> pa.RecordBatch:
    scalars = (
        pa.scalar(value, data_type) for value, data_type in zip(constants, schema.types)
    )
    arrays = [*(pa.repeat(scalar, n_rows) for scalar in scalars), *columns]
    null_arrays = [
        pa.nulls(n_rows, data_type) for data_type in schema.types[len(arrays) :]
    ]
    return pa.record_batch(arrays + null_arrays, schema=schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize the fixed cost of sending each one to the JVM."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= BYTES_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
