"""Readers for CSV files inside ZIP archives.

Text is decoded as UTF-8: a byte order mark is dropped and invalid bytes become U+FFFD. Blank lines
are skipped. Arrow parses the records one chunk at a time. It requires the same field count as the
header, so the few ragged records fall back to the standard library's parser.
"""

import csv
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import IO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

from areascore.sources.archives import (
    Columns,
    SplittableReader,
    FileStatus,
    UnusableFileError,
    find_first_member,
)

CHUNK_CHARACTERS = 4 * 2**20
# Longer records are treated as corrupt, to avoid loading a whole archive member into memory.
MAX_RECORD_CHARACTERS = 2**27
MAX_FIELD_LENGTH = 2**31 - 1
# Matches text in which every quoted field is closed. Quoting only begins at the start of a field.
BALANCED_QUOTES_RE = re.compile(r'(?:[^"]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+')


def decode_stream(stream: IO[bytes], encoding: str = "utf-8-sig") -> IO[str]:
    """Decode a byte stream as text, preserving line endings."""
    return io.TextIOWrapper(stream, encoding=encoding, errors="replace", newline="")


def iter_csv_records(text: IO[str]) -> Iterator[list[str]]:
    """Iterate over non-blank CSV records without padding or truncating them."""
    csv.field_size_limit(MAX_FIELD_LENGTH)
    return filter(None, csv.reader(text))


def iter_record_chunks(text: IO[str]) -> Iterator[str]:
    """Yield chunks of text that end on record boundaries."""
    while chunk := text.read(CHUNK_CHARACTERS) + text.readline(MAX_RECORD_CHARACTERS):
        lines = [chunk]
        size = len(chunk)
        in_quotes = not BALANCED_QUOTES_RE.fullmatch(chunk)
        while in_quotes and (
            line := text.readline(max(MAX_RECORD_CHARACTERS - size, 0))
        ):
            lines.append(line)
            size = size + len(line)
            in_quotes = not BALANCED_QUOTES_RE.fullmatch(f'"{line}')
        if size >= MAX_RECORD_CHARACTERS:
            raise UnusableFileError(
                FileStatus.UNREADABLE, "a record has no end; a quote may be missing"
            )
        # An unterminated quoted field extends to the end of the file.
        yield "".join([*lines, '"\n' if in_quotes else "\n"])


@dataclass(frozen=True)
class NamedColumnsReader(SplittableReader):
    """Reads columns by header name from the first archive member that matches the pattern."""

    member_pattern: str
    headers: Sequence[str]

    def member(self, archive: zipfile.ZipFile) -> zipfile.ZipInfo:
        pattern = self.member_pattern
        return find_first_member(
            archive, lambda name: fnmatchcase(name, pattern), pattern
        )

    def cut(self, archive: zipfile.ZipFile) -> tuple[list[str], Iterator[str]]:
        text = decode_stream(archive.open(self.member(archive)))
        header = next(iter_csv_records(text), [])
        self._places(header)
        return header, iter_record_chunks(text)

    def cut_records(self, stream: IO[bytes]) -> Iterator[str]:
        return iter_record_chunks(decode_stream(stream, "utf-8"))

    def parse(self, header: list[str], text: str) -> Columns:
        return split_records(text, len(header), self._places(header))

    def _places(self, header: list[str]) -> list[int]:
        if missing := [name for name in self.headers if name not in header]:
            raise UnusableFileError(
                FileStatus.MISSING_COLUMN, f"no column {', '.join(missing)}"
            )
        return [header.index(name) for name in self.headers]


@dataclass(frozen=True)
class TrailingColumnsReader(NamedColumnsReader):
    """Reads the named columns of a wide time series, plus its last period columns by position.

    The output columns are the first and last period headers, the named columns, then the periods.
    """

    n_labels: int
    n_periods: int

    def parse(self, header: list[str], text: str) -> Columns:
        columns = super().parse(header, text)
        period_indices = self._periods(header)
        period_bounds = header[period_indices[0]], header[period_indices[-1]]
        return [*([bound] * len(columns[0]) for bound in period_bounds), *columns]

    def _places(self, header: list[str]) -> list[int]:
        if not (period_indices := self._periods(header)):
            raise UnusableFileError(FileStatus.MISSING_COLUMN, "no period columns")
        return [*super()._places(header), *period_indices]

    def _periods(self, header: list[str]) -> range:
        return range(self.n_labels, len(header))[-self.n_periods :]


def split_records(chunk: str, width: int, places: Sequence[int]) -> list[pa.Array]:
    """Parse column indices ``places`` of a ``width``-column CSV; empty or missing fields are null."""
    if "\0" in chunk:
        # Arrow's vectorised search can miss delimiters that follow a NUL.
        return _parse_chunk_by_row(chunk, places)
    ragged_rows: dict[int, str] = {}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = row.text
        return "skip"

    # Prepend a blank line so Arrow does not treat a leading U+FEFF as a byte order mark.
    data = b"\n" + chunk.encode()
    schema = dict.fromkeys(map(str, places), pa.string())
    table = arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(width))),
            block_size=len(data),
            use_threads=False,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            include_columns=schema,
            column_types=schema,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    columns = [table[str(index)].combine_chunks() for index in places]
    if not ragged_rows:
        return columns
    valid_indices = np.delete(
        np.arange(len(table) + len(ragged_rows)), list(ragged_rows)
    )
    original_order = pa.array(
        np.argsort(np.append(valid_indices, list(ragged_rows)), kind="stable")
    )
    reparsed = _parse_chunk_by_row("\n".join(ragged_rows.values()), places)
    return [
        pa.concat_arrays(parts).take(original_order) for parts in zip(columns, reparsed)
    ]


def _parse_chunk_by_row(chunk: str, places: Sequence[int]) -> list[pa.Array]:
    padding = [""] * max(places)
    records = [
        record + padding for record in iter_csv_records(io.StringIO(chunk, newline=""))
    ]
    return [
        pa.array([record[i] or None for record in records], pa.string()) for i in places
    ]
