"""Split large DEFLATE-compressed CSV members into spans that tasks decompress in parallel.

A span runs from a block boundary in one compressed byte range to the boundary found in the next.
It depends on the preceding data for the sliding window and the CSV parser state (whether it starts
inside a quoted field). Each task summarizes how its span transforms both, and a sequential pass
over these small summaries propagates the actual values. The result is verified against the
member's size and checksum.
"""

import codecs
import io
import math
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from typing import IO, Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize
from areascore.sources import deflate
from areascore.sources.deflate import INFLATE_CHUNK_BYTES, READ_BYTES
from areascore.sources.file_access import iter_open_files, iter_batch_rows

MEMBER_KEY = ["file_path", "part"]
# Member metadata, the byte range containing the span's start, and fields set by later stages.
SPAN_COLUMNS = """
    file_path string, folder_uri string, part string, header array<string>, n_header bigint,
    member_start bigint, member_end bigint, member_size bigint, member_crc bigint,
    span_no bigint, start bigint, stop bigint,
    first_bit bigint, end_bit bigint, trace binary, window binary, size bigint, crc bigint,
    end_states array<binary>, state binary, end_state binary, completes_member boolean"""
# Each CSV parser state is encoded as a short prefix that puts the parser in that state.
PARSER_STATES = AT_FIELD_START, IN_PLAIN_FIELD, IN_QUOTED_FIELD = b"", b"x", b'"'
# A quote opens a quoted field only when it is the field's first character.
QUOTE_PATTERN = rb'(?<=[^,\r\n])"|"(?:[^"]++|"")*+"'
BALANCED_QUOTES_RE = re.compile(rb'(?:[^"]++|%b)*+' % QUOTE_PATTERN)
RECORD_RE = re.compile(rb'(?:[^"\r\n]++|%b)*+[\r\n]' % QUOTE_PATTERN)

Span = dict[str, Any]


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = memoryview(self._rest or next(self._pieces, b""))
        n_bytes = min(len(buffer), len(pending))
        buffer[:n_bytes], self._rest = pending[:n_bytes], pending[n_bytes:]
        return n_bytes


def split_member_ranges(
    file: IO[bytes], archive: zipfile.ZipFile, member: zipfile.ZipInfo, max_bytes: int
) -> Iterator[Span]:
    """Yield evenly sized compressed byte ranges; none unless it is deflated CSV with a header."""
    head = archive.open(member).read(READ_BYTES)
    text = head.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
    header_end = _find_record_end(AT_FIELD_START, text)
    # The 30-byte local header ends with the lengths of the file name and extra field that follow.
    file.seek(member.header_offset + 26)
    data_start = member.header_offset + 30 + sum(struct.unpack("<2H", file.read(4)))
    data_end = data_start + member.compress_size
    is_deflated = member.compress_type == zipfile.ZIP_DEFLATED
    if not (is_deflated and header_end and data_end <= file.seek(0, io.SEEK_END)):
        return
    metadata = {
        "n_header": len(head) - len(text) + header_end,
        "member_start": data_start,
        "member_end": data_end,
        "member_size": member.file_size,
        "member_crc": member.CRC,
    }
    step = math.ceil(member.compress_size / math.ceil(member.compress_size / max_bytes))
    for span_no, start in enumerate(range(data_start, data_end, step)):
        yield {
            **metadata,
            "span_no": span_no,
            "start": start,
            "stop": min(start + step, data_end),
        }


def build_verified_spans(ranges_df: DataFrame, n_tasks: int, n_parts: int) -> DataFrame:
    """Build spans, keeping only archives whose ``n_parts`` members all match their checksums."""

    def map_spans(
        df: DataFrame, func: Callable[[Span, IO[bytes]], Iterable[Span]]
    ) -> DataFrame:
        return flat_map_with_file(df.repartition(n_tasks), func, SPAN_COLUMNS)

    next_first_bit = F.lead("first_bit").over(
        Window.partitionBy(*MEMBER_KEY).orderBy("span_no")
    )
    end_bit = F.coalesce(next_first_bit, 8 * F.col("member_end"))
    spans_df = map_spans(ranges_df, _find_span_start).withColumn("end_bit", end_bit)
    spans_df = _map_spans_in_order(
        map_spans(spans_df, _trace_span_window), _propagate_windows
    )
    spans_df = materialize(
        _map_spans_in_order(
            map_spans(spans_df, _summarize_span), _propagate_parser_states
        )
    )
    member_counts_df = spans_df.filter("completes_member").groupBy("file_path").count()
    verified_df = member_counts_df.filter(F.col("count") == n_parts).select("file_path")
    return lookup_join(spans_df, verified_df, ["file_path"], "left_semi")


def open_span_records(span: Span, file: IO[bytes]) -> IO[bytes]:
    """Stream a span's records, from its first record boundary to the first one past its end."""

    def iter_chunks() -> Iterator[bytes]:
        stream = _open_span(span, file, 8 * span["member_end"])
        state = span["state"]
        is_aligned = not span["span_no"]
        remaining_bytes = span["size"] - len(_read_header(span, stream))
        while chunk := stream.read(min(remaining_bytes, INFLATE_CHUNK_BYTES)):
            remaining_bytes -= len(chunk)
            if is_aligned:
                yield chunk
            elif record_end := _find_record_end(state, chunk):
                is_aligned = True
                yield chunk[record_end:]
            else:
                state = _advance_parser_state(state, chunk)
        state = span["end_state"]
        while is_aligned and (chunk := stream.read(READ_BYTES)):
            record_end = _find_record_end(state, chunk)
            yield chunk[:record_end]
            if record_end:
                return
            state = _advance_parser_state(state, chunk)

    return io.BufferedReader(_ChunkStream(iter_chunks()), INFLATE_CHUNK_BYTES)


def flat_map_with_file(
    df: DataFrame, func: Callable[[Span, IO[bytes]], Iterable[Span]], ddl: str
) -> DataFrame:
    """Flat-map ``func(row, file)`` over the rows, merging each result into a copy of its row."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (_, file), row in zip(
                iter_open_files([batch]), iter_batch_rows([batch])
            ):
                for updates in func(row, file):
                    yield pa.RecordBatch.from_pylist([row | updates], arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _map_spans_in_order(
    spans_df: DataFrame, func: Callable[[Iterator[Span]], Iterator[Span]]
) -> DataFrame:
    """Stream each member's span summaries through ``func`` in file order."""
    schema = StructType.fromDDL(SPAN_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, member_spans in groupby(
            iter_batch_rows(batches), itemgetter(*MEMBER_KEY)
        ):
            for span in func(member_spans):
                yield pa.RecordBatch.from_pylist([span], arrow_schema)

    sorted_df = spans_df.repartition(*MEMBER_KEY).sortWithinPartitions(
        *MEMBER_KEY, "span_no"
    )
    return sorted_df.mapInArrow(map_batches, schema)


def _find_span_start(span: Span, file: IO[bytes]) -> Iterator[Span]:
    """Yield the span's start bit. If no block is found, the range merges into the previous span."""
    if not span["span_no"]:
        yield {"first_bit": 8 * span["start"]}
    elif bit_offset := deflate.find_block(
        file, span["start"], span["stop"], span["member_end"]
    ):
        yield {"first_bit": bit_offset}


def _trace_span_window(span: Span, file: IO[bytes]) -> Iterator[Span]:
    """Trace how the span transforms the sliding window.

    A span that cannot be decompressed is dropped, so its member fails verification.
    """
    with suppress(zlib.error):
        yield {"trace": deflate.trace_window(file, span["first_bit"], span["end_bit"])}


def _propagate_windows(spans: Iterator[Span]) -> Iterator[Span]:
    window = bytes(deflate.WINDOW_BYTES)
    for span in spans:
        yield span | {"trace": None, "window": window}
        window = deflate.next_window(window, span["trace"])


def _summarize_span(span: Span, file: IO[bytes]) -> Iterator[Span]:
    """Compute the span's size, checksum and final parser state for each possible start state."""
    stream = _open_span(span, file, span["end_bit"])
    header = _read_header(span, stream)
    size, crc, states = len(header), zlib.crc32(header), PARSER_STATES
    while chunk := stream.read(INFLATE_CHUNK_BYTES):
        transitions = {
            state: _advance_parser_state(state, chunk) for state in set(states)
        }
        size, crc, states = (
            size + len(chunk),
            zlib.crc32(chunk, crc),
            [*map(transitions.get, states)],
        )
    if span["span_no"] or size >= span["n_header"]:
        yield {"size": size, "crc": crc, "end_states": states}


def _propagate_parser_states(spans: Iterator[Span]) -> Iterator[Span]:
    state, n_bits, size, crc = AT_FIELD_START, 0, 0, 0
    for span in spans:
        n_bits = n_bits + span["end_bit"] - span["first_bit"]
        size = size + span["size"]
        crc = deflate.combine_crc32(crc, span["crc"], span["size"])
        total_bits = 8 * (span["member_end"] - span["member_start"])
        is_complete = (n_bits, size, crc) == (
            total_bits,
            span["member_size"],
            span["member_crc"],
        )
        end_state = span["end_states"][PARSER_STATES.index(state)]
        yield span | {
            "state": state,
            "end_state": end_state,
            "completes_member": is_complete,
        }
        state = end_state


def _open_span(span: Span, file: IO[bytes], end_bit: int) -> IO[bytes]:
    chunks = deflate.inflate(file, span["first_bit"], end_bit, span["window"])
    return io.BufferedReader(_ChunkStream(chunks))


def _read_header(span: Span, stream: IO[bytes]) -> bytes:
    return b"" if span["span_no"] else stream.read(span["n_header"])


def _advance_parser_state(state: bytes, chunk: bytes) -> bytes:
    text = state + chunk
    if not BALANCED_QUOTES_RE.fullmatch(text):
        return IN_QUOTED_FIELD
    if text.endswith(b'"'):
        # After a closing quote, as at the start of a field, another quote enters the quoted state.
        return (
            IN_PLAIN_FIELD
            if BALANCED_QUOTES_RE.fullmatch(text + b'"')
            else AT_FIELD_START
        )
    return AT_FIELD_START if text[-1] in b",\r\n" else IN_PLAIN_FIELD


def _find_record_end(state: bytes, chunk: bytes) -> int | None:
    """Return the offset just past the first line terminator outside a quoted field, if any."""
    record = RECORD_RE.match(state + chunk)
    return record.end() - len(state) if record else None
