"""Parallel decompression of deflated ZIP members. All archives are synthetic."""

import io
import random
import zipfile
import zlib
from itertools import pairwise

import pytest
from pyspark import TaskContext

from areascore.plans import ingest
from areascore.runtime.session import session_settings
from areascore.sources import deflate, file_access, landing, zipped_csv
from areascore.sources.archives import filter_accepted_records, rejected_parts
from tests.archive_builders import build_csv, build_zip
from tests.support import assert_rows_equal

SPAN_BYTES = 2**16


@pytest.fixture
def most_read(spark, tmp_path, monkeypatch):
    """Use small spans and yield a function returning the max distinct archive bytes a task read."""

    class ReadTrackingFile(file_access.RangedFile):
        def readinto(self, buffer):
            start, n_bytes = self.tell(), super().readinto(buffer)
            with open(
                tmp_path / f"task-{TaskContext.get().taskAttemptId()}", "a"
            ) as log:
                print(*range(start // 1024, (start + n_bytes) // 1024), file=log)
            return n_bytes

    monkeypatch.setattr(file_access, "RangedFile", ReadTrackingFile)
    monkeypatch.setattr(file_access, "RANGE_BYTES", 4096)
    monkeypatch.setattr(deflate, "SEARCH_BYTES", 2 * SPAN_BYTES)
    limits = {
        "spark.areascore.maxMemberBytes": "0",
        "spark.areascore.maxSpanBytes": SPAN_BYTES,
    }
    with session_settings(spark, limits):
        yield lambda: 1024 * max(
            len({*log.read_text().split()}) for log in tmp_path.glob("task-*")
        )


def land(landing_dir, **archives):
    (landing_dir / "sales").mkdir()
    for name, content in archives.items():
        (landing_dir / "sales" / f"{name}.zip").write_bytes(content)
    return str(landing_dir)


def scan_landed_sales(spark, landing_dir):
    return landing.scan_sales(
        landing.read_landed_files(spark, landing_dir, "sales"), ["A", "B"]
    )


def test_archive_read_is_split_across_tasks(spark, tmp_path, most_read):
    rng = random.Random(1)
    rows = [(n, 1, None, f'"Elm"\n{rng.randbytes(60).hex()}') for n in range(1, 20_001)]
    content = build_zip(
        {"all.csv": build_csv(landing.ALL_SALE_HEADERS, rows)}, zipfile.ZIP_DEFLATED
    )
    loaded_df = ingest.load_sales_archive(
        spark, f"{land(tmp_path, all=content)}/sales/all.zip"
    )
    expected = [(n, n, name) for n, _, _, name in rows]
    assert_rows_equal(
        loaded_df.select("record_no", "property_id", "property_name"), expected
    )
    assert most_read() < len(content) / 2


def test_spans_may_start_anywhere_in_a_record(spark, tmp_path, most_read):
    rng = random.Random(2)
    # Deliberately corrupted: stray quotes, invalid UTF-8, and an unterminated final field.
    tokens = [b'"', b'"', b'""', b",", b',"', b"\n", b"\r", b"\r\n", b"\xff"]
    tokens += ["é".encode(), "\n\N{BYTE ORDER MARK}".encode()]
    noise = b"".join(
        rng.choice(tokens) + rng.randbytes(rng.choice([0, 0, 9])).hex().encode()
        for _ in range(100_000)
    )
    multi_span_field = (
        b'x"\n"' + rng.randbytes(3 * SPAN_BYTES).hex("\n", 20).encode() + b'"\n'
    )
    data = (
        b'\xef\xbb\xbf"A",B,"two\nlines"\r\n'
        + noise
        + multi_span_field
        + noise
        + b'x"\n"a\nb'
    )
    content = build_zip({"all.csv": data}, zipfile.ZIP_DEFLATED)
    accepted_df = filter_accepted_records(
        scan_landed_sales(spark, land(tmp_path, all=content))
    )
    _, *records = zipped_csv.iter_csv_records(
        zipped_csv.decode_stream(io.BytesIO(data))
    )
    expected = [
        (n, *(cell or None for cell in [*row, ""][:2]))
        for n, row in enumerate(records, 1)
    ]
    assert_rows_equal(accepted_df.select("record_no", "a", "b"), expected)
    assert most_read() < len(content) * 2 / 3


def test_rejects_corrupt_archives_once_and_reads_valid_ones_in_full(
    spark, tmp_path, most_read, monkeypatch
):
    rng = random.Random(3)
    rows = [(str(n), rng.randbytes(40).hex()) for n in range(1, 2001)]
    text = build_csv(["A", "B"], rows)
    valid_zip = build_zip({"all.csv": text}, zipfile.ZIP_DEFLATED)
    two_member_zip = build_zip(
        {"all.csv": text, "notes.txt": "notes"}, zipfile.ZIP_DEFLATED
    )
    oversized_record = f'"{"x" * 400_000}"\n'

    def corrupt_checksum(content, member_text):
        return content.replace(
            zlib.crc32(member_text.encode()).to_bytes(4, "little"), b"\0" * 4
        )

    # Deliberately corrupted in several ways.
    corrupt_archives = {
        "bytes": valid_zip[:-9000] + bytes(100) + valid_zip[-8900:],
        "checksum": corrupt_checksum(valid_zip, text),
        "other_member": corrupt_checksum(two_member_zip, "notes"),
        "endless": build_zip(
            {"all.csv": "A,B\n" + oversized_record + text + oversized_record},
            zipfile.ZIP_DEFLATED,
        ),
    }
    valid_archives = {
        "sound": valid_zip,
        "stored": build_zip({"all.csv": text}, zipfile.ZIP_STORED),
    }
    monkeypatch.setattr(zipped_csv, "CHUNK_CHARACTERS", 50_000)
    monkeypatch.setattr(zipped_csv, "MAX_RECORD_CHARACTERS", 200_000)
    scanned_df = scan_landed_sales(
        spark, land(tmp_path, **corrupt_archives, **valid_archives)
    )
    rejected_df = rejected_parts(scanned_df).select("file_path", "status")
    assert_rows_equal(
        rejected_df, [(f"sales/{name}.zip", "unreadable") for name in corrupt_archives]
    )
    expected = [
        (f"sales/{name}.zip", int(a), a, b) for name in valid_archives for a, b in rows
    ]
    assert_rows_equal(filter_accepted_records(scanned_df).drop("part"), expected)


@pytest.mark.parametrize("level", [1, 6, 9])
def test_blocks_are_found_at_every_bit_offset_and_round_trip(level):
    rng = random.Random(level)
    lines = [
        b"a street that every line copies,%d\n" % rng.getrandbits(60)
        for _ in range(40_000)
    ]
    # Random bytes are incompressible, so they go into stored blocks, which are byte-aligned.
    text = b"".join([*lines[:20_000], rng.randbytes(20_000), *lines[20_000:]])
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS, memLevel=5)
    compressed = compressor.compress(text) + compressor.flush()
    file = io.BytesIO(compressed)
    end = len(compressed)
    block_offsets = (
        deflate.find_block(file, offset, offset + 5000, end)
        for offset in range(5000, end - 5000, 5000)
    )
    start_bits = [0, *filter(None, block_offsets)]
    assert {bit % 8 for bit in start_bits} == set(range(8))
    window, chunks = bytes(deflate.WINDOW_BYTES), []
    for bit_range in pairwise([*start_bits, 8 * end]):
        chunks += deflate.inflate(file, *bit_range, window)
        window = deflate.next_window(window, deflate.trace_window(file, *bit_range))
    assert b"".join(chunks) == text
    with pytest.raises(zlib.error):
        list(deflate.inflate(file, 0, start_bits[1] + 900, window))
