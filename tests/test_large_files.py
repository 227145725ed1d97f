"""Archives and CSV files that are too large for a single task. All files are synthetic."""

import csv
import io
import math
import random
import tracemalloc
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from areascore import Buyer, Weights
from areascore.plans import build, dashboard, ingest
from areascore.runtime.limits import MAX_MEMBER_BYTES, SMALL_INPUT_BYTES
from areascore.runtime.session import session_settings
from areascore.sources import file_access, zipped_csv
from areascore.sources.archives import (
    UnusableFileError,
    VerifyingArchive,
    open_verified_archive,
)
from areascore.sources.inputs import InputError
from areascore.sources.landing import ALL_SALE_HEADERS
from areascore.sources.score_csv import export_scores, read_scores, write_scores
from areascore.sources.tables import FACT, PROPERTY_SALES
from areascore.sources.warehouse import Warehouse
from tests.archive_builders import build_csv, build_zip
from tests.faults import measure_bytes_read
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_local_df,
    physical_plan,
    sample_dir,
)

EDGE_CASE_TEXTS = [
    " padded\t",
    'a "quote", and',
    "two\r\nlines\n",
    "\n\n",
    '"\n"',
    "\r",
    "é\\",
    "#",
]
NO_WHOLE_FILE_READS = {"spark.sql.sources.binaryFile.maxLength": "1"}


def land(landing_dir, content, name="sales/bulk [1].zip"):
    (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_bytes(content)
    return str(landing_dir / name)


@pytest.fixture
def small_chunks(spark, monkeypatch):
    monkeypatch.setattr(zipped_csv, "CHUNK_CHARACTERS", 10_000)
    with session_settings(spark, {MAX_MEMBER_BYTES.setting: "10000"}):
        yield


class TestOneLargeArchive:
    def test_parses_in_parallel_and_numbers_records_in_file_order(
        self, spark, tmp_path, small_chunks, monkeypatch
    ):
        split_records = zipped_csv.split_records

        def split_with_partition_id(text, n_columns, column_indices):
            area, _ = split_records(text, n_columns, column_indices)
            return [area, [str(TaskContext.get().partitionId())] * len(area)]

        rng = random.Random(1)
        areas = [
            f"{n}{rng.choice(EDGE_CASE_TEXTS) * rng.choice([1, 1, 40])}"
            for n in range(3000)
        ]
        areas[1500] = "longer than a chunk\n" * 2000
        text = (
            build_csv(["Area", "Task"], ([area] for area in areas))
            + "\n" * 30_000
            + "last"
        )
        land(tmp_path, build_zip({"sales.csv": text}))
        monkeypatch.setattr(zipped_csv, "split_records", split_with_partition_id)
        with session_settings(spark, NO_WHOLE_FILE_READS):
            records_df = ingest.zip_csv_scan(
                spark, str(tmp_path), headers=["Area", "Task"]
            )
        assert_rows_equal(
            records_df.select("record_no", "area"), enumerate([*areas, "last"], 1)
        )
        assert records_df.select("task").distinct().count() > 1

    def test_peak_memory_does_not_grow_with_member_size(self, monkeypatch):
        def measure_peak_memory(n_records):
            file = io.BytesIO(build_zip({"s.csv": "Area\n" + '"1\n2"\n' * n_records}))
            tracemalloc.start()
            _, chunks = zipped_csv.NamedColumnsReader("*", ["Area"]).cut(
                VerifyingArchive(file)
            )
            assert sum(chunk.count("2") for chunk in chunks) == n_records
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            return peak_bytes

        monkeypatch.setattr(zipped_csv, "CHUNK_CHARACTERS", 100_000)
        assert measure_peak_memory(2_000_000) < 1.5 * measure_peak_memory(100_000)

    @pytest.mark.parametrize(
        "text", ['"never closed\n' + "1\n" * 9999, "no line end" * 9999]
    )
    def test_rejects_unterminated_record(self, monkeypatch, text):
        monkeypatch.setattr(zipped_csv, "CHUNK_CHARACTERS", 100)
        monkeypatch.setattr(zipped_csv, "MAX_RECORD_CHARACTERS", 1000)
        with pytest.raises(UnusableFileError, match="no end"):
            list(zipped_csv.iter_record_chunks(io.StringIO(text, newline="")))

    def test_io_failure_is_not_reported_as_archive_corruption(self):
        class FailingFile:
            def size(self):
                return 1000

            def read_at(self, size, position):
                raise OSError("made-up failure")

        with pytest.raises(file_access.StorageError):
            open_verified_archive(
                io.BufferedReader(file_access.RangedFile(FailingFile()))
            )


class TestBulkLoad:
    def test_sample_sales_round_trip_and_feed_downstream_jobs(
        self, spark, tmp_path, small_chunks, storage, reported
    ):
        sample_path = Path(sample_dir("sf0.001"))
        sales = pq.read_table(
            sample_path / "property_sales.parquet", columns=[*PROPERTY_SALES.columns]
        )
        rows = [list(row.values()) for row in sales.to_pylist()]
        archive_path = land(
            tmp_path, build_zip({"all.csv": build_csv(ALL_SALE_HEADERS, rows)})
        )
        loaded_df = ingest.load_sales_archive(
            spark, storage + archive_path, output_dir=tmp_path
        )
        expected = [
            [None if cell == "" or cell != cell else cell for cell in row]
            for row in rows
        ]
        assert_rows_equal(
            loaded_df, [(record_no, *row) for record_no, row in enumerate(expected, 1)]
        )
        assert reported("property_sales")[0]["n_loaded"] == len(rows)

        (tmp_path / "suburb_boundaries.parquet").symlink_to(
            sample_path / "suburb_boundaries.parquet"
        )
        assert_matches_sql(
            build.price_growth(spark, str(tmp_path)), "price_growth", sample_path
        )

    def test_casts_only_numeric_and_timestamp_columns(self, spark, tmp_path):
        # This timestamp falls in a daylight saving gap in the tests' time zone.
        dst_gap_time = datetime(2025, 9, 28, 3, 0, 0, 1)
        cases = {
            (2**63 - 1, "7.0", dst_gap_time, "0.1e-300"): (
                2**63 - 1,
                7,
                dst_gap_time,
                1e-301,
            ),
            ("1.5", 2**31, "2025-02-30 00:00:00", "NaN"): (None,) * 4,
            ("NaN", "", "now", "-Infinity"): (None, None, None, -math.inf),
            ("", "x", "2025", "12d"): (None,) * 4,
        }
        rows = [
            [*raw_values[:3], "NaN", *[""] * 5, raw_values[3]] for raw_values in cases
        ]
        archive_path = land(
            tmp_path, build_zip({"all.csv": build_csv(ALL_SALE_HEADERS, rows)})
        )
        loaded_df = ingest.load_sales_archive(spark, archive_path)
        typed_df = loaded_df.select(
            "property_id", "sale_counter", "download_date_time", "area"
        )
        assert Counter(typed_df.collect()) == Counter(cases.values())
        assert_rows_equal(
            loaded_df.select("property_name", "zoning").distinct(), [("NaN", None)]
        )

    def test_failed_load_preserves_existing_table(self, spark, tmp_path, small_chunks):
        def load(content):
            return ingest.load_sales_archive(
                spark, land(tmp_path, content), output_dir=tmp_path
            )

        text = build_csv(
            ALL_SALE_HEADERS, [[property_id] for property_id in range(5000)]
        )
        valid_zip = build_zip({"all.csv": text}, zipfile.ZIP_STORED)
        assert [load(valid_zip).count() for _ in range(2)] == [5000, 5000]
        # Deliberately corrupted in several ways.
        error_cases = {
            b"": "empty",
            valid_zip[:-40]: "unreadable",
            valid_zip.replace(b"4999", b"4998"): "CRC",
            build_zip({"all.txt": text}): "missing_member",
            build_zip({"all.csv": text.replace("Zoning", "Zone")}): "no column Zoning",
        }
        for content, message in error_cases.items():
            with pytest.raises(InputError, match=message):
                load(content)
        assert len(pq.read_table(tmp_path / "property_sales.parquet")) == 5000
        assert (
            load(build_zip({"all.csv": build_csv(ALL_SALE_HEADERS, [])})).count() == 0
        )


def test_catalog_bytes_read_do_not_grow_with_member_size(spark, tmp_path, monkeypatch):
    class ReadTrackingFile(file_access.RangedFile):
        def readinto(self, buffer):
            with open(tmp_path / "reads", "a") as log:
                print(n_bytes := super().readinto(buffer), file=log)
            return n_bytes

    def measure_catalog_bytes_read(member_size):
        (tmp_path / "reads").write_text("")
        members = {"a.csv": b"x" * member_size, "b.csv": b"y" * member_size}
        land(tmp_path / "landing", build_zip(members, zipfile.ZIP_STORED))
        sizes_df = ingest.archive_catalog(spark, str(tmp_path / "landing")).select(
            "size_bytes"
        )
        spark_bytes_read = measure_bytes_read(
            spark, lambda: assert_rows_equal(sizes_df, [(member_size,), (member_size,)])
        )
        return spark_bytes_read + sum(
            map(int, (tmp_path / "reads").read_text().split())
        )

    monkeypatch.setattr(file_access, "RangedFile", ReadTrackingFile)
    assert (
        0
        < measure_catalog_bytes_read(20_000_000)
        == measure_catalog_bytes_read(100)
        < 1000
    )


class TestOneLargeExport:
    @pytest.fixture(autouse=True)
    def small_splits(self, spark):
        limits = {
            SMALL_INPUT_BYTES.setting: "0",
            "spark.sql.files.maxPartitionBytes": "1500",
        }
        with session_settings(spark, limits):
            yield

    def facts(self, names):
        null_padding = [None] * 18
        return [
            (str(n), name, 0.1 + n, None, None, n, *null_padding)
            for n, name in enumerate(names)
        ]

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_quoted_line_breaks_across_splits(self, spark, tmp_path, storage, line_end):
        rng = random.Random(2)
        header = ",".join(FACT.columns)
        names = [
            "".join(rng.choices(EDGE_CASE_TEXTS, k=rng.randint(1, 9)))
            for _ in range(150)
        ]
        # These values look like records and headers, and span several splits without a quote.
        names += [f"\n7,Elm{',' * 22}" * 200, f"\n{header}\n", None]
        rows = self.facts(rng.sample(names, len(names)))
        with open(
            tmp_path / "scores.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [FACT.columns, *rows, [], rows[0]]
            )
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        actual = read_scores(spark, f"{storage}{tmp_path}/scores.csv").collect()
        assert Counter(actual) == Counter([*rows, rows[0]])

    def test_multi_file_export_round_trips(self, spark, tmp_path):
        rows = self.facts([*EDGE_CASE_TEXTS, "", None] * 20)
        write_scores(
            create_local_df(spark, rows, FACT.ddl).repartition(2),
            str(tmp_path / "scores"),
        )
        assert Counter(
            read_scores(spark, str(tmp_path / "scores")).collect()
        ) == Counter(rows)

    def test_single_line_records_are_parsed_in_parallel_without_shuffle(
        self, spark, tmp_path
    ):
        rows = self.facts(['Ash "Grove", East'] * 300)
        write_scores(
            create_local_df(spark, rows, FACT.ddl),
            str(tmp_path / "out"),
            single_file=True,
        )
        scores_df = read_scores(spark, str(tmp_path / "out" / "scores.csv"))
        assert "Exchange" not in physical_plan(scores_df)
        assert scores_df.select(F.spark_partition_id()).distinct().count() > 10
        assert_rows_equal(scores_df, rows)

    @pytest.mark.parametrize("n_records", [1, 2])
    def test_quotes_inside_unquoted_fields_are_literal(
        self, spark, tmp_path, reported, n_records
    ):
        lines = ["", ",".join(FACT.columns), *[f'1,Elm 5"{"," * 22}'] * n_records]
        (tmp_path / "scores.csv").write_text("\n".join(lines))
        names_df = read_scores(spark, str(tmp_path)).select("suburb_name")
        assert names_df.collect() == [('Elm 5"',)] * n_records and reported(
            "undivided_export"
        )

    def test_parsed_scores_are_cached_across_weights_until_next_export(
        self, spark, tmp_path
    ):
        def get_ranked_names(*weights):
            buyer = Buyer(Weights(*weights))
            ranking_df = dashboard.composite_ranking(
                spark, "none", buyer=buyer, output_dir=tmp_path
            )
            return [row.suburb_name for row in ranking_df.collect()]

        for name in ("Elm", "Oak"):
            fact_df = create_local_df(spark, self.facts([name]), FACT.ddl)
            export_dir = export_scores(
                Warehouse(spark, tmp_path), fact_df, single_file=True
            )
            assert get_ranked_names(1, 0, 0, 0) == [name]
            # Corrupt the export so that reading it again would fail.
            Path(export_dir, "scores.csv").write_text("no header")
            assert get_ranked_names(0, 1, 0, 0) == [name]

    @pytest.mark.parametrize(
        ("header", "record", "message"),
        [
            (list(FACT.columns)[::-1], "", "header"),
            (FACT.columns, f'1,"Elm{"," * 22}', "FAILED_READ_FILE"),
            (FACT.columns, f"1,Elm,north{',' * 21}", "MALFORMED_RECORD"),
            (FACT.columns, "1,Elm", "MALFORMED_RECORD"),
        ],
    )
    def test_rejects_malformed_file(self, spark, tmp_path, header, record, message):
        (tmp_path / "scores.csv").write_text(f"{','.join(header)}\n{record}\n")
        with pytest.raises(Exception, match=message):
            read_scores(spark, str(tmp_path)).collect()
