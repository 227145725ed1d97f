"""Tests for landing zone archive ingestion. All files are synthetic, and many are deliberately corrupt."""

import csv
import io
import zipfile
from datetime import date
from fnmatch import fnmatchcase
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascore.functions.text import column_name
from areascore.plans import ingest
from areascore.sources import tables, zipped_csv
from areascore.sources.archives import VerifyingArchive
from areascore.sources.inputs import InputError
from areascore.sources.landing import BOUNDARY_ATTRIBUTES, CENSUS_HEADERS, SALE_HEADERS
from areascore.sources.warehouse import Warehouse
from areascore.stages.suburbs import BBOX_EDGES
from areascore.streaming.jobs import stream_archive_ingest
from areascore.streaming.tables import LANDED_SALES
from tests.archive_builders import (
    LANDED_AT,
    build_csv,
    landed,
    build_shapefile,
    build_zip,
)
from tests.datasets import WIDE_CRIME, write_rows, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, sample_dir

SALES_CSV = (
    b"\xef\xbb\xbfArea type,Area,Extra,Primary purpose,Nature of property,Purchase price,"
    b"Contract date,Property post code,Property locality\r\n"
    b'M,600,x,"SHOP, ""A""\r\nB\\",R,900000,2025-06-01,2000.0, Elm \r\n'
    b"\r\n"
    b"H,,x,bad \xff byte\n"
    b",,,,R,5000,2026-01-02,,ASH,surplus\n"
)
SALES_RECORDS = [
    (1, " Elm ", "2000.0", "2025-06-01", "900000", "R", 'SHOP, "A"\r\nB\\', "600", "M"),
    (2, None, None, None, None, None, "bad \N{REPLACEMENT CHARACTER} byte", None, "H"),
    (3, "ASH", None, "2026-01-02", "5000", "R", None, None, None),
]
SALES_ZIP = build_zip(
    {"notes.CSV": "no", "data.csv": SALES_CSV, "blank.csv": "\n"}, method=0
)
SHAPEFILE_LAYER = build_shapefile(
    "layers/sal",
    ["AREASQKM21", "OTHER", "SAL_NAME21", "STE_CODE21", "SAL_CODE21"],
    [
        (["  1.25", "x", " Château\t", "1", "10"], [151.0, -34.0, 151.5, -33.5]),
        (["****", "x", None, "9", "11"], None),
        (["2", "x", "Ash", "1", "10"], [150.0, -33.75, 151.25, -33.0]),
    ],
)
MONTH_HEADERS = [f"M{month}" for month in range(14)]
FILES = {
    "sales/a/good.zip": (SALES_ZIP, "ok"),
    "sales/a/good (1).zip": (SALES_ZIP, "ok"),
    "sales/a/header_only.zip": (
        build_zip({"a.csv": build_csv(SALE_HEADERS, [])}),
        "ok",
    ),
    "sales/a/empty.zip": (b"", "empty"),
    "sales/a/cut.zip": (SALES_ZIP[:200], "unreadable"),
    "sales/a/bit_rot.zip": (SALES_ZIP.replace(b"900000", b"900001"), "unreadable"),
    "sales/a/no_entries.zip": (build_zip({}), "missing_member"),
    "sales/a/narrow.zip": (build_zip({"a.csv": "Area\n1\n"}), "missing_column"),
    "sales/a/upper.ZIP": (SALES_ZIP, "ignored"),
    "sales/a/loose.csv": (b"a,,c\n1\n2,\n3\n4\n", "ignored"),
    "stray": (b"text", "ignored"),
    "census/a/half.zip": (
        build_zip(
            {
                "t/": "",
                "t/x_G01_NSW_SAL.csv": "Tot_P_P,SAL_CODE_2021\n+12,SAL10\nn.p.,\n",
            }
        ),
        "missing_member",
    ),
    "census/a/worse.zip": (
        build_zip({"x_G01_NSW_SAL.csv": "Other\n"}),
        "missing_member",
    ),
    "crime/a/long.zip": (
        build_zip(
            {
                "c.csv": build_csv(
                    ["Offence category", "Suburb", "Subcategory", *MONTH_HEADERS],
                    [
                        ["t", "Elm", "s", 500, 500, *[1] * 12],
                        ["t", "Elm", "s", 9, 9, "n.p.", 7],
                    ]
                    + [["t", "ELM"], ["t", "", "s", *[1] * 14]],
                )
            }
        ),
        "ok",
    ),
    "crime/a/short.zip": (build_zip({"c.csv": "Suburb,a,b,Jan 1995\nAsh,,,4\n"}), "ok"),
    "crime/a/labels.zip": (
        build_zip({"c.csv": "Suburb,a,b\nAsh,,\n"}),
        "missing_column",
    ),
    "boundaries/a/good.zip": (
        build_zip(
            {k.replace(".shp", ".SHP"): SHAPEFILE_LAYER[k] for k in SHAPEFILE_LAYER}
        ),
        "ok",
    ),
    "boundaries/a/no_table.zip": (
        build_zip(dict(list(SHAPEFILE_LAYER.items())[:2])),
        "missing_member",
    ),
    "boundaries/a/cut.zip": (
        build_zip({k: SHAPEFILE_LAYER[k][:-30] for k in SHAPEFILE_LAYER}),
        "missing_column",
    ),
    "boundaries/a/narrow.zip": (
        build_zip(build_shapefile("s", ["SAL_CODE21"], [])),
        "missing_column",
    ),
}
CONTENTS = {path: content for path, (content, _) in FILES.items()}
ALL_SALES = [(path, *row) for path in list(FILES)[:2] for row in SALES_RECORDS]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("landed"), landed_files=landed(CONTENTS)
    )


def test_sales_scan_returns_records_and_reports_errors(
    spark, either_plan, data_dir, tmp_path, reported
):
    assert_rows_equal(
        ingest.zip_csv_scan(spark, data_dir, output_dir=tmp_path), ALL_SALES
    )
    errors_df = (
        Warehouse(spark, tmp_path)
        .read(ingest.SCAN_ERRORS)
        .select("file_path", "status")
    )
    assert_rows_equal(errors_df, [(path, FILES[path][1]) for path in list(FILES)[3:8]])
    assert reported("scan_errors")


@settings(max_examples=1000, deadline=None, database=None)
@given(
    text=st.text(',,""\r\n\n\\\0 aé\N{BYTE ORDER MARK}', max_size=40),
    width=st.integers(1, 3),
    chunk=st.integers(1, 50),
)
def test_chunked_parsing_matches_csv_reader(text, width, chunk):
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [
        [field or None for field in (record + [""] * width)[:width]]
        for record in records
    ]
    with patch.object(zipped_csv, "CHUNK_CHARACTERS", chunk):
        raw_chunks = list(zipped_csv.iter_record_chunks(io.StringIO(text, newline="")))
    parsed_chunks = (
        zipped_csv.split_records(text, width, range(width)) for text in raw_chunks
    )
    rows = [
        [field.as_py() for field in row]
        for columns in parsed_chunks
        for row in zip(*columns)
    ]
    assert rows == expected


def test_nul_characters_do_not_mask_delimiters_in_large_member():
    fields = [f"{'x' * (20 + index % 17)}\0" for index in range(60_000)]
    stream = io.StringIO("".join(f"{field},{field}\n" for field in fields), newline="")
    parsed_chunks = (
        zipped_csv.split_records(chunk, 2, [1])
        for chunk in zipped_csv.iter_record_chunks(stream)
    )
    assert [
        field for (column,) in parsed_chunks for field in column.to_pylist()
    ] == fields


def test_scan_requires_only_requested_columns(spark, data_dir):
    areas_df = ingest.zip_csv_scan(spark, data_dir, headers=["Area"])
    assert ("sales/a/narrow.zip", 1, "1") in areas_df.collect()


def test_census_scan_reads_one_table_when_the_other_is_missing(
    spark, either_plan, data_dir
):
    first_row = (1, "SAL10", "10", 12, None, None, None)
    second_row = (2, *[None] * 6)
    expected = [("census/a/half.zip", "G01", *row) for row in (first_row, second_row)]
    assert_rows_equal(ingest.zip_table_scan(spark, data_dir), expected)


def test_crime_scan_resolves_month_columns_per_file(spark, either_plan, data_dir):
    expected = [
        ("crime/a/long.zip", "Elm", "M2", "M13", 2, 19),
        ("crime/a/long.zip", "ELM", "M2", "M13", 1, 0),
        ("crime/a/short.zip", "Ash", "Jan 1995", "Jan 1995", 1, 4),
    ]
    assert_rows_equal(ingest.crime_archive_scan(spark, data_dir), expected)


def test_shapefile_scan_and_catalog(spark, data_dir):
    path = "boundaries/a/good.zip"
    expected_shapes = [
        (path, 1, "10", "Château\t", "1", 1.25, 151.0, -34.0, 151.5, -33.5),
        (path, 2, "11", None, "9", None, None, None, None, None),
        (path, 3, "10", "Ash", "1", 2.0, 150.0, -33.75, 151.25, -33.0),
    ]
    assert_rows_equal(ingest.shapefile_scan(spark, data_dir), expected_shapes)
    fields = ["AREASQKM21", "OTHER", "SAL_NAME21", "STE_CODE21", "SAL_CODE21"]
    expected_profile = (
        path,
        "layers/sal.SHP",
        fields,
        3,
        1,
        150.0,
        -34.0,
        151.5,
        -33.0,
    )
    assert_rows_equal(ingest.shapefile_catalog(spark, data_dir), [expected_profile])


def test_archive_catalog_lists_members(spark, data_dir):
    members = ingest.archive_catalog(spark, data_dir).collect()
    assert {row.file_path for row in members} == {
        path for path in FILES if path.endswith(".zip")
    }
    assert set(members) >= {
        ("census/a/half.zip", 1, "t/", 0, 2, False),
        ("census/a/half.zip", 2, "t/x_G01_NSW_SAL.csv", 38, 2, True),
        ("sales/a/bit_rot.zip", 2, "data.csv", len(SALES_CSV), 3, False),
        ("sales/a/cut.zip", 0, None, None, 0, None),
        ("sales/a/empty.zip", 0, None, None, 0, None),
        ("sales/a/no_entries.zip", 0, None, None, 0, None),
    }


def test_csv_catalog_lists_headers_and_sample_rows(spark, data_dir):
    profiles = ingest.csv_header_catalog(spark, data_dir).collect()
    assert (
        "sales/a/loose.csv",
        0,
        None,
        3,
        ["a", "", "c"],
        [["1"], ["2", ""], ["3"]],
    ) in profiles
    assert ("sales/a/good.zip", 3, "blank.csv", 0, [], []) in profiles
    assert not any(
        "bit_rot" in row.file_path or row.member_name == "notes.CSV" for row in profiles
    )


@pytest.fixture
def landing_dir(tmp_path):
    root_dir = tmp_path / "landing zone"
    for path, content in CONTENTS.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)


def test_stream_ingests_from_landing_directory(spark, landing_dir, tmp_path):
    for _ in range(2):
        ingest_log_df = stream_archive_ingest(
            spark, landing_dir, batches=1, output_dir=tmp_path / "out"
        )
    expected = [
        (path, FILES[path][1]) for path in FILES if fnmatchcase(path, "sales/*.zip")
    ]
    assert ("sales/a/empty.zip", "empty") in expected
    assert_rows_equal(
        ingest_log_df.dropna(subset="modified_at").select("file_path", "status"),
        expected,
    )
    assert_rows_equal(Warehouse(spark, tmp_path / "out").read(LANDED_SALES), ALL_SALES)


def test_corruption_at_end_of_archive_discards_all_its_records(spark, tmp_path):
    text = ",".join(SALE_HEADERS) + "\n" + "ELM,1,2,3,4,5,6,7\n" * 300_000
    valid_zip = build_zip(
        {"sales.csv": text + "last", "notes.txt": "note"}, zipfile.ZIP_STORED
    )
    # Corrupt the target member's last record in one archive and an unrelated member in the other.
    tails = [b"lastPK", b"notePK"]
    corrupt_zips = {
        f"sales/a/{i}.zip": valid_zip.replace(tail, b"XXXXPK")
        for i, tail in enumerate(tails)
    }
    data_dir = write_tables(
        tmp_path, landed_files=landed({"sales/a/sound.zip": valid_zip, **corrupt_zips})
    )
    counts_df = ingest.zip_csv_scan(spark, data_dir).groupBy("file_path").count()
    assert_rows_equal(counts_df, [("sales/a/sound.zip", 300_001)])


def test_verification_skips_already_decompressed_members():
    content = build_zip({"wanted.csv": "a,b\n" * 50_000, "other.txt": "x"})
    archive = VerifyingArchive(io.BytesIO(content))
    archive.read(archive.getinfo("wanted.csv"))
    with patch.object(archive, "open", wraps=archive.open) as open_spy:
        archive.verify_rest()
    assert [call.args[0].filename for call in open_spy.call_args_list] == ["other.txt"]


def test_landing_validation_reports_statuses_and_rejected_files(
    spark, landing_dir, tmp_path
):
    statuses_df = ingest.landing_validation(
        spark, landing_dir, output_dir=tmp_path / "out"
    )
    expected = [
        (path, path.split("/")[0], len(data), status)
        for path, (data, status) in FILES.items()
    ]
    assert_rows_equal(statuses_df, expected)
    rejected_df = Warehouse(spark, tmp_path / "out").read(ingest.REJECTED_FILES)
    assert_rows_equal(rejected_df, [row for row in expected if row[-1] != "ok"])


def test_rejects_directory_without_landed_files(spark, tmp_path):
    with pytest.raises(InputError, match="landed_files"):
        ingest.archive_catalog(spark, str(tmp_path))


def test_stream_ingests_each_path_once(spark, tmp_path):
    rows = landed(CONTENTS)
    table_dir = tmp_path / "landed_files.parquet"
    write_rows(table_dir / "first.parquet", tables.LANDED_FILES, rows[:1])
    stream_archive_ingest(spark, str(tmp_path), output_dir=tmp_path / "out")
    write_rows(table_dir / "second.parquet", tables.LANDED_FILES, rows)
    ingest_log_df = stream_archive_ingest(
        spark, str(tmp_path), output_dir=tmp_path / "out"
    )

    paths = list(FILES)
    with_records = [
        (path, LANDED_AT, "ok", 3, 2, date(2026, 1, 2)) for path in paths[:2]
    ]
    without_records = [
        (path, LANDED_AT, FILES[path][1], 0, 0, None) for path in paths[2:8]
    ]
    assert_rows_equal(ingest_log_df, with_records + without_records)
    assert_rows_equal(Warehouse(spark, tmp_path / "out").read(LANDED_SALES), ALL_SALES)


def test_archive_rebuild_matches_facts_from_source_tables(spark, awkward_dir, tmp_path):
    def read_rows(name):
        return pq.read_table(Path(awkward_dir) / f"{name}.parquet").to_pylist()

    def to_csv(records, headers):
        return build_csv(
            headers, ([row[column_name(h)] for h in headers] for row in records)
        )

    def to_shapefile_zip(records):
        bboxes = ([row[edge] for edge in BBOX_EDGES] for row in records)
        values = (
            [row[name.lower()] for name in BOUNDARY_ATTRIBUTES] for row in records
        )
        shapes = [
            (attributes, None if None in bbox else bbox)
            for attributes, bbox in zip(values, bboxes)
        ]
        return build_zip(build_shapefile("sal", BOUNDARY_ATTRIBUTES, shapes))

    # dBASE fields lose leading and trailing spaces, and CSV cannot distinguish an empty name from null.
    crime = [
        {**row, "suburb": row["suburb"] or None} for row in read_rows("crime_counts")
    ]
    boundaries = read_rows("suburb_boundaries")
    boundaries = [
        {**row, "sal_name21": row["sal_name21"].strip(" ")} for row in boundaries
    ]
    outdated = [{**row, "sal_name21": "Outdated"} for row in boundaries]
    unnamed = [{**row, "sal_name21": None} for row in boundaries]
    sales = read_rows("property_sales")
    census = {name: read_rows(name) for name in ("census_g01", "census_g02")}
    census_members = {
        f"x_{table}_NSW_SAL.csv": to_csv(records, ["SAL_CODE_2021", *headers])
        for (table, headers), records in zip(CENSUS_HEADERS.items(), census.values())
    }
    files = {
        "boundaries/a/1.zip": to_shapefile_zip(outdated),
        "boundaries/b/1.zip": to_shapefile_zip(outdated + boundaries + unnamed),
        "census/a/1.zip": build_zip(
            {"x_G01_NSW_SAL.csv": "SAL_CODE_2021,Tot_P_P\nSAL95,777\n"}
        ),
        "census/a/2.zip": build_zip(census_members),
    }
    for part in range(2):
        files[f"sales/{part}/1.zip"] = build_zip(
            {"s.csv": to_csv(sales[part::2], SALE_HEADERS)}
        )
        headers = [name.title() for name in WIDE_CRIME.columns]
        files[f"crime/{part}/1.zip"] = build_zip(
            {"c.csv": to_csv(crime[part::2], headers)}
        )
    input_dir = write_tables(
        tmp_path,
        landed_files=landed(files),
        suburb_boundaries=boundaries,
        property_sales=sales,
        crime_counts=crime,
        **census,
    )
    assert_matches_sql(
        ingest.archive_rebuild(spark, input_dir), "fact_metrics", input_dir
    )


def test_sample_sales_scan_matches_standard_library(spark):
    input_dir, expected = sample_dir("sf0.1"), []
    for file in pq.read_table(Path(input_dir) / "landed_files.parquet").to_pylist():
        path, content = file["file_path"], io.BytesIO(file["content"])
        if not (fnmatchcase(path, "sales/*.zip") and zipfile.is_zipfile(content)):
            continue
        archive = zipfile.ZipFile(content)
        for member in [name for name in archive.namelist() if name.endswith(".csv")][
            :1
        ]:
            text = archive.read(member).decode("utf-8-sig", "replace")
            reader = csv.DictReader(io.StringIO(text, newline=""))
            if set(SALE_HEADERS) <= set(reader.fieldnames):
                expected += [
                    (
                        path,
                        row_number,
                        *(record[header] or None for header in SALE_HEADERS),
                    )
                    for row_number, record in enumerate(reader, 1)
                ]
    assert expected
    assert_rows_equal(ingest.zip_csv_scan(spark, input_dir), expected)
