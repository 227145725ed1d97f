"""Tests for stored builds: audits, reports, catalog queries and republishing."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from areascore import Box, Settings
from areascore.plans import build, publishing, reports
from areascore.sources import tables
from areascore.sources.inputs import InputError
from areascore.sources.score_csv import export_scores
from areascore.sources.warehouse import Warehouse
from tests.datasets import MONTHS, make_boundary, make_sale, write_tables
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write three suburbs. Elm has two crime-data spellings and a future sale; Yew has no sales."""
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        suburb_boundaries=[
            make_boundary("1", "Elm"),
            make_boundary("2", "Oak", -33.5),
            make_boundary("3", "Yew"),
        ],
        property_sales=[
            make_sale("ELM", day="2026-05-17"),
            make_sale("ELM", day="2026-05-18"),
        ]
        + [make_sale("OAK", 700_000)] * 5,
        census_g01=[{"sal_code_2021": f"SAL{n}", "tot_p_p": 2000} for n in (1, 2)],
        crime_counts=[
            {"suburb": name, **dict.fromkeys(MONTHS, 1)} for name in ("Elm", "ELM")
        ],
    )


@pytest.fixture(scope="module")
def sound_build(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    build.full_rebuild(spark, data_dir, output_dir=root)
    return root


@pytest.fixture
def warehouse(spark, sound_build, tmp_path):
    """Return a warehouse backed by a copy of the build that tests can safely modify."""
    return Warehouse(spark, shutil.copytree(sound_build, tmp_path / "copy"))


def get_audit_counts(spark, root):
    rows = publishing.stored_build_audit(
        spark, "no inputs here", output_dir=root
    ).collect()
    return {
        (row.output_name, row.check_name): (row.n_checked, row.n_flagged)
        for row in rows
    }


def test_audit_counts_for_valid_build(spark, sound_build, reported):
    findings = get_audit_counts(spark, sound_build)
    assert len(findings) == 29
    assert findings["stg_census_g02", "orphan"] == (0, 0)
    assert {check: counts for check, counts in findings.items() if counts[1]} == {
        ("stg_vg_sales", "uncovered"): (3, 1),
        ("stg_vg_sales", "future_date"): (7, 1),
        ("stg_census_g01", "uncovered"): (3, 1),
        ("stg_census_g02", "uncovered"): (3, 3),
        ("stg_crime", "repeated_id"): (4, 2),
        ("stg_crime", "unrated"): (4, 2),
        ("stg_sales_agg", "uncovered"): (3, 1),
        ("fact_suburb_metrics", "uncovered"): (3, 1),
        ("fact_suburb_metrics", "repeated_id"): (3, 2),
        ("fact_suburb_metrics", "missing_pillar"): (3, 3),
        ("scores_csv", "uncovered"): (3, 1),
        ("scores_csv", "repeated_id"): (3, 2),
    }
    assert [row["suburb_name"] for row in reported("busiest_suburbs")[0]["rows"]] == [
        "Oak"
    ]


def test_audit_detects_inconsistent_outputs(spark, warehouse):
    warehouse.replace(
        tables.DIM_SUBURB, warehouse.read(tables.DIM_SUBURB).filter("suburb_id != 2")
    )
    increased_price = F.col("price") + (F.col("suburb_id") == "1").cast("int")
    sales = warehouse.read(tables.STAGED_SALES)
    warehouse.replace(tables.STAGED_SALES, sales.withColumn("price", increased_price))
    export_scores(warehouse, warehouse.read(tables.FACT).distinct())
    findings = get_audit_counts(spark, warehouse.root)
    assert findings["stg_vg_sales", "orphan"] == (7, 5)
    assert findings["stg_sales_agg", "stale"] == (2, 1)
    assert findings["fact_suburb_metrics", "not_exported"] == (3, 1)


def test_audit_raises_on_missing_outputs_without_building(spark, data_dir, tmp_path):
    with pytest.raises(InputError, match="lacks dim_suburb.*scores_csv"):
        publishing.stored_build_audit(spark, data_dir, output_dir=tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", [*publishing.AUDIT_REPORTS, reports.column_coverage])
def test_reports_on_stored_tables_match_reference_sql(
    spark, data_dir, sound_build, job
):
    assert_matches_sql(
        job(spark, "no inputs here", output_dir=sound_build), job.__name__, data_dir
    )


def test_catalog_tables_resolve_in_new_session_and_reflect_rebuild(
    spark, data_dir, warehouse
):
    session = spark.newSession()
    catalog = publishing.named_table_catalog(
        session, "no inputs here", output_dir=warehouse.root
    )
    catalog_rows = catalog.collect()
    assert len(catalog_rows) == 61
    assert (
        "stg_vg_sales",
        "contract_date",
        5,
        "timestamp_ntz",
        7,
        0,
        3,
    ) in catalog_rows
    assert ("stg_crime", "crime_per_1000", 5, "double", 4, 2, None) in catalog_rows
    assert ("stg_census_g02", "median_age", 5, "bigint", 0, 0, 0) in catalog_rows

    query = """SELECT count(price), count(*)
                FROM dim_suburb LEFT JOIN stg_vg_sales USING (suburb_id)"""
    assert_rows_equal(session.sql(query), [(7, 8)])
    no_sales_settings = Settings(box=Box(-33.6, -33.4, 150, 152), min_price=10**7)
    build.full_rebuild(
        spark, data_dir, settings=no_sales_settings, output_dir=warehouse.root
    )
    assert_rows_equal(session.sql(query), [(0, 1)])
    result = publishing.named_table_catalog(
        spark, "", sql=query, output_dir=warehouse.root
    )
    assert_rows_equal(result, [(0, 1)])


def test_republishing_empty_input_overwrites_existing_output(
    spark, warehouse, tmp_path
):
    empty_dir = write_tables(tmp_path / "empty")
    assert publishing.fixed_path_republish(
        spark, empty_dir, output_dir=warehouse.root
    ).isEmpty()
    csv_path = Path(warehouse.root, "scores_csv", "scores.csv")
    assert csv_path.read_text().splitlines() == [",".join(tables.FACT.columns)]
