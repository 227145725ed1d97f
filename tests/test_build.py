"""Tests for the warehouse build and buyer dashboard, using a dataset small enough to verify by hand."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from areascore import Anchor, Box, Buyer, Settings, Weights, cli
from areascore.jobs import discover_jobs
from areascore.plans import build, dashboard, geography, trace
from areascore.plans.builder import STAGES
from areascore.plans.study import Study
from areascore.runtime.session import session_settings
from areascore.sources import tables
from areascore.sources.inputs import InputError
from areascore.sources.warehouse import Warehouse
from areascore.stages import scoring
from tests.datasets import MONTHS, make_boundary, make_sale, write_rows, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    sample_dir,
)

# The suburbs are evenly spaced due south of the anchor, and clipping is disabled.
SETTINGS = Settings(anchor=Anchor("work", -33.5, 151.0), clip=(0.0, 1.0))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    names = ["Near", "Middle", "Far", "Unsold", "Empty"]
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        suburb_boundaries=[
            make_boundary(str(n), name, -33.5 - n / 8) for n, name in enumerate(names)
        ]
        + [make_boundary("9", "Shapeless", lat_min=None)],
        property_sales=[
            make_sale("NEAR", 2_400_000),
            make_sale("MIDDLE", 1_200_000),
            make_sale("FAR", "POA"),
        ]
        + [make_sale("FAR", 600_000), make_sale("FAR", 300_000, "2021-05-17")] * 3
        + [
            make_sale("UNSOLD", 500_000, "2019-01-01"),
            make_sale("FAR", 700_000, "10/01/2026"),
        ],
        census_g01=[{"sal_code_2021": f"SAL{n}", "tot_p_p": 2000} for n in range(4)],
        crime_counts=[{"suburb": "Far", **dict.fromkeys(MONTHS, 1)}],
    )


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """Return a warehouse whose build was stopped after the third stage and then resumed."""
    output_dir = tmp_path_factory.mktemp("built")
    for stages in (STAGES[:3], STAGES[2:]):
        build.full_rebuild(
            spark, data_dir, settings=SETTINGS, output_dir=output_dir, stages=stages
        )
    return Warehouse(spark, output_dir)


def test_scores_are_normalized_before_dropping_unpriced_suburbs(built):
    columns = (
        "suburb_name",
        "affordability_norm",
        "commute_norm",
        "crime_per_1000",
        "growth_raw",
    )
    expected = [
        ("Near", 0, 100, None, None),
        ("Middle", 100 / 3, 75, None, None),
        ("Far", 100, 50, 6, 2**0.2 - 1),
    ]
    assert_rows_equal(built.read(tables.FACT).select(*columns), expected)


def test_suburb_dimension_is_written_sorted_by_name(built):
    (table_dir,) = built.locations(tables.DIM_SUBURB)
    names = pq.read_table(table_dir)["suburb_name"].to_pylist()
    assert names == ["Empty", "Far", "Middle", "Near", "Unsold"]


@pytest.mark.parametrize(
    ("buyer", "expected"),
    [
        (Buyer(Weights(0, 1, 0, 0)), [(1, 2, "Middle", 75), (2, 3, "Far", 50)]),
        (Buyer(Weights(0, 7, 0, 0)), [(1, 2, "Middle", 75), (2, 3, "Far", 50)]),
        (Buyer(Weights(0, 0, 0, 0)), [(1, 1, "Far", 0), (2, 1, "Middle", 0)]),
        (
            Buyer(Weights(0, 1, 0, 0), under_budget_only=False),
            [(1, 1, "Near", 100), (2, 2, "Middle", 75), (3, 3, "Far", 50)],
        ),
        (Buyer(min_pop=2001), []),
    ],
)
def test_shortlist_reranks_from_export_without_source_tables(
    spark, built, buyer, expected
):
    shortlist_df = dashboard.ranked_shortlist(
        spark, "no inputs here", buyer=buyer, output_dir=built.root
    )
    assert_rows_equal(
        shortlist_df.select("position", "rank", "suburb_name", "composite"), expected
    )


def test_summary_metrics_with_no_eligible_suburbs(built):
    metrics_df = scoring.compute_summary_metrics(
        built.read(tables.FACT), Buyer(budget=1)
    )
    assert_rows_equal(metrics_df, [(0, None, None, None, None)])


def test_score_by_name_returns_null_for_zero_weights(built):
    scored_df = scoring.score_by_name(built.read(tables.FACT), Weights(0, 0, 0, 0))
    assert_rows_equal(scored_df.select("composite"), [(None,)] * 3)


def test_rebuild_is_idempotent_and_reports_row_counts(spark, data_dir, built, reported):
    rows_before = built.read(tables.FACT).collect()
    totals_df = build.full_rebuild(
        spark, data_dir, settings=SETTINGS, output_dir=built.root
    )
    assert_rows_equal(built.read(tables.FACT), rows_before)
    assert ("stg_vg_sales", 8, 3, 6_300_000) in totals_df.collect()

    (dim_metrics,) = reported("dim_suburb")
    assert (
        dim_metrics["n_without_shape"],
        dim_metrics["n_stored"],
        len(dim_metrics["preview"]),
    ) == (1, 5, 5)
    assert reported("stg_vg_sales") == [{"n_raw": 11, "n_valid": 9, "n_stored": 8}]
    assert reported("stg_census_g01") == [{"n_read": 4, "n_stored": 4}]
    assert reported("stg_crime") == [
        {"first_month": "jan_2025", "last_month": "dec_2025"}
    ]
    assert reported("fact_suburb_metrics")[0]["n_dropped_unpriced"] == 2


def test_reports_all_missing_inputs_before_writing(spark, tmp_path):
    incomplete_table = tables.PROPERTY_SALES.without("purchase_price")
    write_rows(tmp_path / "property_sales.parquet", incomplete_table, [])
    with pytest.raises(
        InputError, match="suburb_boundaries is missing.*lacks purchase_price"
    ):
        build.full_rebuild(spark, str(tmp_path), output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("fact_metrics", "purchase_price"),
        ("sales_staging", "primary_purpose"),
        ("sales_upsert", "dealing_number"),
        ("stream_sale_dedup", "property_id"),
        ("comparable_sales", "strata_lot_number"),
        ("fixed_path_republish", "download_date_time"),
    ],
)
def test_missing_column_fails_job_and_preserves_existing_output(
    spark, built, tmp_path, job, column
):
    input_dir = write_tables(tmp_path)
    write_rows(
        tmp_path / "property_sales.parquet", tables.PROPERTY_SALES.without(column), []
    )
    run_job = discover_jobs()[job]
    options = (
        {"output_dir": built.root} if "output_dir" in run_job.__kwdefaults__ else {}
    )
    with pytest.raises(InputError, match=f"lacks {column}"):
        run_job(spark, input_dir, **options)
    assert built.read(tables.FACT).count() == 3


def test_rejects_export_built_with_different_settings(spark, built):
    def get_shortlist(settings):
        return dashboard.ranked_shortlist(
            spark, "none", settings=settings, output_dir=built.root
        )

    assert get_shortlist(SETTINGS).count() == 2
    with pytest.raises(InputError, match="other settings"):
        get_shortlist(replace(SETTINGS, as_of=date(2025, 1, 1)))


def test_stage_row_counts_cover_all_sources_in_order(spark, data_dir):
    steps = sorted(trace.stage_row_counts(spark, data_dir, settings=SETTINGS).collect())
    assert [step[1:] for step in steps] == [
        ("boundaries_with_shape", 6, 5),
        ("boundaries_in_state", 5, 5),
        ("boundaries_in_box", 5, 5),
        ("sales_valid", 11, 9),
        ("sales_staged", 9, 8),
        ("population_in_scope", 4, 4),
        ("medians_in_scope", 0, 0),
        ("crime_named", 1, 1),
        ("crime_summed", 1, 1),
        ("crime_joined", 5, 5),
        ("crime_matched", 5, 1),
        ("crime_rated", 1, 1),
        ("commutes", 5, 5),
        ("sales_in_windows", 8, 8),
        ("prices_per_suburb", 8, 3),
        ("star_joined", 5, 5),
        ("facts_priced", 5, 3),
    ]


def test_stage_reports_missing_upstream_table(spark, data_dir, tmp_path):
    with pytest.raises(InputError, match="dim_suburb"):
        build.full_rebuild(spark, data_dir, output_dir=tmp_path, stages=["commute"])


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (Settings(date_format="dd/MM/yyyy"), [("2", 700_000)]),
        (Settings(as_of=date(2027, 1, 11)), []),
        (Settings(box=Box(-33.6, -33.5, 150, 152)), [("0", 2_400_000)]),
        (Settings(state="2"), []),
    ],
)
def test_settings_propagate_to_stages(spark, data_dir, settings, expected):
    prices_df = Study(spark, data_dir, settings).prices
    assert_rows_equal(prices_df.select("suburb_id", "median_sale_price_12m"), expected)


def test_price_scan_uses_column_pruning_and_predicate_pushdown(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(Study(spark, sample_dir("sf0.001")).prices)
    (scan,) = (line for line in plan.splitlines() if "property_sales.parquet" in line)
    pushed_filters, read_schema = scan.partition("PushedFilters")[2].split("ReadSchema")
    assert "EqualTo(nature_of_property,R)" in pushed_filters
    assert "GreaterThanOrEqual(contract_date,2025-05-17)" in pushed_filters
    assert read_schema.count(":string") == 4
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_sample_shortlist_matches_reference_sql(spark, size):
    input_dir = sample_dir(size)
    assert_matches_sql(
        dashboard.ranked_shortlist(spark, input_dir), "ranked_shortlist", input_dir
    )


class TestCommandLine:
    def test_every_job_is_documented(self):
        job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
            encoding="utf-8"
        )
        assert set(re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE)) == set(
            discover_jobs()
        )

    def test_missing_input_exits_with_error_message(
        self, spark, tmp_path, capsys, monkeypatch
    ):
        monkeypatch.setattr(cli, "get_session", lambda master: spark)
        assert cli.main(["price_growth", str(tmp_path)]) == 1
        assert "cannot read property_sales" in capsys.readouterr().err

    def test_overrides_apply_to_nested_parameters(self):
        overrides = ["settings.as_of=2024-02-29", 'anchors=[["port", -34, 151]]']
        options = cli.parse_job_options(geography.dual_anchor_commute, overrides)
        assert options["settings"] == Settings(as_of=date(2024, 2, 29))
        assert options["anchors"] == (Anchor("port", -34, 151),)

    @pytest.mark.parametrize(
        "bad", ["k", "size=3", "k=three", "buyer.weights.growth=-1", "k.x=1"]
    )
    def test_rejects_invalid_overrides(self, bad):
        with pytest.raises(SystemExit, match="2"):
            cli.main(["ranked_shortlist", "inputs", "--set", bad])

    def test_job_prints_result(self, spark, built, capsys, monkeypatch):
        monkeypatch.setattr(cli, "get_session", lambda master: spark)
        options = [
            "--output",
            built.root,
            "--set",
            "buyer.weights=[0,1,0,0]",
            "--set",
            "k=1",
        ]
        assert cli.main(["shortlist_table", "inputs", *options]) == 0
        stdout = capsys.readouterr().out
        assert "Middle" in stdout and "$1,200,000" in stdout and "Far" not in stdout
