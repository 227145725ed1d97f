"""Tests for build history: publishing, pruning and rollback."""

import shutil
from datetime import date, datetime
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from areascore import Anchor, Settings, cli
from areascore.plans import build, publishing, retention, trace
from areascore.sources.history import BuildHistory
from areascore.sources.inputs import InputError
from tests.datasets import make_boundary, make_sale, write_tables
from tests.faults import run_with_injected_failure, stopping_at_write
from tests.support import assert_rows_equal

BUILDS = [
    Settings(as_of=date(2024, 6, 1)),
    Settings(
        as_of=date(2025, 6, 1), anchor=Anchor("port", -34.0, 151.0), clip=(0.1, 0.9)
    ),
    Settings(as_of=date(2026, 6, 1)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write inputs with one sale each January, using the year as the price."""
    sales = [
        make_sale("ELM", year, f"{year}-01-10", download_date_time=datetime(year, 2, 1))
        for year in (2024, 2025, 2026)
    ]
    input_dir = tmp_path_factory.mktemp("inputs")
    return write_tables(
        input_dir, suburb_boundaries=[make_boundary("1", "Elm")], property_sales=sales
    )


@pytest.fixture(scope="module")
def publish(spark, data_dir):
    return partial(
        retention.publish_build, spark, data_dir, backdated=True, single_file=True
    )


@pytest.fixture(scope="module")
def three_builds(publish, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    for settings in BUILDS:
        publish(settings=settings, output_dir=root)
    return root


@pytest.fixture
def root(three_builds, tmp_path):
    """Copy the three builds to simulate output from a previous run."""
    return shutil.copytree(three_builds, tmp_path / "copy", symlinks=True)


def read_published_year(root):
    """Read the build year directly from the published paths, failing if they disagree."""
    price_column = "median_sale_price_12m"
    (year,) = {
        max(pq.read_table(root / "stg_vg_sales")["price"].to_pylist()),
        *pq.read_table(root / "stg_sales_agg")[price_column].to_pylist(),
        *pq.read_table(root / "fact_suburb_metrics")[price_column].to_pylist(),
        *csv.read_csv(root / "scores_csv" / "scores.csv")[price_column].to_pylist(),
    }
    return year


def get_retained_years(history):
    return [(build.settings.as_of.year, build.is_current) for build in history.builds()]


def test_builds_retain_settings_and_can_roll_back_and_forward(spark, root):
    history = BuildHistory(spark, root)
    assert [build.settings for build in history.builds()] == BUILDS
    for year in (2025, 2024):
        history.roll_back()
        assert read_published_year(root) == year
    assert get_retained_years(history) == [(2024, True), (2025, False), (2026, False)]
    steps = trace.stage_row_counts(spark, "no inputs here", output_dir=root)
    assert_rows_equal(
        steps.filter("step = 'sales_staged'"), [(5, "sales_staged", 1, 1)]
    )
    history.roll_back(history.builds()[-1].number)
    assert read_published_year(root) == 2026


def test_rollback_to_pruned_build_raises_without_side_effects(spark, root):
    history = BuildHistory(spark, root)
    oldest_build_number = history.builds()[0].number
    history.prune(keep=1)
    paths_before = sorted(root.rglob("*"))
    for build_number in (oldest_build_number, None):
        with pytest.raises(InputError, match="pruned"):
            history.roll_back(build_number)
    assert sorted(root.rglob("*")) == paths_before and read_published_year(root) == 2026


def test_prune_preserves_current_build_and_files_from_previous_runs(spark, root):
    history = BuildHistory(spark, root)
    files = sorted(root.rglob("*.parquet"))
    history.roll_back(history.builds()[0].number)
    orphaned_paths = history.prune(keep=1)
    assert get_retained_years(history) == [(2024, True), (2026, False)]
    assert sorted(root.rglob("*.parquet")) == files
    for path in orphaned_paths:
        shutil.rmtree(path, ignore_errors=True)
    assert len(list(root.rglob("scores.csv"))) == 2
    assert get_retained_years(history) == [(2024, True), (2026, False)]


def test_prune_deletes_only_files_written_by_current_run(
    spark, publish, tmp_path, storage
):
    for settings in BUILDS[:2]:
        publish(settings=settings, output_dir=f"{storage}{tmp_path}")
    history = BuildHistory(spark, f"{storage}{tmp_path}")
    history.roll_back()
    assert read_published_year(tmp_path) == 2024
    history.roll_back(history.builds()[-1].number)
    notes = [
        file.with_name("_notes.txt")
        for file in tmp_path.glob("_versions/*/*/scores.csv")
    ]
    for note in notes:
        note.write_text("not written by the library")

    orphaned_paths = history.prune(keep=1)
    published_files = {file.name for file in tmp_path.glob("[a-z]*/**/*.parquet")}
    assert {file.name for file in tmp_path.rglob("*.parquet")} == published_files
    assert len(orphaned_paths) == 1 and all(note.exists() for note in notes)
    assert (
        get_retained_years(history) == [(2025, True)]
        and read_published_year(tmp_path) == 2025
    )


@pytest.mark.parametrize(
    "action", [BuildHistory.roll_back, partial(BuildHistory.prune, keep=2)]
)
def test_interrupted_rollback_or_prune_leaves_consistent_build(spark, root, action):
    history = BuildHistory(spark, root)
    latest_build_number = history.builds()[-1].number
    for failure_point in count():
        history.roll_back(latest_build_number)
        if not run_with_injected_failure(partial(action, history), failure_point):
            break
        assert (read_published_year(root), True) in get_retained_years(history)
    assert failure_point > 10


def test_failed_build_is_not_published_and_leaves_no_data_files(spark, publish, root):
    files = sorted(root.rglob("*.parquet"))
    with stopping_at_write(10, committed=True):
        publish(settings=BUILDS[0], output_dir=root)
    assert (
        read_published_year(root) == 2026 and sorted(root.rglob("*.parquet")) == files
    )


def test_rollback_after_partial_rebuild_restores_last_complete_build(
    spark, data_dir, root
):
    no_sales_settings = Settings(min_price=9999)
    build.full_rebuild(
        spark, data_dir, settings=no_sales_settings, output_dir=root, stages=["sales"]
    )
    assert len(pq.read_table(root / "stg_vg_sales")) == 0
    BuildHistory(spark, root).roll_back()
    assert read_published_year(root) == 2026


def test_single_table_jobs_contribute_to_complete_build(spark, data_dir, tmp_path):
    for job in (build.area_dimension, build.sales_staging, build.price_growth):
        job(spark, data_dir, output_dir=tmp_path)
    remaining_stages = ["census", "crime", "commute", "fact"]
    build.full_rebuild(
        spark, data_dir, output_dir=tmp_path, stages=remaining_stages, single_file=True
    )
    build.full_rebuild(spark, data_dir, output_dir=tmp_path, stages=["suburbs"])
    (history := BuildHistory(spark, tmp_path)).roll_back()
    assert (
        get_retained_years(history) == [(2026, True)]
        and read_published_year(tmp_path) == 2026
    )
    assert pq.read_table(tmp_path / "build_steps")["n_out"].null_count == 2


def test_audit_uses_as_of_date_of_stored_build(spark, root):
    BuildHistory(spark, root).roll_back()
    findings = publishing.stored_build_audit(spark, "no inputs here", output_dir=root)
    assert_rows_equal(
        findings.filter("check_name = 'stale'"), [("stg_sales_agg", "stale", 1, 0)]
    )


def test_cli_rolls_back_and_prunes(spark, root, capsys, monkeypatch, reported):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    assert cli.main(["roll_back_build", str(root)]) == 0
    assert cli.main(["prune_builds", str(root), "--set", "keep=1"]) == 0
    assert capsys.readouterr().out.count("2024-06-01") == 1 and reported(
        "safe_to_delete"
    )
    assert cli.main(["roll_back_build", str(root)]) == 1
    assert read_published_year(root) == 2025
