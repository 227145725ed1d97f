"""Physical plans and storage layout for the stored sales and the stored star join."""

import re
import shutil
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from areascore import Box, Settings
from areascore.plans import build, trace
from areascore.plans.stored import StoredBuild
from areascore.runtime.limits import BUCKET_ROWS, MAX_FILE_ROWS
from areascore.runtime.session import session_settings
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    sample_dir,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the physical plans of queries run in the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    spark.range(1).collect()
    baseline_execution_id = iter_executions().next().executionId()
    plans = []
    yield plans
    latest_first = iter_executions()
    while (execution := latest_first.next()).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription())


@pytest.fixture(scope="module")
def bucketed_build(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("built") / "o'clock"
    with session_settings(spark, {BUCKET_ROWS.setting: "15"}), recorded_plans(
        spark
    ) as plans:
        build.full_rebuild(spark, awkward_dir, output_dir=root)
    return root, plans


def test_stored_star_join_has_no_exchange(spark, awkward_dir, bucketed_build):
    session = spark.newSession()
    with session_settings(session, NO_BROADCASTS):
        joined_df = build.stored_star_join(
            session, "no inputs here", output_dir=bucketed_build[0]
        )
        plan = physical_plan(joined_df)
        assert_matches_sql(joined_df, "star_join", awkward_dir)
    assert "Exchange" not in plan
    assert plan.count("SortMergeJoin") == 5 and plan.count("3 out of 3") == 6
    assert not session.catalog.listTables()


def test_single_bucket_star_join_has_no_exchange(spark):
    with session_settings(spark, NO_BROADCASTS):
        assert "Exchange" not in physical_plan(
            build.stored_star_join(spark, sample_dir("sf0.001"))
        )


def test_star_join_uses_independently_rebuilt_dimension(
    spark, awkward_dir, bucketed_build, tmp_path
):
    root = shutil.copytree(bucketed_build[0], tmp_path / "copy", symlinks=True)
    small_box_settings = Settings(box=Box(-33.9, -33.8, 151.1, 151.3))
    suburbs_df = build.area_dimension(
        spark, awkward_dir, settings=small_box_settings, output_dir=root
    )
    joined_df = build.stored_star_join(spark, "no inputs here", output_dir=root)
    assert_rows_equal(
        joined_df.select("suburb_id").distinct(), suburbs_df.select("suburb_id")
    )


def test_build_parses_sales_once_and_row_counts_need_no_rescan(
    spark, awkward_dir, bucketed_build
):
    root, plans = bucketed_build
    assert sum("purchase_price" in plan for plan in plans) == 1
    row_counts_df = trace.stage_row_counts(spark, "no inputs here", output_dir=root)
    assert all("/build_steps/" in file for file in row_counts_df.inputFiles())
    assert_matches_sql(row_counts_df, "stage_row_counts", awkward_dir)
    assert_rows_equal(pq.read_table(root / "build_steps"), row_counts_df)


def test_staging_writes_bounded_files_partitioned_by_year_without_shuffle(
    spark, tmp_path
):
    with session_settings(spark, {MAX_FILE_ROWS.setting: "500"}), recorded_plans(
        spark
    ) as plans:
        staged_df = build.sales_staging(
            spark, sample_dir("sf0.01"), output_dir=tmp_path
        )
    (write_plan,) = (plan for plan in plans if "WriteFiles" in plan)
    assert "BroadcastHashJoin" in write_plan and not re.search(
        r"\bExchange", write_plan
    )
    assert_matches_sql(staged_df, "sales_staging", sample_dir("sf0.01"))

    for file in (tmp_path / "stg_vg_sales").glob("*/*.parquet"):
        dates = pq.read_table(file)["contract_date"].to_pylist()
        assert len(dates) <= 500 and dates == sorted(dates)
        if dates[0].year < 2025:
            # Corrupt the file so that the read fails unless its partition is pruned.
            file.write_bytes(b"not Parquet")
    current_sales_df = StoredBuild(spark, tmp_path).staged_sales(
        Settings().current_window
    )
    assert_matches_sql(current_sales_df, "current_window_sales", sample_dir("sf0.01"))
