"""Every job with a reference SQL query must match that query's columns, types and rows."""

import pytest

from areascore import plain_sql
from areascore.jobs import discover_jobs
from tests.datasets import write_tables
from tests.support import assert_matches_sql, physical_plan, sample_dir

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in plain_sql.names()]
COUNTED_EVEN_IF_EMPTY = {
    "stored_build_audit": "n_checked",
    "named_table_catalog": "n_rows",
}
FAMILY_SAMPLES = {
    "price_growth",
    "composite_ranking",
    "busiest_suburbs",
    "window_prices",
    "sale_price_outliers",
    "comparable_sales",
    "crime_category_mix",
    "suburb_transit_service",
    "profile_shortlists",
    "sales_upsert",
    "correction_propagation",
    "stage_row_counts",
    "stream_monthly_activity",
}


def mark_non_samples_exhaustive(job_names):
    return [
        pytest.param(
            name, marks=[] if name in FAMILY_SAMPLES else pytest.mark.exhaustive
        )
        for name in job_names
    ]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def check(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    plan = physical_plan(result_df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
    assert_matches_sql(result_df, job_name, data_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    check(spark, name, sample_dir("sf0.01"))
