"""Sale corrections, checked after each batch as external readers see them at the fixed paths."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from areascore import Settings
from areascore.plans.corrections import (
    RECORD,
    CorrectedBuild,
    correction_propagation,
    follow_corrections,
)
from areascore.runtime.limits import MAX_FILE_ROWS, SMALL_INPUT_BYTES
from areascore.runtime.session import session_settings
from areascore.sources.inputs import InputError
from areascore.sources.tables import PROPERTY_SALES
from tests.datasets import make_boundary, make_sale, write_rows, write_tables
from tests.support import assert_rows_equal, create_local_df
from tests.task_metrics import task_rows

SUBURBS = [make_boundary("1", "Elm"), make_boundary("2", "Oak", -33.5)]


def record(dealing_number, locality, price, month, **overrides):
    downloaded_at = datetime(2026, month, 1)
    return make_sale(
        locality,
        price,
        dealing_number=dealing_number,
        download_date_time=downloaded_at,
        **overrides,
    )


@pytest.fixture(scope="module")
def without_sales(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("inputs"), suburb_boundaries=SUBURBS
    )
    return CorrectedBuild(
        spark, data_dir, tmp_path_factory.mktemp("built")
    ).warehouse.root


@pytest.fixture
def root(without_sales, tmp_path):
    return shutil.copytree(without_sales, tmp_path / "copy", symlinks=True)


@pytest.fixture
def deliver(spark, root):
    """Apply a batch without any input tables, and return the staged sales and the medians."""

    def apply_batch(batch_name, *records):
        rows = [tuple(map(sale.get, RECORD.columns)) for sale in records]
        build = CorrectedBuild(spark, "no inputs here", root, single_file=True)
        build.apply(create_local_df(spark, rows, RECORD.ddl), batch_name)
        medians = get_suburb_values(pq.read_table(root / "stg_sales_agg"))
        assert get_suburb_values(pq.read_table(root / "fact_suburb_metrics")) == medians
        assert (
            get_suburb_values(csv.read_csv(root / "scores_csv" / "scores.csv"))
            == medians
        )
        return get_suburb_values(pq.read_table(root / "stg_vg_sales"), "price"), medians

    def get_suburb_values(table, column="median_sale_price_12m"):
        return sorted((int(row["suburb_id"]), row[column]) for row in table.to_pylist())

    return apply_batch


def test_corrections_reprice_move_and_withdraw_sales(deliver):
    null_key_sale = record(None, "ELM", 5000, 1)
    first_batch = [record("A", "ELM", 5000, 2)] * 2 + [
        record("B", "OAK", 8000, 2),
        null_key_sale,
        null_key_sale,
    ]
    assert deliver("one", *first_batch) == (
        [(1, 5000)] * 3 + [(2, 8000)],
        [(1, 5000), (2, 8000)],
    )

    second_batch = record("A", "ELM", 7000, 3), record("B", "ELM", 8000, 3)
    expected_after_update = ([(1, 5000), (1, 5000), (1, 7000), (1, 8000)], [(1, 6000)])
    assert deliver("two", *second_batch) == expected_after_update
    assert deliver("one", *first_batch) == expected_after_update

    outdated = record("A", "OAK", 9999, 1)
    withdrawn = record("B", "ELM", "POA", 4)
    expected = ([(1, 5000)] * 3 + [(1, 7000)], [(1, 5000)])
    assert deliver("three", outdated, withdrawn, null_key_sale) == expected


def test_only_sale_can_be_removed_and_reinserted(deliver):
    assert deliver("nothing") == ([], [])
    assert deliver("one", record("A", "ELM", 5000, 1)) == ([(1, 5000)], [(1, 5000)])
    assert deliver("two", record("A", "ELM", 5000, 2, nature_of_property="V")) == (
        [],
        [],
    )
    assert deliver("three", record("A", "OAK", 5000, 3, day="2022-01-01")) == (
        [(2, 5000)],
        [],
    )


def test_correction_rewrites_only_affected_files(spark, deliver, root):
    def list_data_files(table):
        return {file.name for file in (root / table).glob("**/*.parquet")}

    history = [
        record(f"D{n}", "ELM", 5000, 1, day=f"2025-07-{n}") for n in range(10, 30)
    ]
    with session_settings(
        spark, {SMALL_INPUT_BYTES.setting: "0", MAX_FILE_ROWS.setting: "4"}
    ):
        deliver("history", *history)
        files_before = {
            table: list_data_files(table)
            for table in ("stg_vg_sales", "winning_records")
        }
        staged, _ = deliver(
            "correction", record("D15", "OAK", 6000, 2, day="2025-07-15")
        )
    assert staged == [(1, 5000)] * 19 + [(2, 6000)]
    for table, original_files in files_before.items():
        assert (len(original_files), len(original_files - list_data_files(table))) == (
            5,
            1,
        )


def test_corrections_in_every_file_do_not_shuffle_the_history(spark, deliver, tmp_path):
    def make_records(sale_ids, price, month):
        contract_dates = {n: f"2025-07-{10 + n // 200}" for n in sale_ids}
        return [
            record(f"D{n:04}", "ELM", price, month, day=day, primary_purpose=f"use {n}")
            for n, day in contract_dates.items()
        ]

    limits = {SMALL_INPUT_BYTES.setting: "0", MAX_FILE_ROWS.setting: "500"}
    with session_settings(
        spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        deliver("history", *make_records(range(4000), 5000, 1))
        with task_rows(spark, tmp_path) as tasks:
            staged, _ = deliver(
                "corrections", *make_records(range(0, 4000, 200), 6000, 2)
            )
    assert staged == [(1, 5000)] * 3980 + [(1, 6000)] * 20
    assert sum(task.shuffled for task in tasks) < 2000


def test_rejects_mismatched_settings(spark, root):
    with pytest.raises(InputError, match="other settings"):
        CorrectedBuild(spark, "no inputs here", root, Settings(min_price=5))


def test_processes_new_files_incrementally(spark, root, tmp_path):
    for batch_number, price in enumerate([5000, 6000], 1):
        file = tmp_path / "property_sales.parquet" / f"{batch_number}.parquet"
        write_rows(file, PROPERTY_SALES, [record("A", "ELM", price, batch_number)])
        fact_df = follow_corrections(spark, str(tmp_path), output_dir=root)
        assert_rows_equal(
            fact_df.select("median_sale_price_12m", "n_sales_12m"), [(price, 1)]
        )
