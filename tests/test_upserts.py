"""Tests for upserts whose keys span all files of the target table."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from areascore.plans.incremental import CURRENT_SALES, upsert_sales
from areascore.runtime.limits import (
    MAX_BROADCAST_BYTES,
    MAX_FILE_ROWS,
    SMALL_INPUT_BYTES,
)
from areascore.runtime.session import session_settings
from areascore.sources.tables import PROPERTY_SALES
from areascore.sources.warehouse import Warehouse
from tests.datasets import make_sale
from tests.support import assert_rows_equal, create_local_df
from tests.task_metrics import task_rows


# If the batch has too many keys to broadcast, one hash per existing key is shuffled.
@pytest.mark.parametrize(("broadcast_bytes", "most_rows"), [(2**20, 400), (1000, 4400)])
def test_upsert_does_not_shuffle_unchanged_sales(
    spark, tmp_path, broadcast_bytes, most_rows
):
    warehouse = Warehouse(spark, tmp_path / "out")
    old_ts = datetime(2026, 1, 1)
    new_ts = datetime(2026, 2, 1)

    def upsert_batch(sale_ids, download_ts):
        sales = (
            make_sale("ELM", dealing_number=f"D{n:05}", download_date_time=download_ts)
            for n in sale_ids
        )
        rows = [tuple(map(sale.get, PROPERTY_SALES.columns)) for sale in sales]
        upsert_sales(
            warehouse,
            create_local_df(spark, rows, PROPERTY_SALES.ddl),
            str(download_ts),
        )

    existing_ids = range(0, 8000, 2)
    updated_ids = range(0, 8000, 400)
    inserted_ids = range(1, 8000, 400)
    limits = {
        SMALL_INPUT_BYTES: 0,
        MAX_FILE_ROWS: 500,
        MAX_BROADCAST_BYTES: broadcast_bytes,
    }
    with session_settings(
        spark, {limit.setting: str(value) for limit, value in limits.items()}
    ):
        upsert_batch(existing_ids, old_ts)
        with task_rows(spark, tmp_path) as tasks:
            upsert_batch([*updated_ids, *inserted_ids], new_ts)

    expected_timestamps = dict.fromkeys(existing_ids, (old_ts, old_ts)) | dict.fromkeys(
        updated_ids, (new_ts, old_ts)
    )
    expected_timestamps |= dict.fromkeys(inserted_ids, (new_ts, new_ts))
    current_sales = pq.read_table(warehouse.path(CURRENT_SALES))
    actual = current_sales.select(
        ["dealing_number", "download_date_time", "first_seen"]
    )
    assert_rows_equal(
        actual,
        [(f"D{n:05}", *timestamps) for n, timestamps in expected_timestamps.items()],
    )
    assert sum(task.shuffled for task in tasks) < most_rows
