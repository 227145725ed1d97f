"""Tests for incremental and streaming jobs: failure recovery, idempotency and late data."""

import random
import shutil
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from areascore import Buyer, Settings
from areascore.jobs import discover_jobs
from areascore.plans import build, incremental
from areascore.runtime.limits import (
    MAX_BATCH_BYTES,
    MAX_FILE_ROWS,
    MAX_GROUP_ROWS,
    SMALL_INPUT_BYTES,
)
from areascore.runtime.session import session_settings
from areascore.sources import tables
from areascore.sources.inputs import InputError
from areascore.sources.warehouse import Warehouse
from areascore.streaming.jobs import (
    stream_sale_dedup,
    stream_sale_revisions,
    stream_shortlist_refresh,
)
from areascore.streaming.runner import run_stream, stream_input
from areascore.streaming.tables import (
    PRICE_HISTORY,
    PRICE_QUOTES,
    RECEIVED_SALES,
    SALES_FEED,
)
from areascore.streaming.updates import build_price_history
from tests.datasets import make_boundary, make_sale, write_rows, write_tables
from tests.faults import stopping_at_write
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_local_df,
    sample_dir,
)


@pytest.mark.parametrize(
    ("name", "write", "committed"),
    [
        ("sales_upsert", 6, False),
        ("price_growth_refresh", 6, True),
        ("stream_sales_staging", 3, True),
        ("stream_sale_dedup", 3, False),
        ("stream_monthly_activity", 3, True),
        ("stream_sale_revisions", 4, True),
        ("stream_shortlist_refresh", 9, False),
    ],
)
def test_interrupted_job_recovers_on_rerun(
    spark, awkward_dir, tmp_path, name, write, committed
):
    job = discover_jobs()[name]
    with stopping_at_write(write, committed):
        job(spark, awkward_dir, output_dir=tmp_path)
    assert_matches_sql(job(spark, awkward_dir, output_dir=tmp_path), name, awkward_dir)
    if job is stream_shortlist_refresh:
        received = Warehouse(spark, tmp_path).read(RECEIVED_SALES)
        assert_matches_sql(received, "sales_staging", awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a sales input file and runs a job incrementally."""
    file_ids = count()

    def write_and_run(job, *records):
        file = tmp_path / "property_sales.parquet" / f"{next(file_ids)}.parquet"
        write_rows(file, tables.PROPERTY_SALES, records)
        return job(spark, str(tmp_path), output_dir=tmp_path / "out")

    return write_and_run


def day(day_of_month):
    return datetime(2026, 3, day_of_month)


def make_downloaded_sale(download_day, price, **overrides):
    return make_sale("ELM", price, download_date_time=day(download_day), **overrides)


def test_late_record_splits_or_merges_versions(deliver):
    def update_history(*records):
        return deliver(stream_sale_revisions, *records).drop(
            "dealing_number", "property_id"
        )

    assert_rows_equal(
        update_history(make_downloaded_sale(1, 5000), make_downloaded_sale(9, 5000)), []
    )
    split_versions = [
        (1, 5000, day(1), day(5), None),
        (2, 4000, day(5), day(9), -1000),
        (3, 5000, day(9), None, 1000),
    ]
    assert_rows_equal(update_history(make_downloaded_sale(5, 4000)), split_versions)
    assert_rows_equal(update_history(make_downloaded_sale(5, 5000)), [])


def test_price_history_is_unchanged_when_group_exceeds_row_limit(spark):
    rng = random.Random(2)
    timestamps = [day(1) + timedelta(microseconds=step) for step in range(150)]
    rows = [
        ("D", rng.choice([1, 1, n]), rng.choice(timestamps), rng.randrange(3))
        for n in range(300)
    ]
    quotes = create_local_df(spark, rows * 2, PRICE_QUOTES.ddl)
    expected = PRICE_HISTORY.conform(build_price_history(quotes, quotes)).collect()
    with session_settings(spark, {MAX_GROUP_ROWS.setting: "20"}):
        assert_rows_equal(
            PRICE_HISTORY.conform(build_price_history(quotes, quotes)), expected
        )


def test_dedup_state_and_settings_persist_across_runs(deliver):
    deliver(
        stream_sale_dedup,
        make_downloaded_sale(1, "5000"),
        make_downloaded_sale(1, "5000"),
    )
    versions = deliver(
        stream_sale_dedup,
        make_downloaded_sale(9, "5000.0"),
        make_downloaded_sale(9, "6000"),
    )
    assert_rows_equal(versions.select("price"), [(5000,), (6000,)])
    with pytest.raises(InputError, match="other settings"):
        deliver(partial(stream_sale_dedup, settings=Settings(min_price=5500)))


def test_upsert_handles_same_year_and_out_of_order_batches(spark, deliver, tmp_path):
    deliver(
        incremental.sales_upsert,
        make_downloaded_sale(2, "5000"),
        make_downloaded_sale(2, "1", property_id=None),
    )
    current = deliver(
        incremental.sales_upsert,
        make_downloaded_sale(9, "10"),
        make_downloaded_sale(9, "9"),
        make_downloaded_sale(9, None),
    )
    columns = "purchase_price", "download_date_time", "first_seen"
    assert_rows_equal(current.select(*columns), [("9", day(9), day(2))])

    warehouse = Warehouse(spark, tmp_path / "out")
    assert_rows_equal(
        warehouse.read(incremental.KEYLESS_SALES).select("purchase_price"), [("1",)]
    )
    raw = spark.read.parquet(f"{tmp_path}/property_sales.parquet")
    stale_sales = raw.filter("purchase_price = '5000'")
    incremental.upsert_sales(warehouse, stale_sales, "sent-again")
    assert_rows_equal(
        incremental.sales_upsert(spark, str(tmp_path), output_dir=warehouse.root),
        current,
    )


@pytest.fixture
def thirds(tmp_path):
    """Copy the sample boundaries and return a function that writes a third of the sample sales."""
    sample_path = Path(sample_dir("sf0.001"))
    shutil.copy(sample_path / "suburb_boundaries.parquet", tmp_path)
    sales = pq.read_table(sample_path / "property_sales.parquet")
    (sales_dir := tmp_path / "property_sales.parquet").mkdir()

    def write_part(part_index):
        rows = sales.take(list(range(part_index, len(sales), 3)))
        pq.write_table(rows, sales_dir / f"part [{part_index}].parquet")

    return write_part


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_upsert_is_independent_of_file_order(spark, tmp_path, thirds, order):
    run = partial(
        incremental.sales_upsert, spark, str(tmp_path), output_dir=tmp_path / "out"
    )
    thirds(order[0])
    run()
    thirds(order[1])
    with stopping_at_write(4, committed=True):
        run()
    thirds(order[2])
    assert_matches_sql(run(), "sales_upsert", sample_dir("sf0.001"))
    raw = spark.read.parquet(str(tmp_path / "property_sales.parquet"))
    keyless = Warehouse(spark, tmp_path / "out").read(incremental.KEYLESS_SALES)
    assert_rows_equal(
        keyless, raw.filter("dealing_number IS NULL OR property_id IS NULL")
    )


@pytest.mark.parametrize(
    ("order", "after_build"), [((0, 1, 2), False), ((2, 1, 0), True)]
)
def test_refresh_is_independent_of_file_order(
    spark, tmp_path, thirds, order, after_build
):
    data_dir = str(tmp_path)
    output_dir = tmp_path / "out"
    run = partial(
        incremental.price_growth_refresh, spark, data_dir, output_dir=output_dir
    )
    thirds(order[0])
    if after_build:
        build.sales_staging(spark, data_dir, output_dir=output_dir)
    else:
        run()
    thirds(order[1])
    with stopping_at_write(3, committed=True):
        run()
    thirds(order[2])
    refreshed = run(delivery_from=date(2026, 5, 1))
    assert_matches_sql(refreshed.drop("change"), "price_growth", sample_dir("sf0.001"))
    staged_sales = Warehouse(spark, output_dir).read(tables.STAGED_SALES)
    assert_matches_sql(staged_sales, "sales_staging", sample_dir("sf0.001"))


@pytest.fixture
def staged(spark):
    """Return a factory that builds current-window staged sales from (suburb, price) pairs."""

    def make_staged_sales(*pairs):
        rows = [
            (suburb, "", "", "", datetime(2026, 1, 1), price, "")
            for suburb, price in pairs
        ]
        return create_local_df(spark, rows, tables.STAGED_SALES.ddl)

    return make_staged_sales


def test_median_state_scales_with_distinct_prices_not_sale_count(
    spark, tmp_path, staged
):
    warehouse = Warehouse(spark, tmp_path)
    for batch_id in ("one", "two"):
        incremental.update_price_counts(
            warehouse, staged(*[("a", 1000)] * 50), batch_id, Settings()
        )
    assert spark.read.parquet(warehouse.path(tables.PRICE_COUNTS)).count() == 1
    price_stats = incremental.update_price_counts(
        warehouse, staged(*[("a", 4000)] * 100), "three", Settings()
    )
    assert_rows_equal(price_stats, [("a", 2500.0, 200, None, None)])


def test_single_suburb_refresh_skips_unrelated_files(spark, tmp_path, staged):
    warehouse = Warehouse(spark, tmp_path)
    with session_settings(
        spark, {SMALL_INPUT_BYTES.setting: "0", MAX_FILE_ROWS.setting: "2"}
    ):
        first_batch = staged(*((suburb, 1000) for suburb in "abcdef"))
        incremental.refresh_prices(warehouse, first_batch, "one", Settings())
    files = list(tmp_path.glob("price_counts/*.parquet"))
    unrelated_files = [
        f for f in files if "a" not in pq.read_table(f)["suburb_id"].to_pylist()
    ]
    assert unrelated_files
    for file in unrelated_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")
    incremental.refresh_prices(warehouse, staged(("a", 3000)), "two", Settings())
    prices = warehouse.read(tables.STAGED_PRICES).select(
        "suburb_id", "median_sale_price_12m"
    )
    assert_rows_equal(prices, [("a", 2000), *((suburb, 1000) for suburb in "bcdef")])


@pytest.mark.parametrize("job", [incremental.sales_upsert, stream_sale_dedup])
def test_rejects_single_file_input_modified_after_load(spark, tmp_path, job):
    file = tmp_path / "property_sales.parquet"
    write_rows(file, tables.PROPERTY_SALES, [make_downloaded_sale(1, 5000)])
    job(spark, str(tmp_path), output_dir=tmp_path / "out")
    write_rows(
        file,
        tables.PROPERTY_SALES,
        [make_downloaded_sale(1, 5000), make_downloaded_sale(2, 6000)],
    )
    with pytest.raises(InputError, match="changed after it was loaded"):
        job(spark, str(tmp_path), output_dir=tmp_path / "out")


def test_buyer_change_refreshes_shortlist_without_new_sales(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[make_boundary("1", "Elm")],
        property_sales=[make_sale("ELM", 900_000)],
        census_g01=[{"sal_code_2021": "SAL1", "tot_p_p": 900}],
    )
    run = partial(
        stream_shortlist_refresh, spark, data_dir, output_dir=tmp_path / "out"
    )
    assert run().count() == 1
    assert run(buyer=Buyer(budget=800_000)).count() == 0


def test_micro_batch_respects_byte_limit(spark, tmp_path):
    for file_id in range(4):
        file = tmp_path / "property_sales.parquet" / f"{file_id}.parquet"
        write_rows(file, tables.PROPERTY_SALES, [make_downloaded_sale(1, 5000)])
    warehouse = Warehouse(spark, tmp_path / "out")
    batch_sizes = []
    with session_settings(
        spark, {MAX_BATCH_BYTES.setting: str(2 * file.stat().st_size)}
    ):
        stream = stream_input(warehouse, str(tmp_path), SALES_FEED, batches=1)
    run_stream(
        stream,
        warehouse,
        "sizes",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [2, 2]
