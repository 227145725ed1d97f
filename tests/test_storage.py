"""Tests for warehouse tables, the CSV export and scratch storage."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from areascore.runtime import scratch
from areascore.runtime.limits import MAX_FILE_ROWS, SMALL_INPUT_BYTES
from areascore.runtime.session import session_settings
from areascore.sources.inputs import InputError
from areascore.sources.layout import find_overlapping_files
from areascore.sources.score_csv import export_scores, read_exported_scores, read_scores
from areascore.sources.tables import FACT, Table
from areascore.sources.warehouse import Warehouse
from tests.faults import measure_bytes_read
from tests.support import assert_rows_equal, create_local_df

LOG_TABLE = Table("log", {"id": "int", "note": "string"})
KEYED_TABLE = Table("keyed", LOG_TABLE.columns, key=("id",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "tables")


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_df(spark, rows, LOG_TABLE.ddl)


def test_external_readers_see_single_version_at_stable_path(spark, warehouse, notes):
    def write_then_interrupt(path):
        notes((3, "unfinished")).write.parquet(path)
        raise KeyboardInterrupt

    warehouse.replace(LOG_TABLE, notes((1, "old")))
    warehouse.replace(LOG_TABLE, notes((2, "new")))
    with pytest.raises(KeyboardInterrupt):
        warehouse.publish(LOG_TABLE, write_then_interrupt)
    assert_rows_equal(warehouse.read(LOG_TABLE), [(2, "new")])
    assert_rows_equal(spark.read.parquet(warehouse.path(LOG_TABLE)), [(2, "new")])
    assert_rows_equal(pq.read_table(warehouse.path(LOG_TABLE)), [(2, "new")])
    (superseded_dir,) = (
        path for path in warehouse.superseded(LOG_TABLE) if Path(path).is_dir()
    )
    assert_rows_equal(pq.read_table(superseded_dir), [(1, "old")])


def test_publication_is_atomic_across_tables(warehouse, notes):
    warehouse.replace(LOG_TABLE, notes((1, "old")))
    with pytest.raises(KeyboardInterrupt), warehouse.publication():
        assert_rows_equal(
            warehouse.replace(LOG_TABLE, notes((2, "lost"))), [(2, "lost")]
        )
        warehouse.add_batch(KEYED_TABLE, notes((2, "lost")), "monday")
        assert_rows_equal(pq.read_table(warehouse.path(LOG_TABLE)), [(1, "old")])
        raise KeyboardInterrupt
    assert_rows_equal(warehouse.read(LOG_TABLE), [(1, "old")])
    assert warehouse.superseded(LOG_TABLE) == [] and not warehouse.exists(KEYED_TABLE)
    assert_rows_equal(warehouse.replace(LOG_TABLE, notes((3, "new"))), [(3, "new")])


def test_write_interrupted_before_publish_is_not_visible(warehouse, notes):
    def write_then_interrupt(path):
        notes((2, "lost")).write.parquet(path)
        raise KeyboardInterrupt

    warehouse.replace(LOG_TABLE, notes((1, "kept")))
    with pytest.raises(KeyboardInterrupt):
        warehouse.publish(LOG_TABLE, write_then_interrupt, "monday")
    assert_rows_equal(warehouse.read(LOG_TABLE), [(1, "kept")])
    assert warehouse.last_batch(LOG_TABLE, "mon") is None

    for _ in range(2):
        warehouse.add_batch(LOG_TABLE, notes((2, "again")), "monday")
    assert_rows_equal(warehouse.read(LOG_TABLE), [(1, "kept"), (2, "again")])


def test_external_readers_see_latest_row_per_key_after_upserts(
    spark, either_plan, tmp_path, storage, notes
):
    warehouse = Warehouse(spark, f"{storage}{tmp_path}")
    warehouse.add_batch(KEYED_TABLE, notes((1, "a"), (1, "b"), (2, "c")), "z-first")
    warehouse.add_batch(KEYED_TABLE, notes((1, "d")), "a-second")
    assert_rows_equal(pq.read_table(tmp_path / KEYED_TABLE.name), [(1, "d"), (2, "c")])

    warehouse.add_batch(KEYED_TABLE, notes((3, "e")), "third")
    warehouse.add_batch(KEYED_TABLE, notes((1, "replayed")), "z-first")
    for actual in (
        warehouse.read(KEYED_TABLE),
        pq.read_table(tmp_path / KEYED_TABLE.name),
    ):
        assert_rows_equal(actual, [(1, "d"), (2, "c"), (3, "e")])
    warehouse.compact(KEYED_TABLE)
    assert_rows_equal(warehouse.read(KEYED_TABLE), [(1, "d"), (2, "c"), (3, "e")])


def test_bytes_read_by_small_upsert_do_not_scale_with_table_size(spark, tmp_path):
    def make_batch(n_rows, note):
        scattered_id = F.pmod(F.col("id") * 7919, 100_003).alias("id")
        return spark.range(n_rows).select(scattered_id, F.lit(note).alias("note"))

    def measure_upsert_bytes_read(n_rows):
        warehouse = Warehouse(spark, tmp_path / str(n_rows))
        warehouse.add_batch(KEYED_TABLE, make_batch(n_rows // 2, "old"), "first")
        warehouse.add_batch(KEYED_TABLE, make_batch(n_rows, "old"), "second")
        n_bytes = measure_bytes_read(
            spark,
            lambda: warehouse.add_batch(KEYED_TABLE, make_batch(3, "new"), "last"),
        )
        note_counts = Counter(
            pq.read_table(warehouse.path(KEYED_TABLE))["note"].to_pylist()
        )
        assert note_counts == {"new": 3, "old": n_rows - 3}
        return n_bytes

    with session_settings(
        spark, {SMALL_INPUT_BYTES.setting: "0", MAX_FILE_ROWS.setting: "500"}
    ):
        assert measure_upsert_bytes_read(70_000) < 1.2 * measure_upsert_bytes_read(
            7_000
        )


def test_prunes_files_by_key_range(notes):
    rng = random.Random(1)
    file_ranges = {
        f"file-{n}": [low := rng.randrange(99), low + rng.randrange(4)]
        for n in range(80)
    }
    keys = rng.sample(range(-5, 110), 25)
    expected = {
        file
        for file, (low, high) in file_ranges.items()
        if any(low <= k <= high for k in keys)
    }
    actual = find_overlapping_files(
        KEYED_TABLE, file_ranges | {"small": None}, notes(*((key, "") for key in keys))
    )
    assert actual == expected | {"small"}


def test_appends_preserve_existing_files_and_stay_idempotent_after_compaction(
    warehouse, notes
):
    table_dir = Path(warehouse.path(LOG_TABLE))
    data_files = set()
    for day in range(5):
        warehouse.add_batch(LOG_TABLE, notes((day, "n")), f"day-{day}")
        assert data_files < (data_files := set(table_dir.glob("*.parquet")))
    warehouse.compact(LOG_TABLE)
    for path in warehouse.superseded(LOG_TABLE):
        shutil.rmtree(path, ignore_errors=True)
    warehouse.add_batch(LOG_TABLE, notes((0, "replayed")), "day-0")
    assert len(list(table_dir.glob("*.parquet"))) == 1
    for actual in (warehouse.read(LOG_TABLE), pq.read_table(table_dir)):
        assert_rows_equal(actual, [(day, "n") for day in range(5)])


def test_claim_rejects_table_owned_by_another_job(warehouse, notes):
    warehouse.replace(KEYED_TABLE, notes((1, "built in one go")))
    for _ in range(2):
        warehouse.claim(LOG_TABLE, "daily", 2026)
        warehouse.add_batch(LOG_TABLE, notes((1, "a")), "monday")
    for table in (LOG_TABLE, KEYED_TABLE):
        with pytest.raises(InputError, match="another job"):
            warehouse.claim(table, "daily", 2027)


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(InputError, match="log"):
        warehouse.read(LOG_TABLE)
    assert warehouse.read_or_empty(LOG_TABLE).dtypes == list(LOG_TABLE.columns.items())


def test_batch_id_is_required_and_not_used_as_path(warehouse, notes, tmp_path):
    with pytest.raises(ValueError, match="batch"):
        warehouse.add_batch(LOG_TABLE, notes(), "")
    warehouse.add_batch(LOG_TABLE, notes(), "../elsewhere")
    assert not list(tmp_path.rglob("*elsewhere*"))


def test_csv_export_round_trip_is_lossless(spark, warehouse):
    names = [
        " padded\t",
        'a "quote", a comma',
        "two\r\nlines\n",
        "back\\",
        "#1 é",
        "",
        "NA",
        None,
    ]
    samples_by_type = {"string": "007", "double": 0.1 + 0.2, "bigint": 2**60 + 1}
    sample_row = [samples_by_type[dtype] for dtype in FACT.columns.values()]
    rows = [("007", name, *sample_row[2:]) for name in names] + [
        ("#8", "bare", *[None] * 22)
    ] * 2
    export_scores(warehouse, create_local_df(spark, [sample_row], FACT.ddl))
    export_dir = export_scores(
        warehouse, create_local_df(spark, rows, FACT.ddl), single_file=True
    )

    assert Counter(read_exported_scores(warehouse).collect()) == Counter(rows)
    (csv_path,) = Path(export_dir).glob("*.csv")
    assert csv_path == Path(warehouse.root, "scores_csv", "scores.csv")
    lines = csv_path.read_text(encoding="utf-8").splitlines()
    assert lines[0] == ",".join(FACT.columns)
    assert any(line.endswith("bare" + "," * 22) for line in lines)


def test_reads_csv_exported_by_external_tool(spark, tmp_path):
    csv_path = tmp_path / "scores.csv"
    csv_path.write_bytes(
        f"{','.join(FACT.columns)}\r\n1,Elm,,,,1234.0{',' * 18}\r\n".encode()
    )
    assert_rows_equal(
        read_scores(spark, str(csv_path)),
        [("1", "Elm", None, None, None, 1234, *[None] * 18)],
    )

    csv_path.write_text(",".join(reversed(list(FACT.columns))) + "\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_scores(spark, str(csv_path)).collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5).select(F.rand().alias("draw")))
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR) in path
        for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, materialized_df)


def test_scratch_scope_and_checkpointer_clean_up_only_their_own_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = scratch.materialize(spark.range(1))
    checkpointer = scratch.IterationCheckpointer()
    scoped_dfs = []
    with scratch.scratch_scope():
        for _ in range(2):
            with checkpointer.next():
                scoped_dfs.append(scratch.materialize(spark.range(1)))
        assert list(map(exists_on_disk, scoped_dfs)) == [False, True]
    assert list(map(exists_on_disk, [unscoped_df, *scoped_dfs])) == [True, False, False]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.areascore.unsetForThisTest")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_path(spark, "rows")
