"""Tests for read consistency at stable paths when a publication runs, fails or is interrupted."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count
from pathlib import Path
from threading import Event
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from areascore.runtime import output_folders
from areascore.runtime.folders import HadoopFolder
from areascore.sources.inputs import InputError
from areascore.sources.tables import Table
from areascore.sources.warehouse import Warehouse
from tests.faults import run_with_injected_failure
from tests.support import NO_SYMLINK_FS_URI, assert_rows_equal

WHOLE, GROWING, EXPORT = (
    Table(name, {"n": "bigint"}) for name in ("whole", "growing", "export")
)


def write_parts(number, path):
    output_dir = Path(path.removeprefix(NO_SYMLINK_FS_URI))
    output_dir.mkdir(parents=True)
    for _ in range(2):
        pq.write_table(
            pa.table({"n": [number]}), output_dir / f"part-{number}-{uuid4()}.parquet"
        )


def write_export(number, path):
    output_dir = Path(path.removeprefix(NO_SYMLINK_FS_URI))
    output_dir.mkdir(parents=True)
    (output_dir / "scores.csv").write_text(f"{number}\n" * 50_000)


def publish(warehouse, number):
    """Overwrite WHOLE and EXPORT, and replace all files in GROWING except those from version 1."""
    incremental_dir = Path(warehouse.root.removeprefix(NO_SYMLINK_FS_URI), GROWING.name)
    with warehouse.publication():
        warehouse.publish(WHOLE, partial(write_parts, number))
        retained_files = [file.name for file in incremental_dir.glob("part-1-*")]
        warehouse.publish(
            GROWING, partial(write_parts, number), f"batch-{number}", retained_files
        )
        warehouse.publish(EXPORT, partial(write_export, number))


def read_visible_publications(root):
    """Return the publication number an external reader sees at each existing table path."""
    version_by_table = {}
    for table, retained_versions in ((WHOLE, []), (GROWING, [1, 1])):
        if (root / table.name).exists():
            versions = sorted(pq.read_table(root / table.name)["n"].to_pylist())
            assert versions == retained_versions + [versions[-1]] * 2
            version_by_table[table] = versions[-1]
    return version_by_table | {EXPORT: read_exported_publication(root)}


def read_exported_publication(root):
    text = (root / EXPORT.name / "scores.csv").read_text()
    version = int(text.partition("\n")[0])
    assert text == f"{version}\n" * 50_000
    return version


def everywhere(number):
    return dict.fromkeys([WHOLE, GROWING, EXPORT], number)


@pytest.mark.parametrize("for_good", [True, False])
def test_tables_stay_consistent_after_failure_at_any_file_operation(
    spark, tmp_path, storage, for_good
):
    warehouse = Warehouse(spark, f"{storage}{tmp_path}")
    seen_versions = set()
    publish(warehouse, 1)
    for failure_index in count():
        publish(warehouse, 2)
        assert read_visible_publications(tmp_path) == everywhere(2)
        if not run_with_injected_failure(
            partial(publish, warehouse, 3), failure_index, for_good
        ):
            break
        if storage == NO_SYMLINK_FS_URI and for_good:
            # Without symlinks, a crash can leave a directory missing until the next job starts,
            # but never partially written or with mixed versions.
            assert set(read_visible_publications(tmp_path).values()) <= {2, 3}
            warehouse.releases.repair()
        version = read_exported_publication(tmp_path)
        assert read_visible_publications(tmp_path) == everywhere(version)
        assert warehouse.last_batch(GROWING, "batch-") == str(version)
        seen_versions.add(version)
    assert seen_versions == {2, 3} and read_visible_publications(
        tmp_path
    ) == everywhere(3)


def test_first_publication_is_atomic(spark, tmp_path):
    for failure_index in count():
        root = tmp_path / str(failure_index)
        if not run_with_injected_failure(
            partial(publish, Warehouse(spark, root), 1), failure_index
        ):
            break
        assert not any(
            (root / table.name).exists() for table in (WHOLE, GROWING, EXPORT)
        )
    assert read_exported_publication(root) == 1


def test_concurrent_reader_never_sees_missing_or_partial_export(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    stop_event = Event()
    seen_versions = []

    def poll():
        while not stop_event.is_set():
            seen_versions.append(read_exported_publication(tmp_path))

    warehouse.publish(EXPORT, partial(write_export, 0))
    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll)
        try:
            for version in range(1, 60):
                warehouse.publish(EXPORT, partial(write_export, version))
        finally:
            stop_event.set()
    poll_future.result()
    assert seen_versions == sorted(seen_versions) and len(set(seen_versions)) > 10


def test_concurrent_writes_to_different_tables_do_not_lose_updates(spark, tmp_path):
    def append_batches(table):
        for version in range(20):
            Warehouse(spark, tmp_path).publish(
                table, partial(write_parts, version), f"no-{version}"
            )

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(append_batches, (WHOLE, GROWING)))
    has_batch = Warehouse(spark, tmp_path).has_batch
    assert all(
        has_batch(table, f"no-{version}")
        for table in (WHOLE, GROWING)
        for version in range(20)
    )


def test_export_is_overwritten_in_place_without_symlinks(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, f"{NO_SYMLINK_FS_URI}{tmp_path}")
    monkeypatch.delattr(HadoopFolder, "move")
    for version in range(3):
        warehouse.publish(EXPORT, partial(write_export, version))
        assert read_exported_publication(tmp_path) == version


def test_run_retains_two_latest_versions(spark, tmp_path, storage):
    warehouse = Warehouse(spark, f"{storage}{tmp_path}")
    for version in range(1, 8):
        publish(warehouse, version)
    assert {file.name[:6] for file in tmp_path.rglob("part-*")} == {
        "part-1",
        "part-6",
        "part-7",
    }
    assert len(list(tmp_path.glob("_versions/export/*/scores.csv"))) == 2
    assert len(list(tmp_path.glob("_releases/*"))) == 2


def test_preexisting_files_are_listed_as_superseded_but_not_deleted(
    spark, tmp_path, storage
):
    external_file = tmp_path / WHOLE.name / "notes.txt"
    external_file.parent.mkdir()
    external_file.write_text("not written by the library")
    publish(Warehouse(spark, f"{storage}{tmp_path}"), 1)
    publish(Warehouse(spark, f"{storage}{tmp_path}"), 2)
    preexisting_files = {file.name for file in tmp_path.rglob("part-*")} | {
        external_file.name
    }
    output_folders._CREATED_PATHS.clear()

    warehouse = Warehouse(spark, f"{storage}{tmp_path}")
    for version in range(3, 7):
        publish(warehouse, version)
    assert preexisting_files <= {file.name for file in tmp_path.rglob("*")}
    for table in (WHOLE, GROWING, EXPORT):
        for path in (
            Path(path.removeprefix(storage)) for path in warehouse.superseded(table)
        ):
            (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert read_visible_publications(tmp_path) == everywhere(6)
    assert len(list(tmp_path.rglob("part-*"))) == 6


def test_existing_query_reads_its_snapshot_after_new_publication(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    publish(warehouse, 1)
    snapshot_df = warehouse.read(WHOLE)
    publish(warehouse, 2)
    assert_rows_equal(snapshot_df, [(1,), (1,)])


@pytest.mark.parametrize("with_links", [True, False])
def test_copied_warehouse_is_independent_of_original(spark, tmp_path, with_links):
    for version in (1, 2):
        publish(Warehouse(spark, tmp_path / "first"), version)
    copy_root = shutil.copytree(
        tmp_path / "first", tmp_path / "copy", symlinks=with_links
    )
    publish(Warehouse(spark, copy_root), 3)
    assert (
        read_visible_publications(tmp_path / "first"),
        read_visible_publications(copy_root),
    ) == (everywhere(2), everywhere(3))


def test_read_fails_when_data_file_is_missing(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    publish(warehouse, 1)
    next((tmp_path / WHOLE.name).glob("part-*")).unlink()
    with pytest.raises(InputError, match="no longer"):
        warehouse.read(WHOLE)
