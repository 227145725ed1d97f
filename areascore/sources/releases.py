"""Versioned snapshots of an output folder. A release pins one version of each table.

::

    <root>/<table>/                      the current version, readable by any tool
    <root>/_current/release.json         the manifest of the current release
    <root>/_releases/<number>/           manifests of the current release and retained builds
    <root>/_versions/<table>/<version>/  immutable data files

Each table supports one writer at a time; if the folder is not mounted, that limit applies to the
whole folder. Cleanup deletes only files written by this run. Files left by earlier runs are listed
for the folder's owner.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from areascore.runtime.output_folders import MountedFolder, get_output_folder
from areascore.sources.switching import (
    CURRENT,
    RECORD,
    KeyRanges,
    LinkStrategy,
    MoveStrategy,
    TableVersion,
    version_path,
)

RELEASES_DIR = "_releases"

# Writes data files to a new folder and optionally returns their key ranges.
Writer = Callable[[str], KeyRanges | None]


@dataclass(frozen=True)
class TableEntry:
    """Metadata for one table in a release.

    Attributes:
        version: The version ID, or None if the table has no files yet.
        previous: The previous version, retained for in-flight queries.
        rules: The settings used to build the table.
        owner: The job that updates the table in batches, if any.
        batches: The names of the applied batches, in order.
        figures: Counts and other metadata recorded by the job.
    """

    version: str | None = None
    previous: str | None = None
    rules: Any = None
    owner: Any = None
    batches: Sequence[str] = ()
    figures: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Release:
    """A snapshot of all tables, plus the release numbers retained as ``builds``."""

    number: int = 0
    tables: Mapping[str, TableEntry] = field(default_factory=dict)
    builds: Sequence[int] = ()

    @property
    def versions(self) -> dict[str, str | None]:
        return {table: entry.version for table, entry in self.tables.items()}


class ReleaseStore:
    """Manages the releases and table versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folder = get_output_folder(spark, root)
        self.switch = (
            LinkStrategy if isinstance(self.folder, MountedFolder) else MoveStrategy
        )(self.folder)

    def current(self) -> Release:
        return self._read(CURRENT)

    def numbered(self, number: int) -> Release:
        return self._read(_release_path(number))

    def repair(self) -> None:
        """Complete an interrupted release switch."""
        self.switch.repair(self.current().versions)

    def add_version(
        self,
        table: str,
        writer: Writer,
        base: TableVersion | None = None,
        retained_files: Iterable[str] = (),
    ) -> str:
        """Stage an unpublished version that also includes ``retained_files`` from ``base``."""
        version = uuid4().hex
        version_dir = version_path(table, version)
        try:
            ranges = writer(f"{self.folder.path}/{version_dir}") or {}
            added = {
                file: ranges.get(file)
                for file in sorted(self.folder.data_files(version_dir))
            }
            files = {file: base.files[file] for file in retained_files} | added
            # A partitioned table needs its schema-only file only while it has no partitions.
            files = {
                file: key_range for file, key_range in files.items() if "/" in file
            } or files
            self.folder.note_made(version_dir)
            for file in added.keys() - files:
                self.folder.remove_made(f"{version_dir}/{file}")
            self.switch.record(
                TableVersion(table, version, files, sorted(added.keys() & files)), base
            )
        finally:
            self.folder.note_made(version_dir)
        return version

    def publish(
        self,
        entries: Mapping[str, TableEntry],
        *,
        as_build: bool = False,
        builds: Sequence[int] | None = None,
    ) -> None:
        """Publish a release with updated ``entries``, optionally replacing the retained builds."""
        with self.folder.locked():
            previous = self.current()
            number = max(self._numbers(), default=0) + 1
            tables = dict(previous.tables)
            for table, entry in entries.items():
                active = previous.versions.get(table)
                tables[table] = (
                    entry
                    if entry.version == active
                    else replace(entry, previous=active)
                )
            retained = previous.builds if builds is None else builds
            self._switch_to(
                Release(number, tables, [*retained, number] if as_build else retained),
                previous,
            )

    def free(self, tables: Iterable[str]) -> None:
        """Delete this run's superseded releases and versions, except each table's previous one."""
        with self.folder.locked():
            current = self.current()
            for table in tables:
                for path in self.superseded(
                    table, current.tables.get(table, TableEntry()).previous
                ):
                    self.folder.remove_made(path)
            # Keep the previous release, since in-flight readers may still be using it.
            for number in self._numbers() - {
                current.number,
                current.number - 1,
                *current.builds,
            }:
                self.folder.remove_made(_release_path(number))

    def superseded(self, table: str, keep_version: str | None = None) -> list[str]:
        """Return the table's version paths not referenced by the current release or any build."""
        current, referenced_paths = self.current(), set()
        releases = current, *map(self.numbered, current.builds)
        for name in {
            keep_version,
            *(release.versions.get(table) for release in releases),
        } - {None}:
            referenced_paths |= self.switch.paths_of(table, name)
        paths = (
            version_path(table, name)
            for name in self.folder.names(version_path(table, ""))
        )
        return [path for path in paths if path not in referenced_paths]

    def _switch_to(self, release: Release, previous: Release) -> None:
        release_dir = _release_path(release.number)
        self.folder.note_made(release_dir)
        self.folder.write_text(f"{release_dir}/{RECORD}", json.dumps(asdict(release)))
        try:
            self.switch.show(release_dir, release.versions)
        except BaseException:
            if previous.number:
                rollback_versions = dict.fromkeys(release.tables) | previous.versions
                self.switch.show(_release_path(previous.number), rollback_versions)
            raise

    def _numbers(self) -> set[int]:
        return {int(name) for name in self.folder.names(RELEASES_DIR) if name.isdigit()}

    def _read(self, release_dir: str) -> Release:
        text = self.folder.read_text(f"{release_dir}/{RECORD}")
        if text is None:
            return Release()
        manifest = json.loads(text)
        tables = {
            table: TableEntry(**entry) for table, entry in manifest["tables"].items()
        }
        return Release(manifest["number"], tables, manifest["builds"])


def _release_path(number: int) -> str:
    return f"{RELEASES_DIR}/{number:08d}"
