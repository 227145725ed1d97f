"""Strategies for publishing table versions at the fixed paths of an output folder.

On filesystems with symlinks, each fixed path resolves through the ``_current`` link, so a single
rename switches all tables atomically. HDFS and object stores can only replace a single file
atomically. There, single-file exports are overwritten and other tables are swapped by moving them.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from pathlib import PurePosixPath
from uuid import uuid4

from areascore.runtime.output_folders import MountedFolder, OutputFolder
from areascore.sources.inputs import InputError

CURRENT = "_current"
VERSIONS = "_versions"
RECORD = "release.json"
MARKER = "_VERSION"

# The min and max key of each file, or None if unknown.
KeyRanges = Mapping[str, Sequence[str | int] | None]


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's files. Those not ``added`` are shared with the previous version."""

    table: str
    name: str
    files: KeyRanges
    added: Sequence[str]

    @property
    def home(self) -> str:
        return version_path(self.table, self.name)

    @property
    def named_file(self) -> str | None:
        """The only file, if its name is stable across versions (unlike Spark's part files)."""
        file, *others = self.files
        return None if others or PurePosixPath(file).name.startswith("part-") else file


def version_path(table: str, version: str) -> str:
    """Return the folder that a table version is written to."""
    return f"{VERSIONS}/{table}/{version}"


class PublishStrategy(ABC):
    """Base class for publishing table versions at fixed paths."""

    def __init__(self, folder: OutputFolder) -> None:
        self._folder = folder

    def version(self, table: str, version_name: str) -> TableVersion:
        """Load the metadata recorded when a version was written."""
        metadata_json = self._folder.read_text(
            f"{version_path(table, version_name)}.json"
        )
        if metadata_json is None:
            raise InputError(
                f"a version of {table} is no longer in {self._folder.path}"
            )
        return TableVersion(**json.loads(metadata_json))

    def record(self, version: TableVersion, base: TableVersion | None) -> None:
        """Finalize a version after its new files are written. The rest come from ``base``."""
        self._folder.write_text(f"{version.home}.json", json.dumps(asdict(version)))

    def locate(
        self, version: TableVersion, files: Iterable[str]
    ) -> dict[str, list[str]]:
        """Map each folder containing any of the requested files to the paths to read from it."""
        missing, locations = set(files), {}
        for folder in self._likely_folders(version):
            if not missing:
                break
            present = self._folder.data_files(folder)
            if found := missing & present:
                paths = [f"{folder}/{file}" for file in sorted(found)]
                locations[folder], missing = (
                    [folder] if found == present else paths
                ), missing - found
        if missing:
            raise InputError(
                f"files of {version.table} are no longer in {self._folder.path}"
            )
        return locations

    def paths_of(self, table: str, version_name: str) -> set[str]:
        """Return the metadata file and the folders that a version depends on."""
        return {
            version_path(table, version_name),
            f"{version_path(table, version_name)}.json",
        }

    @abstractmethod
    def show(self, release_dir: str, versions: Mapping[str, str | None]) -> None:
        """Make the manifest in ``release_dir`` current and publish its table versions."""

    @abstractmethod
    def repair(self, versions: Mapping[str, str | None]) -> None:
        """Complete the switch to the current manifest's versions if it was interrupted."""

    @abstractmethod
    def _likely_folders(self, version: TableVersion) -> Iterator[str]:
        """Yield the folders that may contain a version's files, most likely first."""

    def _set_aside(self, path: str, version: str | None = None) -> None:
        """Archive a fixed path to its version folder, or to a new one if that is unavailable."""
        if self._folder.contains(path):
            is_available = version and not self._folder.contains(
                version_path(path, version)
            )
            self._folder.move(
                path, version_path(path, version if is_available else uuid4().hex)
            )


class LinkStrategy(PublishStrategy):
    """Publishes by symlink. Versions stay in place and share unchanged files as hard links."""

    _folder: MountedFolder

    def record(self, version: TableVersion, base: TableVersion | None) -> None:
        for file in version.files.keys() - version.added:
            self._folder.share(f"{base.home}/{file}", f"{version.home}/{file}")
        super().record(version, base)

    def show(self, release_dir: str, versions: Mapping[str, str | None]) -> None:
        for table, version in versions.items():
            if version:
                self._folder.link(
                    f"{release_dir}/{table}", version_path(table, version)
                )
            if not self._folder.is_link(table):
                self._redirect(table, f"{CURRENT}/{table}")
        self._redirect(CURRENT, release_dir)

    def repair(self, versions: Mapping[str, str | None]) -> None:
        """Do nothing: the switch is a single atomic rename."""

    def _likely_folders(self, version: TableVersion) -> Iterator[str]:
        yield version.home

    def _redirect(self, path: str, target: str) -> None:
        # A tool that copied the output folder may have turned its symlinks into folders.
        if not self._folder.is_link(path):
            self._set_aside(path)
        self._folder.link(path, target)


class MoveStrategy(PublishStrategy):
    """Publishes by moving a version's files to the fixed path, alongside a version marker file.

    Every step checks the current state, so it can be retried after an interruption or rolled back
    after a failure. A path is missing between two moves, but never exposes a mix of versions.
    """

    def show(self, release_dir: str, versions: Mapping[str, str | None]) -> None:
        self._folder.copy_over(f"{release_dir}/{RECORD}", f"{CURRENT}/{RECORD}")
        self.repair(versions)

    def repair(self, versions: Mapping[str, str | None]) -> None:
        for table, version_name in versions.items():
            if version_name is None:
                self._set_aside(table, self._shown(table))
            elif version_name != self._shown(table):
                self._put_in_place(self.version(table, version_name))
                self._folder.write_text(f"{table}/{MARKER}", version_name)

    def paths_of(self, table: str, version_name: str) -> set[str]:
        paths = super().paths_of(table, version_name)
        with suppress(InputError):
            version = self.version(table, version_name)
            paths.update(self.locate(version, version.files))
        return paths

    def _put_in_place(self, version: TableVersion) -> None:
        table, file = version.table, version.named_file
        if not (file and self._folder.data_files(table) <= {file}):
            self._set_aside(table, self._shown(table))
        if file:
            self._folder.write_text(f"{table}/{MARKER}", "")
            self._folder.copy_over(f"{version.home}/{file}", f"{table}/{file}")
        else:
            self._folder.move(self._gathered(version), table)

    def _gathered(self, version: TableVersion) -> str:
        """Return a folder with only the version's files, reusing the one that has most of them."""
        required = set(version.files)
        archive_dir = version_path(version.table, uuid4().hex)
        listings = {
            folder: self._folder.data_files(folder)
            for folder in self.locate(version, required)
        }
        target_dir = max(listings, key=lambda folder: len(listings[folder] & required))
        self._folder.write_text(f"{target_dir}/{MARKER}", "")
        for file in listings.pop(target_dir) - required:
            self._folder.move(f"{target_dir}/{file}", f"{archive_dir}/{file}")
        for folder, files in listings.items():
            for file in files & required:
                self._folder.move(f"{folder}/{file}", f"{target_dir}/{file}")
        return target_dir

    def _likely_folders(self, version: TableVersion) -> Iterator[str]:
        yield version.home
        if not version.named_file:
            yield version.table
            names = self._folder.names(version_path(version.table, ""))
            yield from (
                version_path(version.table, name) for name in names if name.isalnum()
            )

    def _shown(self, table: str) -> str | None:
        return self._folder.read_text(f"{table}/{MARKER}")
