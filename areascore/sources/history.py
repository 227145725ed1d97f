"""List, roll back and prune the builds retained in an output folder, along with their settings."""

from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import SparkSession

from areascore.config import Settings
from areascore.sources.inputs import InputError
from areascore.sources.releases import TableEntry, Release, ReleaseStore
from areascore.sources.tables import BUILD_STEPS, FACT, OUTPUTS, SUBURBS_BY_ID

BUILD_TABLES = tuple(table.name for table in (*OUTPUTS, SUBURBS_BY_ID, BUILD_STEPS))


@dataclass(frozen=True)
class Build:
    """A completed build. Build numbers increase monotonically but may have gaps."""

    number: int
    settings: Settings
    is_current: bool


class BuildHistory:
    """The build history under ``root``. No method reads an input or runs a Spark job."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._releases = ReleaseStore(spark, root)
        self.root = self._releases.folder.path

    def builds(self) -> list[Build]:
        """Return the builds whose files all still exist, oldest first."""
        current_release = self._releases.current()
        return [
            Build(
                release.number,
                Settings.from_record(release.tables[FACT.name].rules),
                _get_build_versions(release) == _get_build_versions(current_release),
            )
            for release in map(self._releases.numbered, current_release.builds)
            if self._is_whole(release)
        ]

    def roll_back(self, number: int | None = None) -> None:
        """Republish a retained build at the fixed paths, defaulting to the previous build.

        The rolled-back build stays in the history and can be restored by number. If the paths hold
        an incomplete build, the default is the last completed one.
        """
        builds = self.builds()
        if number is None:
            earlier_builds = list(takewhile(lambda build: not build.is_current, builds))
            if not earlier_builds:
                raise InputError(
                    f"{self.root} keeps no earlier build; it may have been pruned"
                )
            number = earlier_builds[-1].number
        if number not in (retained_numbers := [build.number for build in builds]):
            raise InputError(
                f"build {number} was pruned or never made; {self.root} keeps {retained_numbers}"
            )
        self._releases.publish(_get_build_entries(self._releases.numbered(number)))
        self._releases.free(BUILD_TABLES)

    def prune(self, keep: int) -> list[str]:
        """Drop all builds except the latest ``keep`` and the current one.

        Only files written by this run are deleted. Returns the remaining paths, which come from
        earlier runs or contain unmanaged files, for the folder's owner to delete.
        """
        if keep < 1:
            raise ValueError(f"at least one build must be kept, not {keep}")
        builds = self.builds()
        current_release = self._releases.current()
        retained_numbers = [
            build.number
            for build in builds
            if build.is_current or build in builds[-keep:]
        ]
        if not builds:
            raise InputError(f"{self.root} keeps no build")
        if retained_numbers != list(current_release.builds):
            entries = _get_build_entries(current_release)
            entries_without_previous = {
                table: replace(entry, previous=None) for table, entry in entries.items()
            }
            self._releases.publish(entries_without_previous, builds=retained_numbers)
        self._releases.repair()
        self._releases.free(BUILD_TABLES)
        remaining_paths = (
            path for table in BUILD_TABLES for path in self._releases.superseded(table)
        )
        return [f"{self.root}/{path}" for path in remaining_paths]

    def _is_whole(self, release: Release) -> bool:
        switch = self._releases.switch
        try:
            for table, version_name in _get_build_versions(release).items():
                version = switch.version(table, version_name)
                switch.locate(version, version.files)
        except InputError:
            return False
        return True


def _get_build_entries(release: Release) -> dict[str, TableEntry]:
    return {table: release.tables.get(table, TableEntry()) for table in BUILD_TABLES}


def _get_build_versions(release: Release) -> dict[str, str]:
    return {
        table: entry.version
        for table, entry in _get_build_entries(release).items()
        if entry.version
    }
