"""Versioned tables at fixed paths, where any Parquet or CSV reader sees each current row once.

Every change writes a new table version, and a publication commits all its changed tables together
(:mod:`areascore.sources.releases`). Batches are copy-on-write: they rewrite only the files that may
contain their keys and share the rest with the previous version, so there is no merge on read.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, is_dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.functions.text import quote_name
from areascore.operators.joins import (
    lookup_join,
    find_shared_key_hashes,
    split_by_hashes,
)
from areascore.runtime.limits import is_small_input
from areascore.runtime.scratch import (
    materialize,
    materialize_if_needed,
    new_scratch_path,
)
from areascore.sources import layout
from areascore.sources.inputs import InputError
from areascore.sources.releases import TableEntry, ReleaseStore, Writer
from areascore.sources.switching import KeyRanges, TableVersion
from areascore.sources.tables import Table


class Warehouse:
    """Manages the tables under one folder. Without ``root``, they last until the application ends.

    Every write through this instance records ``rules`` in the table's metadata.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, rules: object = None
    ) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.releases = ReleaseStore(spark, self.root)
        self._rules = _to_json_value(rules)
        self._pending: dict[str, TableEntry] | None = None
        self._is_build = False

    @contextmanager
    def publication(self, *, as_build: bool = False) -> Iterator[None]:
        """Commit all changes made in the block on exit, or none if it fails.

        Only this instance sees uncommitted changes. Nested blocks commit with the outermost one.
        With ``as_build``, the publication is retained in the folder's history.
        """
        if self._pending is not None:
            self._is_build |= as_build
            yield
            return
        self.releases.repair()
        pending_entries = self._pending = {}
        self._is_build = as_build
        try:
            yield
            if pending_entries:
                self.releases.publish(pending_entries, as_build=self._is_build)
        finally:
            self._pending = None
            if pending_entries:
                self.releases.free(pending_entries)

    def publish(
        self,
        table: Table,
        writer: Writer,
        batch_id: str | None = None,
        retained_files: Iterable[str] = (),
    ) -> str:
        """Replace the table with the files ``writer`` puts in a new folder; return the table path.

        With a ``batch_id``, update the table incrementally and carry over ``retained_files``.
        """
        with self.publication():
            # Mark the table as pending first so its files are cleaned up if the write fails.
            entry = self._pending[table.name] = self._entry(table)
            base = self._version(table) if batch_id else None
            version = self.releases.add_version(
                table.name, writer, base, retained_files
            )
            entry = (
                replace(entry, batches=[*entry.batches, batch_id])
                if batch_id
                else TableEntry()
            )
            self._set(table, replace(entry, version=version, rules=self._rules))
        return self.path(table)

    def replace(
        self, table: Table, rows: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        """Create or replace ``table``, optionally bucketed by suburb, and return its rows."""
        with self.publication():
            if buckets:
                self.publish(
                    table, partial(layout.write_bucketed, table, rows, buckets)
                )
                self.annotate(table, buckets=buckets)
            else:
                self.publish(table, partial(layout.write_in_place, table, rows))
        return self.read(table)

    def add_batch(
        self, table: Table, rows: DataFrame, batch_id: str, *, is_stored: bool = False
    ) -> None:
        """Append ``rows``, or upsert them if the table has a key. Skip batches already applied.

        An upsert reads its rows several times, so it materializes them unless ``is_stored`` is set.
        """

        def upsert(existing: DataFrame) -> DataFrame:
            if table.merge:
                # The merge and the sorted write share a single shuffle.
                return table.merge(
                    existing.union(incoming).repartitionByRange(*table.key)
                )
            if not self.exists(table):
                return incoming
            keys = incoming.select(*table.key).distinct()
            return lookup_join(existing, keys, table.key, "left_anti").unionByName(
                incoming
            )

        with self.publication():
            if self.has_batch(table, batch_id):
                return
            if table.key:
                incoming = (
                    table.conform(rows)
                    if is_stored
                    else materialize_if_needed(table.conform(rows))
                )
                self.revise(table, incoming, upsert, batch_id)
            else:
                writer = partial(layout.write_in_place, table, rows)
                self.publish(table, writer, batch_id, self._files(table))

    def revise(
        self,
        table: Table,
        affected: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: str,
    ) -> None:
        """Apply ``transform`` to the stored rows that match ``affected``, once per ``batch_id``.

        Rows match on the table's key, or on all columns if it has none. ``transform`` may also
        receive other rows and must pass them through. The rest of a large table is not shuffled.
        """
        with self.publication():
            if self.has_batch(table, batch_id):
                return
            files, unchanged = self._files(table), None
            stale_files = layout.find_overlapping_files(table, files, affected)
            files_with_stats = {file for file in stale_files if files[file]}
            existing, candidates = self._scan(table, stale_files), self._scan(
                table, files_with_stats
            )
            if (
                files_with_stats
                and (hashes := _shared(table, candidates, affected)) is not None
            ):
                split = partial(
                    split_by_hashes, hashes=hashes, keys=_get_key_columns(table)
                )
                matched, _ = split(
                    candidates.withColumn("_file", layout.source_file_name(table))
                )
                matched = materialize(matched)
                matched_files = {
                    file for (file,) in matched.select("_file").distinct().collect()
                }
                if matched_files:
                    _, unchanged = split(self._scan(table, matched_files))
                existing = self._scan(
                    table, stale_files - files_with_stats
                ).unionByName(matched.drop("_file"))
                stale_files = (stale_files - files_with_stats) | matched_files
            writer = partial(
                layout.write_by_range, table, transform(existing), staying=unchanged
            )
            self.publish(table, writer, batch_id, files.keys() - stale_files)

    def compact(self, table: Table) -> None:
        """Compact the small files left by appended batches, preserving the batch history."""
        with self.publication():
            entry, rows = self._entry(table), self.read(table)
            writer = (
                layout.write_by_range
                if table.key or table.order
                else layout.write_in_place
            )
            self.publish(table, partial(writer, table, rows.hint("rebalance")))
            self._set(table, replace(entry, version=self.version_of(table)))

    def annotate(self, table: Table, **figures: object) -> None:
        """Store ``figures`` as table metadata until the table is replaced."""
        entry = self._entry(table)
        self._set(table, replace(entry, figures={**entry.figures, **figures}))

    def claim(self, table: Table, *owner: object) -> None:
        """Reserve a table for the job and rules that ``owner`` describes, or fail if it is in use.

        Adding batches to another job's rows, or to rows for another date or area, would corrupt
        the results.
        """
        with self.publication():
            entry = self._entry(table)
            requested_owner = _to_json_value(owner)
            if entry.owner == requested_owner:
                return
            if entry.owner or entry.version or self.releases.folder.names(table.name):
                raise InputError(
                    f"{self.path(table)} belongs to another job or to other settings"
                )
            self._set(table, TableEntry(owner=requested_owner))

    def start_over(self, tables: Iterable[Table]) -> None:
        """Unpublish and reset the tables so that a job can claim them again."""
        with self.publication():
            for table in tables:
                self._set(table, TableEntry())

    def path(self, table: Table) -> str:
        """Return the fixed path that external tools read the table from."""
        return f"{self.root}/{table.name}"

    def read(self, table: Table, partition_filter: Column | None = None) -> DataFrame:
        """Read the table's current rows, optionally restricted by ``partition_filter``."""
        if not self.exists(table):
            raise InputError(f"table {table.name} has not been built in {self.root}")
        return self._scan(table, self._files(table), partition_filter)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return self._scan(table, self._files(table))

    def read_touched(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the files that may contain the key or sort values of any of ``rows``."""
        return self._scan(
            table, layout.find_overlapping_files(table, self._files(table), rows)
        )

    def read_matching(self, table: Table, rows: DataFrame) -> DataFrame:
        """Like :meth:`read_touched`, but filter out unmatched keys when that avoids a shuffle."""
        existing = self.read_touched(table, rows)
        if not self.exists(table) or is_small_input(existing):
            return existing
        hashes = _shared(table, existing, rows)
        return (
            existing
            if hashes is None
            else split_by_hashes(existing, hashes, _get_key_columns(table))[0]
        )

    def read_appended(self, table: Table) -> DataFrame:
        """Read the rows appended by the last batch."""
        return self._scan(table, self._version(table).added)

    def read_bucketed(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but a join on ``suburb_id`` uses the table's buckets, if any."""
        buckets = self.figures(table).get("buckets")
        files = self._files(table)
        if buckets and all(map(layout.is_bucket_file, files)):
            (folder,) = self._locate(table, files)
            return layout.read_bucketed(self.spark, table, buckets, folder)
        return self.read(table)

    def register_view(self, table: Table) -> None:
        """Register a temporary view under the table's name that also reflects later changes."""
        columns = ", ".join(map(quote_name, table.columns))
        quoted_path = quote_name(f"{self.releases.folder.qualified_path}/{table.name}")
        create_view = f"CREATE OR REPLACE TEMPORARY VIEW {table.name}"
        self.spark.sql(f"{create_view} AS SELECT {columns} FROM parquet.{quoted_path}")

    def version_of(self, table: Table) -> str | None:
        """Return the unique name of the table's current version, if any."""
        return self._entry(table).version

    def exists(self, table: Table) -> bool:
        return self.version_of(table) is not None

    def is_claimed(self, table: Table) -> bool:
        return self._entry(table).owner is not None

    def has_batch(self, table: Table, batch_id: str) -> bool:
        if not batch_id:
            raise ValueError("a batch needs a name")
        return batch_id in self._entry(table).batches

    def last_batch(self, table: Table, prefix: str) -> str | None:
        """Return the last batch id that starts with ``prefix``, if any, with the prefix removed."""
        batch_ids = reversed(self._entry(table).batches)
        return next(
            (b.removeprefix(prefix) for b in batch_ids if b.startswith(prefix)), None
        )

    def figures(self, table: Table) -> Mapping[str, Any]:
        """Return the metadata stored by :meth:`annotate`."""
        return self._entry(table).figures

    def rules_of(self, table: Table) -> Any:
        """Return the rules that the table was last written with, as JSON values."""
        return self._entry(table).rules

    def follows_rules(self, table: Table) -> bool:
        """Return whether the table exists and was last written with this warehouse's ``rules``."""
        return self.exists(table) and self.rules_of(table) == self._rules

    def locations(self, table: Table) -> list[str]:
        """Return the table's current data paths, or an empty list if it does not exist."""
        paths_by_folder = self._locate(table, self._files(table))
        return [path for paths in paths_by_folder.values() for path in paths]

    def superseded(self, table: Table) -> list[str]:
        """Return the paths of earlier versions, which can be deleted while no job is writing."""
        return [f"{self.root}/{path}" for path in self.releases.superseded(table.name)]

    def _entry(self, table: Table) -> TableEntry:
        entries = {**self.releases.current().tables, **(self._pending or {})}
        return entries.get(table.name, TableEntry())

    def _set(self, table: Table, entry: TableEntry) -> None:
        with self.publication():
            self._pending[table.name] = entry

    def _version(self, table: Table) -> TableVersion | None:
        version_name = self.version_of(table)
        return (
            self.releases.switch.version(table.name, version_name)
            if version_name
            else None
        )

    def _files(self, table: Table) -> KeyRanges:
        return version.files if (version := self._version(table)) else {}

    def _locate(self, table: Table, files: Iterable[str]) -> dict[str, list[str]]:
        version = self._version(table)
        paths = self.releases.switch.locate(version, files) if version else {}
        return {
            f"{self.root}/{folder}": [f"{self.root}/{path}" for path in paths[folder]]
            for folder in paths
        }

    def _scan(
        self, table: Table, files: Iterable[str], partition_filter: Column | None = None
    ) -> DataFrame:
        ddl = ", ".join([table.ddl, *(f"{name} int" for name in table.partitions)])
        scans = [
            self.spark.read.schema(ddl).option("basePath", folder).parquet(*paths)
            for folder, paths in self._locate(table, files).items()
        ]
        if not scans:
            nulls = (
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in table.columns.items()
            )
            return self.spark.range(0).limit(0).select(*nulls)
        rows = reduce(DataFrame.union, scans)
        return (
            rows if partition_filter is None else rows.filter(partition_filter)
        ).select(*table.columns)


def _get_key_columns(table: Table) -> tuple[str, ...]:
    return table.key or tuple(table.columns)


def _shared(table: Table, existing: DataFrame, rows: DataFrame) -> DataFrame | None:
    keys = _get_key_columns(table)
    return find_shared_key_hashes(existing, table.only(*keys).conform(rows), keys)


def _to_json_value(value: object) -> Any:
    """Convert settings or similar objects to JSON values for storage and comparison."""
    return json.loads(
        json.dumps(value, default=lambda v: asdict(v) if is_dataclass(v) else str(v))
    )
