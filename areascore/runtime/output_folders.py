"""Output folders with atomic file replacement and cleanup limited to paths this run created."""

import os
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path, PurePosixPath
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from areascore.runtime.folders import HadoopFolder

# Paths created by this process, keyed by output folder. Directory paths end in a slash.
_CREATED_PATHS: defaultdict[str, set[str]] = defaultdict(set)
_THREAD_LOCK = Lock()


def get_output_folder(spark: SparkSession, path: str) -> "OutputFolder":
    """Return a ``MountedFolder`` for a local POSIX path, or an ``OutputFolder`` otherwise."""
    folder = OutputFolder(spark, path)
    is_mounted = folder.qualified_path.startswith("file:") and os.name == "posix"
    return MountedFolder(spark, path) if is_mounted else folder


class OutputFolder(HadoopFolder):
    """An output folder on any Hadoop file system. All paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._spark = spark
        self._made = _CREATED_PATHS[self.qualified_path]

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold the process-wide write lock. Mounted folders also lock across processes."""
        with _THREAD_LOCK:
            yield

    def data_files(self, folder: str) -> set[str]:
        """List files recursively, excluding hidden paths that readers skip ('_' or '.' prefix)."""
        paths = map(PurePosixPath, self._files_under(folder))
        return {
            str(path)
            for path in paths
            if not any(part[0] in "_." for part in path.parts)
        }

    def read_text(self, file: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.contains(file):
            return None
        with closing(self._fs.open(self._at(file))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, file: str, text: str) -> None:
        """Atomically create or replace a small text file."""
        temp_path = _make_temp_path(file)
        self._write(temp_path, text.encode())
        self.overwrite(temp_path, file)

    def copy_over(self, source: str, target: str) -> None:
        """Atomically create or replace ``target`` with a copy of ``source``."""
        temp_path = _make_temp_path(target)
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs,
            self._at(source),
            self._fs,
            self._at(temp_path),
            False,
            self._fs.getConf(),
        )
        self.overwrite(temp_path, target)

    def overwrite(self, temp_path: str, target: str) -> None:
        """Atomically rename ``temp_path`` over ``target``, so readers never see a partial file."""
        self._rename_onto(temp_path, target)
        self._made.add(target)

    def move(self, source: str, target: str) -> None:
        super().move(source, target)
        moved_paths = [source] if source in self._made else self._made_under(source)
        self._made.difference_update(moved_paths)
        self._made.update(target + path.removeprefix(source) for path in moved_paths)

    def note_made(self, folder: str) -> None:
        """Register a new folder and its contents as created by this run."""
        self._made.add(f"{folder}/")
        for file in map(PurePosixPath, self._files_under(folder)):
            self._made.update(
                [
                    f"{folder}/{file}",
                    *(f"{folder / parent}/" for parent in file.parents),
                ]
            )

    def remove_made(self, path: str) -> None:
        """Delete what this run created at or under ``path``; keep other files and their folders."""
        created_paths = [path] if path in self._made else self._made_under(path)
        for created_path in sorted(created_paths, reverse=True):
            if not (created_path.endswith("/") and self.names(created_path)):
                self._delete(created_path)
            self._made.discard(created_path)

    def _made_under(self, folder: str) -> list[str]:
        return [path for path in tuple(self._made) if path.startswith(f"{folder}/")]

    def _files_under(self, folder: str) -> list[str]:
        files = []
        for status in (
            self._fs.listStatus(self._at(folder)) if self.contains(folder) else ()
        ):
            name = status.getPath().getName()
            nested_files = (
                self._files_under(f"{folder}/{name}") if status.isDirectory() else None
            )
            files += (
                [name]
                if nested_files is None
                else [f"{name}/{file}" for file in nested_files]
            )
        return files

    def _write(self, file: str, data: bytes) -> None:
        with closing(self._fs.create(self._at(file), False)) as stream:
            stream.write(data)

    def _rename_onto(self, source: str, target: str) -> None:
        file_context_class = self._java("org.apache.hadoop.fs.FileContext")
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = file_context_class.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._at(source), self._at(target), options)

    def _delete(self, path: str) -> None:
        self._fs.delete(self._at(path), False)

    def _at(self, path: str) -> JavaObject:
        return self._hadoop_path(self._root, path)

    def _java(self, name: str) -> JavaObject:
        return getattr(self._spark._jvm, name)


class MountedFolder(OutputFolder):
    """An output folder on a local disk or shared mount, with symbolic and hard link support."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._local = Path(self._fs.makeQualified(self._root).toUri().getPath())

    @contextmanager
    def locked(self) -> Iterator[None]:
        with super().locked(), self._with_parents("_lock").open("a") as lock_file:
            os.lockf(lock_file.fileno(), os.F_LOCK, 0)
            yield

    def link(self, path: str, target: str) -> None:
        """Atomically create or replace a symlink. It is relative, so it survives a folder move."""
        temp_path = _make_temp_path(path)
        link = self._with_parents(temp_path)
        link.symlink_to(os.path.relpath(self._local / target, link.parent))
        self.overwrite(temp_path, path)

    def is_link(self, path: str) -> bool:
        return (self._local / path).is_symlink()

    def share(self, source: str, target: str) -> None:
        """Create a hard link to ``source`` at ``target``, without copying data."""
        self._with_parents(target).hardlink_to(self._local / source)

    def contains(self, relative_path: str) -> bool:
        return (self._local / relative_path).exists()

    def names(self, relative_path: str = ".") -> list[str]:
        folder = self._local / relative_path
        return sorted(os.listdir(folder)) if folder.is_dir() else []

    def read_text(self, file: str) -> str | None:
        try:
            return (self._local / file).read_text(encoding="utf-8")
        except FileNotFoundError:
            return None

    def _files_under(self, folder: str) -> list[str]:
        root = self._local / folder
        return [
            str((dirpath / name).relative_to(root))
            for dirpath, _, filenames in root.walk()
            for name in filenames
        ]

    def _write(self, file: str, data: bytes) -> None:
        with self._with_parents(file).open("xb") as stream:
            stream.write(data)

    def _rename_onto(self, source: str, target: str) -> None:
        # Hadoop's local rename is not atomic: it deletes the target first.
        (self._local / source).replace(self._local / target)

    def _delete(self, path: str) -> None:
        if not path.endswith("/"):
            (self._local / path).unlink(missing_ok=True)
        elif self.contains(path):
            (self._local / path).rmdir()

    def _with_parents(self, path: str) -> Path:
        (self._local / path).parent.mkdir(parents=True, exist_ok=True)
        return self._local / path


def _make_temp_path(file: str) -> str:
    return str(PurePosixPath(file).with_name(f"_draft-{uuid4().hex}"))
