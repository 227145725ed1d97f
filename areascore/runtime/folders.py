"""Folder operations on any Spark-accessible file system: local, HDFS or an object store."""

from pyspark import SparkContext
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession | SparkContext, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme, matching the file paths that Spark reports."""
        return self._fs.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The qualified path as a percent-encoded URI, for non-Spark clients."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self, relative_path: str = ".") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, without recursing."""
        folder = self._hadoop_path(self._root, relative_path)
        if not self._fs.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(folder)
        )

    def total_bytes(self) -> int:
        """Return the total size of all files under the folder, as reported by the file system."""
        return self._fs.getContentSummary(self._root).getLength()

    def modified_millis(self, relative_path: str = ".") -> int:
        path = self._hadoop_path(self._root, relative_path)
        return self._fs.getFileStatus(path).getModificationTime()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._fs.isFile(self._root)

    def contains(self, relative_path: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._root, relative_path))

    def touch(self, relative_path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._fs.create(self._hadoop_path(self._root, relative_path), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder, failing if the target exists."""
        source_path, target_path = (
            self._hadoop_path(self._root, path) for path in (source, target)
        )
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{target}")
        if not (
            self._fs.mkdirs(target_path.getParent())
            and self._fs.rename(source_path, target_path)
        ):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit, failing if it exists."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
        self._is_temporary = True

    def remove(self, relative_path: str) -> None:
        """Recursively delete a path. Only allowed in a temporary folder this instance created."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._hadoop_path(self._root, relative_path), True)
