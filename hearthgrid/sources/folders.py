"""Lightweight file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Used only for metadata; Spark handles the data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return (
            self._files.exists(self._path)
            and self._files.getFileStatus(self._path).isDirectory()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return file sizes by URI for a file, folder or glob path. Hidden files inside folders are skipped."""
        if not (matches := self._files.globStatus(self._path)):
            raise FileNotFoundError(self.uri)
        return {
            entry.getPath().toString(): entry.getLen()
            for match in matches
            for entry in self._files.listStatus(match.getPath())
            if match.isFile()
            or (entry.isFile() and not entry.getPath().getName().startswith((".", "_")))
        }

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise FileExistsError if it already exists."""
        temp_path = self._to_path(self._path, f".{uuid.uuid4().hex}.draft")
        target_path = self._to_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class OwnedFileRegistry:
    """A registry of the files and folders created by this run. It refuses to delete unregistered paths."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def __contains__(self, uri: str) -> bool:
        return uri in self._made

    def add(self, uri: str) -> None:
        self._made.add(uri)

    def remove(self, spark: SparkSession, uri: str, subpath: str = "") -> None:
        """Delete a registered path, or only the relative `subpath` under it if given."""
        if uri not in self._made:
            raise PermissionError(f"{uri} was not made by this run")
        target = Folder(spark, f"{uri}/{subpath}")
        target._files.delete(target._path, True)
        if not subpath:
            self._made.discard(uri)


own_files = OwnedFileRegistry()
