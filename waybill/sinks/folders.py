"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path wrapper for the file operations that DataFrame writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file`` or ``hdfs``."""
        return self._files.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by libraries other than Spark."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        paths = self._paths(self._files.listStatus(self._location))
        return [path.rpartition("/")[2] for path in paths]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus((self / pattern)._location)
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in self._paths(statuses)
        )

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob ``pattern``."""
        return [
            status.getLen()
            for status in self._files.globStatus((self / pattern)._location)
        ]

    def values_of(self, column: str) -> list[str]:
        """Return the partition values of the direct children named ``<column>=<value>``."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._location)

    @contextmanager
    def drafted(self) -> Iterator["Folder"]:
        """Yield a hidden staging path and commit it to this path if the block succeeds.

        The commit is a single atomic rename. This path must not already exist.
        """
        staging_path = Folder(
            self._spark, f"{self._location.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        try:
            yield staging_path
            staging_path.publish_as(self)
        except Exception:
            staging_path.remove()
            raise

    def publish_as(self, target: "Folder") -> None:
        """Commit this directory by renaming it to ``target``, which must not already exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot publish {target.path}: is another writer at work?")

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a hidden temporary path under this directory and delete it on exit."""
        temp_dir = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield temp_dir / "rows"
        finally:
            temp_dir.remove()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        with (self / name).drafted() as staging_path:
            stream = self._files.create(staging_path._location, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this directory. Use only on paths the caller wrote in this run."""
        self._files.delete(self._location, True)

    @cached_property
    def _location(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _paths(self, statuses: JavaObject) -> list[str]:
        # Fetch all paths as a single string to avoid several Py4J round trips per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)
