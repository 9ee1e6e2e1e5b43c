"""Directory operations on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration Spark readers use: cluster plus session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Location:
    """A path on a Hadoop file system, for metadata and small files rather than bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(get_hadoop_conf(spark))
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the absolute path with its scheme, not percent-encoded."""
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, posixpath.join(str(self), name))

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            map(posixpath.basename, self._paths(self._fs.listStatus(self._path)))
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return self._paths(self._fs.globStatus(self._path))

    def _paths(self, statuses) -> list[str]:
        if not statuses:
            return []
        # Passing one joined string through Py4J is much faster than one object per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, raising ``FileExistsError`` if the target exists."""
        target.require_absent()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def temporary_child(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        self._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def work_path(self) -> Iterator["Location"]:
        """Yield a hidden temporary path in this directory and delete it recursively on exit."""
        temp_path = self / f".work-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._fs.delete(temp_path._path, True)

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a staging path that is renamed to this path if the block succeeds.

        Fails before the block runs if this path exists. Staged output is deleted on failure.
        """
        self.require_absent()
        with Location(
            self._spark, self._path.getParent().toString()
        ).work_path() as staging_path:
            yield staging_path
            staging_path.move_to(self)


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents are published atomically to ``path`` on success."""
    with Location(spark, path).publishing() as staging_path:
        yield str(staging_path)
