"""Path utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of path segments after the scheme and authority."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def glob(self, pattern: str) -> list["Location"]:
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def touch(self) -> None:
        self._system.create(self._path).close()

    def move_to(self, target: "Location") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")


class OwnedFolder(Location):
    """A directory owned by this process. It must not already exist, and only such directories may be deleted."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent._spark, f"{parent}/{name}")
        if self.exists():
            raise FileExistsError(str(self))

    def remove(self) -> None:
        self._system.delete(self._path, True)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location`` URI to a PyArrow file system and path, since Python workers have no Hadoop client."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
