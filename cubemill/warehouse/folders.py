"""Directory utilities backed by the Hadoop file systems configured for Spark."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cubemill.cluster import new_shared_path


class Folder:
    """A directory on any file system Spark can read. A missing directory is treated as empty."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[str]:
        """Create a temporary directory on shared storage, yield its path and delete it on exit."""
        location = new_shared_path(spark, "temporary")
        folder = cls(spark, location)
        folder.create_if_absent()
        try:
            yield location
        finally:
            folder._system.delete(folder._path, True)

    def create_if_absent(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def names(self, subdir: str = "") -> list[str]:
        """List the non-hidden entries directly under this directory or its ``subdir``."""
        path = self._at(subdir)
        entries = self._system.listStatus(path) if self._system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self, subdir: str = "") -> tuple[int, int]:
        """Return the file count and total size in bytes of this directory or its ``subdir``."""
        if not self._system.exists(path := self._at(subdir)):
            return 0, 0
        summary = self._system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def _at(self, subdir: str):
        return self._path.suffix(f"/{subdir}")
