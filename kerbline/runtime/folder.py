"""Directory operations on any file system accessible to the Spark session."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory, given as a path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, with the scheme normalized for Arrow."""
        uri = self._files.makeQualified(self._path).toUri().toASCIIString()
        return re.sub("^s3[an]:", "s3:", uri)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """List entry names non-recursively, or return an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file in the directory. Fails if the file already exists."""
        self._files.create(self._new_path(self._path, name), False).close()


class TemporaryFolder(Folder):
    """A new directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent.rstrip('/')}/kerbline-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
