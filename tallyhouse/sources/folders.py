"""Lightweight file operations through the Hadoop FileSystem that Spark resolves for a path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's credentials.

    This class only handles paths and small metadata files; Spark reads and writes all table data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._as_path(self.path).getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, so other applications resolve the same location."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entries of this folder or a subfolder, or return [] if it doesn't exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._at(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".unfinished-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising FileExistsError if `new_name` already exists."""
        if self.has(new_name):
            raise FileExistsError(self.path_of(new_name))
        self._files.mkdirs(self._at(new_name).getParent())
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(
                f"could not move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield self.path_of(name)
        finally:
            self._files.delete(self._at(name), True)

    def make_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return self.path_of(name)

    def _at(self, name: str):
        return self._as_path(self.path_of(name))
