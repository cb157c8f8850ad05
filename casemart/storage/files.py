"""File operations missing from the DataFrame API, for any file system Spark can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString().rstrip("/")

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes when a file or directory is replaced.

        This lists files but does not read them or run a Spark job.
        """
        size = self._fs.getContentSummary(self._locate(name)).getLength()
        return f"{self.child(name)}:{size}:{self._fs.getFileStatus(self._locate(name)).getModificationTime()}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"_partial-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.child(name)} was written by another job")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
            )
            or []
        )

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
