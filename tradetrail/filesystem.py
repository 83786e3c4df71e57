"""Small-file access on whatever file system Spark is configured for (local, HDFS, object store)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.uri: str = self._root.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted URIs that match a glob pattern, which may span directory levels."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, fetching only that name from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory that is deleted when the application exits.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
