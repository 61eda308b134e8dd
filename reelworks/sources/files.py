"""Small-file I/O and folder listings on any file system that Spark is configured for."""

import hashlib
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for non-Hadoop clients."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, for the Spark catalog, which resolves relative paths against its own base."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        ]

    def size(self, name: str) -> int:
        """Return the size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def mark_of(self, path: str) -> str:
        """Fingerprint a file on this folder's file system by hashing its full path, size and modification time."""
        status = self._fs.getFileStatus(self._hadoop_path(path))
        return hashlib.sha256(
            f"{path} {status.getLen()} {status.getModificationTime()}".encode()
        ).hexdigest()[:24]

    def read_last(self, pattern: str) -> str | None:
        """Return the contents of the matching file whose name sorts last, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        if not matches:
            return None
        stream = self._fs.open(matches[-1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self / name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self / name)

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on a folder that the caller has just created."""
        self._fs.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. Only use this on a folder that the caller has just created."""
        self._fs.deleteOnExit(self._hadoop_path(self.path))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []
