"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(root).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified URI of the root."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return (
            self.exists(path) and self._fs.getFileStatus(self._resolve(path)).isFile()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._resolve(path))

    def names(self, path: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            item.getPath().getName()
            for item in self._fs.listStatus(self._resolve(path))
        )

    def is_empty(self) -> bool:
        """Return whether the root is missing or empty."""
        return not self.exists("") or len(self._fs.listStatus(self._resolve(""))) == 0

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._resolve(path))

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Only use this on one the caller has just written."""
        self._fs.delete(self._resolve(path), True)

    def modified_at(self, path: str) -> int:
        """Return a file's modification time in milliseconds, by the file system's clock."""
        return self._fs.getFileStatus(self._resolve(path)).getModificationTime()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = self._resolve(f"{path}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._resolve(path)):
            raise OSError(f"could not create {self.root}/{path}")

    def _resolve(self, path: str):
        return self._path_class(f"{self.root}/{path}")
