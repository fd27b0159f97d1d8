"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the default file system and working directory."""
        return self._system.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the root path is a file."""
        return self._system.isFile(self._root)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises `OSError` if the target exists or the rename fails."""
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(
                f"could not move {name} to {new_name} in {self._root.toString()}"
            )

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in sorted order."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._child(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sorted order, or None if none match."""
        statuses = self._system.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it with `publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raises `FileExistsError` if it already exists."""
        target = self._child(name)
        temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(target.toString())
