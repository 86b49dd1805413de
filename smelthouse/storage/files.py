"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at `location`. An instance can only delete directories it allocated."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of any process's working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Like `create`, for UTF-8 text."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path(
            self._path(path).getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path.toString(), path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises `FileExistsError` if the target already exists."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            error_type = (
                FileExistsError if self._system.exists(destination) else OSError
            )
            raise error_type(f"could not move {source} to {target}")

    def new_folder(self, parent: str) -> str:
        """Allocate a unique, random path under `parent` for the caller to write to."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self._own_folders.add(path)
        return path

    def delete_if_own(self, path: str) -> bool:
        """Delete a directory only if this instance's `new_folder` allocated it. Return whether it was deleted."""
        return path in self._own_folders and self._system.delete(self._path(path), True)
