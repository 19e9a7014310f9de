"""File system operations missing from PySpark, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def has_content(self) -> bool:
        """Return whether the path is a file or a non-empty directory."""
        return self.exists() and self._files.listStatusIterator(self._path).hasNext()

    def entries(self) -> dict[str, bool]:
        """Map each entry's name to whether it is a directory, skipping entries hidden by Spark."""
        statuses = self._files.listStatus(self._path)
        is_dir = {
            status.getPath().getName(): status.isDirectory() for status in statuses
        }
        return {
            name: is_dir[name] for name in is_dir if name[0] not in "._" or "=" in name
        }

    def has_data(self) -> bool:
        """Return whether the path is a file or contains a non-hidden file at any depth."""
        return self.is_file() or any(
            (self / name).has_data() for name in self.entries()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match `pattern`."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return [match.getPath().toString() for match in matches]

    def touch(self) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        self._files.createNewFile(self._path)

    def write(self, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        with closing(self._files.create(self._path, False)) as file:
            file.write(content)

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._create_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def created_for_block(self) -> Iterator[HadoopPath]:
        """Create a new directory that is deleted when the `with` block exits."""
        self._create_new_folder()
        try:
            yield self
        finally:
            self._files.delete(self._path, True)

    def _create_new_folder(self) -> None:
        """Create the directory, failing if it exists so cleanup never deletes pre-existing data."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
