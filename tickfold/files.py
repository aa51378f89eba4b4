"""Helpers for small marker and schema files on any file system configured in Spark."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str | int) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self._files.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._files.makeQualified(self._path).depth()

    def is_empty(self) -> bool:
        """Return whether this directory is missing or empty."""
        return not (
            self.exists() and self._files.listStatusIterator(self._path).hasNext()
        )

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def folders_with(self, name: str) -> list[str]:
        """Return the names of the immediate subdirectories containing an entry called ``name``."""
        matches = self._files.globStatus(self._path.suffix(f"/*/{name}")) or []
        return [status.getPath().getParent().getName() for status in matches]

    def walk(self) -> Iterator[tuple[str, ...]]:
        """Recursively yield the relative path components of each file in this directory."""
        for status in self._files.listStatus(self._path):
            name = status.getPath().getName()
            if status.isDirectory():
                yield from ((name, *parts) for parts in (self / name).walk())
            else:
                yield (name,)

    def copy_from(self, source: "Location") -> None:
        """Atomically copy ``source`` to this path, unless the path already exists."""
        source_fs = source._without_checksums()
        target_fs = self._without_checksums()
        if target_fs.exists(self._path):
            return
        parent_dir = self.path.rpartition("/")[0]
        temp_path = Location(
            self.spark, f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        )._path
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(source_fs, source._path, target_fs, temp_path, False, target_fs.getConf())
        if not target_fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")

    def _without_checksums(self):
        """Return the file system, bypassing local checksums, which fail on names with a colon."""
        is_local = self._files.getUri().getScheme() == "file"
        return self._files.getRawFileSystem() if is_local else self._files

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a file containing ``text``."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path)

    def new_temporary_folder(self, label: str) -> "TemporaryFolder":
        """Create a uniquely named subdirectory."""
        return TemporaryFolder(self, label)


class TemporaryFolder(Location):
    """A directory created by this run, and therefore the only location that supports deletion."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._files.deleteOnExit(self._path)
