"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Map file names in this directory to sizes in bytes, excluding hidden and marker files."""
        sizes = {
            s.getPath().getName(): s.getLen()
            for s in self._files.listStatus(self._path)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Replace ``old_suffix`` with ``new_suffix`` in the names of files in this directory."""
        for name in self.file_sizes():
            if name.endswith(old_suffix):
                (self / name).move_to(
                    self / (name.removesuffix(old_suffix) + new_suffix)
                )

    def temporary_folder(self) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / uuid4().hex
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir
