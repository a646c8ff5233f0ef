"""Basic file operations on any file system that Spark can read."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the Hadoop ``FileSystem`` for its path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raises ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this path."""
        self._system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
