"""File system helpers built on the Hadoop API, supporting any Spark path: local, HDFS, S3."""

import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system, accessed through the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        """The Hadoop ``Path`` object for this path."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` client for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self.file_system.isFile(self.hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        children = self.file_system.listStatus(self.hadoop_path)
        return [child.getPath().getName() for child in children]

    def has_data(self) -> bool:
        """Return whether the folder contains anything other than marker and temporary files."""
        return any(not name.startswith(("_", ".")) for name in self.names())

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def rename(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this path, overwriting any existing file. Intended for small files."""
        with closing(self.file_system.create(self.hadoop_path, True)) as stream:
            stream.write(text.encode())

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder if it does not already exist."""
        self.file_system.createNewFile((self / name).hadoop_path)


class TemporaryFolder:
    """A uniquely named folder, created on construction and deleted on application exit.

    When used as a context manager, it is deleted at the end of the ``with`` block instead.
    """

    def __init__(self, parent: Folder):
        self._folder = parent / f"tallymart-{uuid.uuid4().hex}"
        self._folder.create()
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)

    @property
    def path(self) -> str:
        """The path of the temporary folder."""
        return self._folder.path

    def remove(self) -> None:
        """Delete the folder immediately. It must not be read afterwards."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()
