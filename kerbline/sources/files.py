"""Basic file operations on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._fs.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, possibly into another subfolder. The destination must not exist."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.holds(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.holds(name) and self._fs.rename(temp_path, self._child(name)):
            return True
        self._fs.delete(temp_path, False)
        if not self.holds(name):
            raise OSError(f"could not create {name} in {self.path}")
        return False


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/kerbline-{label}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
