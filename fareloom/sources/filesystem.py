"""File operations that Spark's readers and writers do not provide, on any file system configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, usable by programs that do not share Spark's default file system."""
        return self._system.makeQualified(self._locate("")).toUri().toASCIIString()

    def create(self) -> str:
        """Create the directory if it does not exist, and return its fully qualified URI."""
        self._system.mkdirs(self._locate(""))
        return self.uri

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        path = self._locate(subdir)
        if not self._system.exists(path):
            return []
        names = [entry.getPath().getName() for entry in self._system.listStatus(path)]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        target = self._locate(new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._locate(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
