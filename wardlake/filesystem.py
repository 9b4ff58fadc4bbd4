"""Basic file operations for any file system that Spark supports (HDFS, object stores, local)."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def _child(self, name: str):
        return self._path_class(self._location, name)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_absent(self, name: str, new_name: str) -> bool:
        """Rename a file or folder unless the target exists, and return whether the rename succeeded."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        return not self._fs.exists(target) and self._fs.rename(
            self._child(name), target
        )


class ManagedFolder(Folder):
    """A uniquely named folder created by the current run. Only managed folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
