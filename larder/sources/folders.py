"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    @classmethod
    def at_uri(cls, spark: SparkSession, uri: str) -> Folder:
        """Build a ``Folder`` from a percent-encoded URI."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def address(self) -> str:
        """Return the normalized, fully qualified path."""
        fs, path = self._located()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._located()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._located()
        return fs.isFile(path)

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        fs, path = self._located()
        return fs.getContentSummary(path).getLength()

    def parquet_columns(self) -> list[str]:
        """Read the column names from this Parquet file's footer."""
        fs, path = self._located()
        input_file_cls = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_cls.open(input_file_cls.fromPath(path, fs.getConf()))
        ) as reader:
            return [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields()
            ]

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        fs, path = (self / pattern)._located()
        statuses = fs.globStatus(path)
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid several JVM round trips per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.split("/")[-depth:]) for match in joined_paths.split("\n")
        )

    def make(self) -> None:
        """Create this folder if it does not exist."""
        fs, path = self._located()
        fs.mkdirs(path)

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        fs, path = self._located()
        fs.createNewFile(path)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current job."""
        fs, path = self._located()
        fs.delete(path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _located(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
