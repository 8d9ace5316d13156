"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{name}"))

    def qualified(self) -> str:
        """Return the absolute path with its scheme, in the form Spark reports for binary files."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Read the row group count from a Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(self._path, self._system.getConf())
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return reader.getRowGroups().size()

    def children(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def date_at(self, epoch_seconds: int) -> None:
        """Set the modification time. Has no effect on object stores."""
        self._system.setTimes(self._path, epoch_seconds * 1000, -1)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path.suffix(".draft")
        with closing(self._system.create(temp_path, True)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())
