"""Plain JSON output folders that external consumers can read without this library."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.times import JSON_TIME_OPTIONS
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.folders import Folder, whole_file_spans

JSON_OPTIONS = {**JSON_TIME_OPTIONS, "ignoreNullFields": "false"}


@dataclass(frozen=True)
class JsonFiles:
    """A folder with one JSON file per ``key`` value, overwritten by later writes of that value.

    A file is named after its value if that is a safe file name, or else ``~`` plus the value's SHA-1.
    """

    spark: SparkSession
    path: str
    key: str

    def write(self, rows: DataFrame, withdraw: DataFrame | None = None) -> None:
        """Write one file per row, truncating existing files for keys in ``withdraw`` but not ``rows``."""
        folder = Folder.at(self.spark, self.path)
        json_line = concat(to_json(struct(*rows.columns), JSON_OPTIONS), lit("\n"))
        files_df = rows.select(
            self._file_name().alias("key"), json_line.cast("binary").alias("content")
        )
        if withdraw is not None:
            withdrawn_df = withdraw.select(self._file_name().alias("key")).subtract(
                files_df.select("key")
            )
            existing_df = withdrawn_df.where(folder.size_of("key").isNotNull())
            files_df = files_df.union(existing_df.withColumn("content", lit(b"")))
        folder.put(files_df)

    def read(self, schema: StructType | str) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.load(self.path, "json", schema, **JSON_OPTIONS)

    def look_up(self, keys_df: DataFrame, schema: StructType | str) -> DataFrame:
        """Read the rows for the keys in ``keys_df`` without listing or opening other files."""
        folder = Folder.at(self.spark, self.path)
        files_df = (
            keys_df.select(self._file_name().alias("name"))
            .distinct()
            .withColumn("size", folder.size_of("name"))
            .where(col("size") > 0)
            .select("name", whole_file_spans("size").alias("spans"))
        )
        row = from_json(col("content").cast("string"), schema, JSON_OPTIONS)
        return (
            folder.with_content(files_df, "name")
            .select(row.alias("row"))
            .select("row.*")
        )

    def _file_name(self) -> Column:
        value = col(self.key)
        stem = when(value.rlike(r"\A[a-z0-9][a-z0-9_-]{0,63}\z"), value)
        return concat(stem.otherwise(concat(lit("~"), sha1(value))), lit(".json"))
