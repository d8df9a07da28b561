"""Read plain Parquet tables stored under a common root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.schema import Table
from rowkeeper.sources.filesystem import FileSystem


@dataclass(frozen=True)
class TableFolder:
    """A read-only folder with one `NAME.parquet` file or subfolder per table."""

    spark: SparkSession
    root: str

    def paths(self, table: Table) -> list[str]:
        return [f"{self.root}/{table.name}.parquet"]

    def size(self, table: Table) -> int:
        return sum(map(FileSystem(self.spark, self.root).size, self.paths(table)))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(table.ddl).parquet(*self.paths(table))
