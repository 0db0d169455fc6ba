"""Batch and streaming readers for a folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.files import Folder
from tillbook.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Source:
    """A folder in which each table is a Parquet file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        If none is declared, the schema is inferred. One example is the stored stock table, whose
        turnover column has had several names.
        """
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def read_if_present(self, name: str) -> DataFrame | None:
        exists = Folder(self.spark, str(self.folder)).has(f"{name}.parquet")
        return self.read(name) if exists else None

    def read_or_empty(self, name: str) -> DataFrame:
        df = self.read_if_present(name)
        return self.spark.createDataFrame([], SCHEMAS[name]) if df is None else df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files in its folder."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        relative_path = f"{name}.parquet"
        if Folder(self.spark, str(self.folder)).has_file(relative_path):
            # The streaming file source accepts a folder or a glob, but not a single file path.
            relative_path = "{" + relative_path + "}"
        return reader.parquet(f"{self.folder}/{relative_path}")
