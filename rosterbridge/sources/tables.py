"""Batch and streaming readers for the source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.errors import JobError
from rosterbridge.sinks.location import Location
from rosterbridge.sources.schemas import SCHEMAS, widen_schema

# A DataFrame from another source, or a function that loads it on demand.
Override = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Tables:
    """Reads each source table from a ``<table>.parquet`` file or directory in ``data_dir``.

    Call ``using`` to override a table with another source, such as the registrar's database.
    """

    spark: SparkSession
    data_dir: str
    overrides: Mapping[str, Override] = field(default_factory=dict)

    def using(self, **tables: Override) -> Tables:
        """Return a copy with the given tables overridden."""
        return replace(self, overrides={**self.overrides, **tables})

    def has(self, name: str) -> bool:
        return name in self.overrides or self._location(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which normalizes column names to lowercase."""
        if name in self.overrides:
            override = self.overrides[name]
            return override() if callable(override) else override
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name).uri)

    def read_whole(self, name: str) -> DataFrame:
        """Read a table like ``read``, including any undeclared fields found in its files."""
        declared_df = self.read(name)
        if name in self.overrides or not declared_df.inputFiles():
            return declared_df
        path = self._location(name).uri
        file_schema = self.spark.read.option("mergeSchema", True).parquet(path).schema
        return self.spark.read.schema(
            widen_schema(declared_df.schema, file_schema)
        ).parquet(path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        if name in self.overrides:
            raise JobError(
                f"Only files can be streamed, and {name} is taken from elsewhere"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        location = self._location(name)
        # A streaming source path must be a directory, so match a single file with a glob.
        path = (
            f"{self.data_dir}/{{{location.name}}}"
            if location.is_file()
            else location.uri
        )
        return reader.parquet(path)

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.data_dir}/{name}.parquet")
