"""Access to the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.schema import SCHEMAS
from tallycast.storage.folder import Folder
from tallycast.storage.table import Table


class Inputs:
    """The raw tables, stored as ``<folder>/<name>.parquet`` and read with their declared schemas.

    A keyword argument overrides a table with another source, such as CSV files or a catalog:
    ``Inputs(spark, folder, county_reports=read_report_files(spark, path))``. For reports, the override may
    also be a stored history table, which is read in its current state, including all rows added by the feed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **replacements: DataFrame | Table
    ):
        if unknown_tables := replacements.keys() - SCHEMAS.keys():
            raise ValueError(f"Unknown input tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._replacements = replacements

    def __getitem__(self, name: str) -> DataFrame:
        if table := self.stored(name):
            return table.read()
        if name in self._replacements:
            return self._replacements[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def replacing(self, **replacements: DataFrame | Table) -> Inputs:
        """Return a copy of these inputs with additional table overrides."""
        return Inputs(self.spark, self.folder, **self._replacements | replacements)

    def stored(self, name: str) -> Table | None:
        """Return the stored ``Table`` that overrides the named input, if any."""
        replacement = self._replacements.get(name)
        return replacement if isinstance(replacement, Table) else None

    def has(self, name: str) -> bool:
        """Return whether the table exists, either as an override or in the input folder."""
        return name in self._replacements or Folder(self.spark, self.folder).has(
            f"{name}.parquet"
        )

    def path(self, name: str) -> str:
        """Return the path of the table's Parquet file or directory."""
        return f"{self.folder}/{name}.parquet"
