"""A directory of named tables, used for job inputs and outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from basinrank.sources import files, writers
from basinrank.sources.scratch import pin, new_scratch_path
from basinrank.sources.versioned import VERSIONS_SUFFIX, VersionedTable

FORMATS = ("parquet", "csv", "json")


class Folder:
    """Stores each table as a file or directory named ``<name>.parquet``, ``<name>.csv`` or ``<name>.json``.

    A table that a job has updated is stored in ``<name>.versions``, which takes precedence over the other formats.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> Folder:
        """Return the folder at ``path``, or a new one in the shared checkpoint directory if ``path`` is None."""
        return cls(spark, new_scratch_path(spark, "output") if path is None else path)

    def location(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return files.join(self.path, name)

    def find(self, name: str) -> str | None:
        """Return the path of the named table, or None if it does not exist."""
        versioned_table = self.versioned(name)
        return (
            versioned_table.path if versioned_table.exists() else self.find_landed(name)
        )

    def find_landed(self, name: str) -> str | None:
        """Return the path of the table's unversioned files, if any, ignoring versions committed by jobs."""
        candidates = (self.location(f"{name}.{extension}") for extension in FORMATS)
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def versioned(self, name: str, label: str | None = None) -> VersionedTable:
        """Return a handle to the named versioned table, which may not exist yet."""
        return VersionedTable(self.spark, self.location(name + VERSIONS_SUFFIX), label)

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite ``<name>.parquet`` and return the written data."""
        return writers.write_parquet(df, self.location(f"{name}.parquet"))

    def write_csv(
        self, name: str, df: DataFrame, order: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Sort by ``order``, overwrite ``<name>.csv`` and return the sorted data."""
        df = pin(df).orderBy(*order) if order else pin(df)
        writers.write_csv(df, self.location(f"{name}.csv"))
        return df

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite ``<name>.json`` and return the written data."""
        df = pin(df)
        writers.write_json(df, self.location(f"{name}.json"))
        return df
