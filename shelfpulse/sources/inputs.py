"""Readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.session import apply_scan_defaults
from shelfpulse.sources import files
from shelfpulse.sources.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Inputs:
    """An input folder with one `<table>.parquet` per table: a file, or a folder optionally partitioned by `dt`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema, without schema inference."""
        apply_scan_defaults(self.spark)
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def read_checked(self, table: str) -> DataFrame:
        """Like `read`, but raise ValueError if a declared column is missing or has a different type.

        Without this validation, a missing column would be read as nulls. `dt` may also be a date, since
        Spark infers that type from partition folder names.
        """
        df = self.read(table)
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in df.dtypes
            if actual_types.get(name) != expected_type
            and (name, actual_types.get(name)) != ("dt", "date")
        ]
        if mismatches:
            raise ValueError(
                f"{table} does not match its schema: {'; '.join(mismatches)}"
            )
        return df

    def read_days(self, table: str, *days: str) -> DataFrame:
        """Read the given days of a daily table. If it is partitioned, files in other partitions are not listed."""
        folders = self._day_folders(table)
        if not folders:
            df = self.read(table)
        else:
            apply_scan_defaults(self.spark)
            reader = self.spark.read.schema(INPUT_TABLES[table])
            partition_paths = [
                folders[day] for day in sorted(set(days)) if day in folders
            ]
            df = (
                reader.option("basePath", self.path(table)).parquet(*partition_paths)
                if partition_paths
                else reader.parquet()
            )
        return df.where(df["dt"].isin(*days))

    def latest_days(self, table: str) -> list[str]:
        """Return a list containing the table's latest non-empty day, if any. Partitions are checked newest first."""
        folders = self._day_folders(table)
        if not folders:
            return collect_distinct_days(self.read(table))[-1:]
        return next(
            (
                [day]
                for day in sorted(folders, reverse=True)
                if not self.read_days(table, day).isEmpty()
            ),
            [],
        )

    def _day_folders(self, table: str) -> dict[str, str]:
        return {
            folder.rpartition("=")[2]: folder
            for folder in files.find(self.spark, f"{self.path(table)}/dt=*")
        }


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Return the distinct `dt` values in ascending order. At one value per day, they are safe to collect."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())
