"""A persistent manifest of the source files a batch job has ingested, so each run reads only new files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import with_columns
from shelfpulse.session import apply_scan_defaults
from shelfpulse.sources import files
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by

_MANIFEST_SCHEMA = "path STRING, bytes BIGINT, modified_ms BIGINT, origin BIGINT, change STRING, run INT"
_FILE_KEY_COLUMNS = ["path", "bytes", "modified_ms"]
_ORIGIN_EXPR = "xxhash64(_metadata.file_path) AS origin"
_IS_WITHDRAWN = "change = 'withdrawn'"


@dataclass(frozen=True)
class FileSource:
    """A Parquet table whose files may be added or removed. `location` is a single file or a folder of any depth.

    A file's `origin` is a hash of its path.
    """

    spark: SparkSession
    location: str
    schema: str

    def listing(self) -> DataFrame:
        """List the `path`, `bytes`, `modified_ms` and `origin` of every data file without opening it."""
        files_df = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "path",
            "length AS bytes",
            "unix_millis(modificationTime) AS modified_ms",
            _ORIGIN_EXPR,
        )

    def read(self, paths: Iterable[str]) -> DataFrame:
        """Read the given files from the listing, including their `origin` and any partition columns."""
        apply_scan_defaults(self.spark)
        reader = self.spark.read.schema(self.schema)
        if files.get_file_version(self.spark, self.location) is None:
            reader = reader.option("basePath", self.location)
        return reader.parquet(*map(files.literal_pattern, paths)).selectExpr(
            "*", _ORIGIN_EXPR
        )


@dataclass(frozen=True)
class FileClaim:
    """The `files` assigned to one `run`. Each file's `change` is 'new', 'rewritten' or 'withdrawn'."""

    run: int
    files: pa.Table

    @property
    def paths(self) -> list[str]:
        """The paths to read, excluding withdrawn files."""
        return self.files.filter(pc.field("change") != "withdrawn")["path"].to_pylist()

    @property
    def outdated(self) -> str | None:
        """A SQL predicate on `origin` that matches stale rows from earlier runs, or None if there are none."""
        origins = self.files.filter(pc.field("change") != "new")["origin"].to_pylist()
        return (
            f"origin IN ({', '.join(f'{origin}L' for origin in origins)})"
            if origins
            else None
        )


@dataclass(frozen=True)
class FileManifest:
    """Tracks which `run` ingested each file. Runs are numbered from 1 and claim their files before reading them.

    Files are identified by path, size and modification time rather than a high-water mark, so files that
    arrive late, sort before existing ones or are rewritten are still detected.

    Listings are compared with a join. Only the paths of changed files and files to be read are collected
    to the driver, where Spark's reader needs them.
    """

    table: UpsertTable

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> FileManifest:
        return cls(
            UpsertTable(
                spark,
                location,
                _MANIFEST_SCHEMA,
                keep_latest_by("path"),
                deleted=_IS_WITHDRAWN,
            )
        )

    def runs(self) -> int:
        """Return the number of claims recorded so far."""
        return self.table.version() + 1

    def due(
        self,
        source: FileSource,
        completed_runs: int,
        withdraw_missing: bool = False,
        allow_empty: bool = False,
    ) -> Iterator[FileClaim]:
        """Yield the claims pending after `completed_runs` runs: the interrupted one, if any, then a new `claim`."""
        was_interrupted = self.runs() > completed_runs
        if was_interrupted:
            yield self._resumed(source)
        if claim := self.claim(
            source, withdraw_missing, allow_empty and not was_interrupted
        ):
            yield claim

    def claim(
        self,
        source: FileSource,
        withdraw_missing: bool = False,
        allow_empty: bool = False,
    ) -> FileClaim | None:
        """Claim the changed files for the next run. Return None if there are none, unless `allow_empty` is set.

        Missing files are assumed to be archived, unless `withdraw_missing` is set.
        """
        claim = FileClaim(
            self.runs() + 1, self._changes(source, withdraw_missing).toArrow()
        )
        if not claim.files.num_rows and not allow_empty:
            return None
        self.table.upsert(
            with_columns(
                self.table.spark.createDataFrame(claim.files), run=str(claim.run)
            ).coalesce(1)
        )
        return claim

    def last_rewrite(self) -> int | None:
        """Return the latest run that detected a rewrite of a claimed file, or None. The first run cannot detect one."""
        if self.runs() < 2:
            return None
        return (
            self.table.read()
            .where("change = 'rewritten'")
            .selectExpr("max(run)")
            .first()[0]
        )

    def intact(self, source: FileSource) -> DataFrame:
        """Return the files that are unchanged since they were claimed."""
        return self.table.read().join(source.listing(), _FILE_KEY_COLUMNS, "left_semi")

    def _changes(self, source: FileSource, withdraw_missing: bool) -> DataFrame:
        if not self.runs():
            return with_columns(source.listing(), change="'new'")
        listing_df, manifest_df = (
            df.selectExpr("path", f"struct(bytes, modified_ms, origin) AS {alias}")
            for alias, df in (("found", source.listing()), ("held", self.table.read()))
        )
        changed_df = listing_df.join(
            manifest_df, "path", "full" if withdraw_missing else "left"
        ).where("NOT found <=> held")
        change_expr = "CASE WHEN held IS NULL THEN 'new' WHEN found IS NULL THEN 'withdrawn' ELSE 'rewritten' END"
        return with_columns(
            changed_df, file="coalesce(found, held)", change=change_expr
        ).select("path", "file.*", "change")

    def _resumed(self, source: FileSource) -> FileClaim:
        """Rebuild the latest claim, deferring files that have since changed to the next run."""
        claimed_df = self.table.applied(self.runs() - 1)
        unchanged_df = claimed_df.where(f"NOT {_IS_WITHDRAWN}").join(
            source.listing(), _FILE_KEY_COLUMNS, "left_semi"
        )
        return FileClaim(
            self.runs(),
            unchanged_df.unionByName(claimed_df.where(_IS_WITHDRAWN)).toArrow(),
        )


def collect_distinct_paths(listing_df: DataFrame) -> list[str]:
    """Collect the distinct paths in a file listing, for use with `FileSource.read`."""
    return listing_df.select("path").distinct().toArrow()["path"].to_pylist()
