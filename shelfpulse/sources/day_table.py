"""A report table whose daily partitions are published atomically."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched, count
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import text_literal
from shelfpulse.sources import files
from shelfpulse.sources.file_layout import DataFile, FileLayout

DAYS_PER_PASS = 7

# Estimated on-disk row size, used until the table's first write.
INITIAL_BYTES_PER_ROW = 32.0
# After this many passes files are only split, so splitting and merging cannot alternate forever.
_MERGE_PASSES = 8


class _TableIndex(NamedTuple):
    """Table metadata at one version: each day's batch and note, and the last measured bytes per row."""

    version: int
    batches: dict[str, str]
    notes: dict[str, str]
    row_bytes: float


@dataclass
class DayPartitionedTable:
    """A single-writer, Snappy-compressed ORC table partitioned by `dt`.

    Each write goes to a new folder, `batch=<name>/dt=<day>`, and a small versioned index file then commits
    that folder as the day's partition. Readers therefore never see a partial write, a failed rerun loses
    no data, and a job can read one day while writing another. Replaced folders remain on disk; see
    `superseded` and `expire`.

    The latest index is the source of truth. An instance lists the indexes once and afterwards only checks
    for the next version, so earlier batches are never scanned. For SQL access, the index is synced to
    the session catalog as an external table called `name`.
    """

    spark: SparkSession
    location: str
    columns: str
    name: str
    layout: FileLayout
    first_row_bytes: float = INITIAL_BYTES_PER_ROW
    _known: _TableIndex | None = field(default=None, init=False, repr=False)
    _own: files.OwnedFolders = field(
        default_factory=files.OwnedFolders, init=False, repr=False
    )

    def __post_init__(self) -> None:
        self.location = files.qualify_path(self.spark, self.location)

    def create(self, recreate: bool = False) -> DayPartitionedTable:
        """Create the table if it does not exist. With `recreate`, drop it first and start empty."""
        if recreate:
            self._advance(batches={}, notes={})
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        index = self._index()
        if self.spark.catalog.tableExists(self.name):
            # The previous run may have failed between committing the index and updating the catalog.
            latest_batches = {
                day: batch
                for day, batch in index.batches.items()
                if _parse_batch_version(batch) == index.version
            }
            self._mirror(latest_batches, moved=list(latest_batches))
        else:
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self._schema}) USING orc OPTIONS (compression 'snappy') "
                f"PARTITIONED BY (dt) LOCATION {text_literal(self.location)}"
            )
            self._mirror(index.batches, moved=[])
        return self

    def days(self) -> list[str]:
        """Return all committed days, including empty ones."""
        return sorted(self._index().batches)

    def read(self, *days: str) -> DataFrame:
        """Read the given days (all by default). Unpublished days return no rows."""
        folders = self._folders(self._index().batches)
        return self._read(
            [folder for day, folder in folders.items() if not days or day in days]
        )

    def stored_rows(self) -> DataFrame:
        """Read all data files, including superseded ones."""
        return self._read(
            [*self._folders(self._index().batches).values(), *self.superseded()]
        )

    def notes(self) -> dict[str, str]:
        """Return the note published with each day, omitting days without one."""
        return {day: note for day, note in self._index().notes.items() if note}

    def replace(
        self, days: Sequence[str], df: DataFrame, note: str = "", expected_rows: int = 0
    ) -> None:
        """Overwrite only the partitions for `days` with `df` and record `note`. A day with no rows becomes empty.

        Output files always conform to the layout. A reasonably accurate `expected_rows` avoids a rewrite.
        """
        index = self._index()
        batches, files_by_day = self._write(
            days, self.layout.estimated(df, days, expected_rows * index.row_bytes)
        )
        batches, files_by_day = self._refit(batches, files_by_day)
        bytes_written = sum(
            file.bytes for day_files in files_by_day.values() for file in day_files
        )
        row_bytes = bytes_written / expected_rows if expected_rows else index.row_bytes
        self._publish(
            batches, notes=index.notes | dict.fromkeys(days, note), row_bytes=row_bytes
        )

    def compact(self, *days: str) -> list[str]:
        """Rewrite any of the given days (all by default) that violate the layout, and return the rewritten days.

        Only those partitions are read, and their data is unchanged. Days are committed a few at a time, so an
        interrupted run leaves every partition consistent and the next run resumes from there.
        """
        compacted_days = []
        for day_chunk in batched(
            [day for day in self.days() if not days or day in days], DAYS_PER_PASS
        ):
            current_batches = {
                day: batch
                for day, batch in self._index().batches.items()
                if day in day_chunk
            }
            batches, _ = self._refit(current_batches, self._measure(current_batches))
            if changed_batches := dict(batches.items() - current_batches.items()):
                self._publish(changed_batches)
                compacted_days += sorted(changed_batches)
        return compacted_days

    def superseded(self) -> list[str]:
        """List replaced, dropped and orphaned partition folders for the owner's retention policy to expire."""
        index = self._index()
        all_folders = files.find(
            self.spark, f"{self.location}/batch={8 * '[0-9]'}-*/dt=*"
        )
        candidates = {
            folder
            for folder in all_folders
            if _parse_batch_version(basename(dirname(folder))) <= index.version
        }
        return sorted(candidates - set(self._folders(index.batches).values()))

    def expire(self) -> list[str]:
        """Delete the `superseded` folders written by this instance, and return their paths.

        Folders from earlier runs remain listed. DataFrames that still reference a replaced partition become invalid.
        Live folders are never deleted, so an interrupted call leaves the table consistent.
        """
        return self._discard(self.superseded(), {})

    @property
    def _schema(self) -> str:
        return f"{self.columns}, dt STRING COMMENT 'Report day, yyyy-MM-dd'"

    def _folders(self, batches: dict[str, str]) -> dict[str, str]:
        return {
            day: f"{self.location}/{batch}/dt={day}" for day, batch in batches.items()
        }

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        return (
            reader.option("basePath", self.location).orc(list(paths)).drop("batch")
            if paths
            else reader.orc([])
        )

    def _write(
        self, days: Sequence[str], df: DataFrame
    ) -> tuple[dict[str, str], dict[str, list[DataFile]]]:
        """Stage `df` in a new, uncommitted batch and return each day's batch name and files."""
        batch_path = self._own.new(
            self.spark, self.location, f"batch={self._index().version + 1:08d}"
        )
        df.write.partitionBy("dt").orc(batch_path, compression="snappy")
        batches = dict.fromkeys(days, basename(batch_path))
        for folder in self._folders(batches).values():
            files.make_folder(self.spark, folder)
        return batches, self._measure(batches)

    def _measure(self, batches: dict[str, str]) -> dict[str, list[DataFile]]:
        sizes_by_day = {
            day: files.get_file_sizes(self.spark, f"{folder}/*.orc")
            for day, folder in self._folders(batches).items()
        }
        oversized_paths = [
            path
            for sizes in sizes_by_day.values()
            for path, size in sizes.items()
            if self.layout.is_too_large(size)
        ]
        file_stats = (
            self._read(oversized_paths)
            .groupBy("dt", "_metadata.file_name")
            .count()
            .collect()
            if oversized_paths
            else []
        )
        row_counts = {(day, name): row_count for day, name, row_count in file_stats}
        return {
            day: [
                DataFile(basename(path), size, row_counts.get((day, basename(path)), 1))
                for path, size in sizes.items()
            ]
            for day, sizes in sizes_by_day.items()
        }

    def _refit(
        self, batches: dict[str, str], files_by_day: dict[str, list[DataFile]]
    ) -> tuple[dict[str, str], dict[str, list[DataFile]]]:
        """Rewrite partitions until all conform to the layout, deleting staged folders that become obsolete."""
        for pass_index in count():
            allow_merge = pass_index < _MERGE_PASSES
            to_rewrite = {
                day: day_files
                for day, day_files in files_by_day.items()
                if self.layout.misses(day_files, allow_merge)
            }
            if not to_rewrite:
                return batches, files_by_day
            source_folders = list(
                self._folders({day: batches[day] for day in to_rewrite}).values()
            )
            new_batches, new_files = self._write(
                list(to_rewrite),
                self.layout.measured(
                    self._read(source_folders), to_rewrite, allow_merge
                ),
            )
            batches, files_by_day = batches | new_batches, files_by_day | new_files
            self._discard(source_folders, batches)

    def _discard(
        self, folders: Sequence[str], staged_batches: dict[str, str]
    ) -> list[str]:
        """Delete the given folders if owned by this instance and not live or staged, then any unused batch folders."""
        in_use = {
            folder
            for batches in (self._index().batches, staged_batches)
            for folder in self._folders(batches).values()
        }
        removed = self._own.remove(self.spark, sorted(set(folders) - in_use))
        self._own.remove(self.spark, {*map(dirname, removed)} - {*map(dirname, in_use)})
        return removed

    def _publish(self, batches: dict[str, str], **changes) -> None:
        previous_batches = self._index().batches
        self._advance(batches=previous_batches | batches, **changes)
        self._mirror(batches, moved=[day for day in batches if day in previous_batches])

    def _mirror(self, batches: dict[str, str], moved: Sequence[str]) -> None:
        """Sync partition locations to the catalog. `moved` must list any days that may already be registered."""
        folders = {
            day: text_literal(folder) for day, folder in self._folders(batches).items()
        }
        if folders:
            partitions = " ".join(
                f"{_format_partition_spec(day)} LOCATION {folder}"
                for day, folder in folders.items()
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        for day in moved:
            self.spark.sql(
                f"ALTER TABLE {self.name} {_format_partition_spec(day)} SET LOCATION {folders[day]}"
            )

    def _index_path(self, version: int) -> str:
        return f"{self.location}/_index/{version:08d}.json"

    def _index(self) -> _TableIndex:
        if self._known is None:
            index_paths = files.find(self.spark, f"{self.location}/_index/*.json")
            version = max(
                (int(basename(path).removesuffix(".json")) for path in index_paths),
                default=0,
            )
            self._known = _TableIndex(0, {}, {}, self.first_row_bytes)
        else:
            version = self._known.version
            while files.exists(self.spark, self._index_path(version + 1)):
                version += 1
        if version > self._known.version:
            self._known = _TableIndex(
                **json.loads(files.read_text(self.spark, self._index_path(version)))
            )
        return self._known

    def _advance(self, **changes) -> None:
        previous_index = self._index()
        index = previous_index._replace(version=previous_index.version + 1, **changes)
        files.write_text(
            self.spark, self._index_path(index.version), json.dumps(index._asdict())
        )
        self._known = index


def _parse_batch_version(batch: str) -> int:
    """Parse the target index version from a batch name."""
    return int(batch.removeprefix("batch=").partition("-")[0])


def _format_partition_spec(day: str) -> str:
    return f"PARTITION (dt = {text_literal(day)})"
