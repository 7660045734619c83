"""A keyed, merge-on-read Parquet table whose upserts write only the changed rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from shelfpulse.functions.columns import column_list, aliased_exprs, with_columns
from shelfpulse.sources import files

_VERSION_COLUMN = "_version"
_COMMIT_MARKER = "_COMMITTED"
_DELTA_FOLDER_GLOB = f"{12 * '[0-9]'}-{12 * '[0-9]'}-*"

_ZONES = "_ZONES"
# Zone IDs wrap modulo this value to bound the zone lists. At worst, a collision causes an unnecessary merge.
_MAX_ZONES = 4096

MergeFunction = Callable[[DataFrame], DataFrame]


def appended(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the merge function for append-only tables."""
    return rows


def keep_latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps all rows from the latest version of each key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_version = (
            f"max({_VERSION_COLUMN}) OVER (PARTITION BY {column_list(keys)})"
        )
        return (
            with_columns(rows, _newest=latest_version)
            .where(f"{_VERSION_COLUMN} = _newest")
            .drop("_newest")
        )

    return merge


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that sums each value column by key."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = {
            name: f"sum({name})"
            for name in rows.columns
            if name not in (*keys, _VERSION_COLUMN)
        }
        return rows.groupBy(*keys).agg(*aliased_exprs(**sums))

    return merge


class _DeltaFolder(NamedTuple):
    """A folder holding the merged changes of versions `first` through `last`."""

    path: str
    first: int
    last: int

    @classmethod
    def at(cls, path: str) -> _DeltaFolder:
        return cls(path, *map(int, path.rpartition("/")[2].split("-")[:2]))


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table of versioned delta folders, which `merge` reconciles on read.

    A folder becomes visible once its commit marker exists, so an interrupted write leaves the table intact. Every
    `fan_in` folders of equal version span are compacted into one, so readers open few folders and each row is
    rewritten at most O(log n) times. Compacted folders stay on disk; see `superseded` and `expire`.

    With `keep_latest_by`, a row matching the `deleted` predicate is a tombstone for its key. Tombstones are hidden
    from reads and retained only until they have been compacted with all older rows.

    `zone` is an integer expression that depends only on the key, such as its day. Each write records its folder's
    zones for data skipping. Reads shuffle only the zones present in multiple folders, and lookups open only the
    folders containing the requested zones, so neither shuffle grows with data that no longer changes.
    """

    spark: SparkSession
    location: str
    schema: str
    merge: MergeFunction
    fan_in: int = 16
    deleted: str | None = None
    zone: str | None = None
    _own: files.OwnedFolders = field(
        default_factory=files.OwnedFolders, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((folder.last for folder in self._committed()), default=-1)

    def upsert(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `changes`, which must already be merged by key, and return them as stored.

        An already committed `version` is skipped, which makes replaying a streaming
        batch idempotent.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            self._commit(changes, version, version)
            self._compact(version)
        return self.applied(version)

    def applied(self, version: int) -> DataFrame:
        """Return the rows written by the given version."""
        return self._merged(self._written_by(version))

    def applied_zones(self, version: int) -> set[int]:
        """Return the zones of the rows written by the given version."""
        return set().union(*map(self._zones, self._written_by(version)))

    @property
    def zones_aggregate(self) -> str:
        """A SQL aggregate that collects the zones for `look_up` from any rows with the table's key columns."""
        return f"collect_set({self._zone_number})"

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the merged table. `key_filter` filters rows by key before the merge to reduce the shuffle."""
        folders = self._current()
        if key_filter or not self.zone or len(folders) < 2:
            return self._live(self._merged(folders, key_filter))
        folder_zones = {folder: self._zones(folder) for folder in folders}
        zone_counts = Counter(zone for zones in folder_zones.values() for zone in zones)
        shared_zones = {zone for zone, count in zone_counts.items() if count > 1}
        is_shared = self._among(shared_zones)
        disjoint_df = self._scan(
            [folder for folder in folders if folder_zones[folder] - shared_zones]
        ).where(f"NOT {is_shared}")
        merged_df = self._merged(
            [folder for folder in folders if folder_zones[folder] & shared_zones],
            lambda rows: rows.where(is_shared),
        )
        return self._live(disjoint_df.drop(_VERSION_COLUMN).unionByName(merged_df))

    def look_up(self, keys: DataFrame, zones: Iterable[int]) -> DataFrame:
        """Return the merged rows matching `keys`. Every key must belong to one of `zones`."""
        target_zones = set(zones)
        folders = [
            folder for folder in self._current() if self._zones(folder) & target_zones
        ]
        zone_predicate = self._among(target_zones)
        return self._live(
            self._merged(
                folders,
                lambda rows: rows.where(zone_predicate).join(
                    keys, keys.columns, "left_semi"
                ),
            )
        )

    def consolidate(self) -> None:
        """Compact the table into one folder, leaving replaced rows only in `superseded` folders."""
        self._unite(self._current())

    def superseded(self, replayable: bool = True) -> list[str]:
        """Return the obsolete folders, which the owner's retention policy can expire.

        If `replayable` is true, the latest upsert's folder is retained even if it has been compacted.
        """
        committed = self._committed()
        current = self._current()
        latest_version = self.version()

        def is_obsolete(folder: _DeltaFolder) -> bool:
            return folder not in current and (
                folder.last < latest_version or (not replayable and folder in committed)
            )

        return [
            path
            for path in files.find(self.spark, f"{self.location}/{_DELTA_FOLDER_GLOB}")
            if is_obsolete(_DeltaFolder.at(path))
        ]

    def expire(self) -> list[str]:
        """Compact the table, delete the obsolete folders written by this instance, and return their paths.

        Folders from earlier runs stay `superseded`. Previously read DataFrames become invalid, and the latest upsert
        can no longer be replayed by version. An interrupted expiry leaves the table intact.
        """
        self.consolidate()
        return self._own.remove(self.spark, self.superseded(replayable=False))

    def stored_rows(self) -> DataFrame:
        """Return the rows in all committed data files, including replaced rows."""
        return self.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in self._committed())
        )

    @property
    def _zone_number(self) -> str:
        return f"pmod(coalesce({self.zone or 0}, 0), {_MAX_ZONES})"

    def _among(self, zones: set[int]) -> str:
        return (
            f"{self._zone_number} IN ({', '.join(map(str, sorted(zones)))})"
            if zones
            else "false"
        )

    def _zones(self, folder: _DeltaFolder) -> set[int]:
        """Return the folder's zones, or all possible zones if it was written without a `zone`."""
        if not files.exists(self.spark, zones_path := f"{folder.path}/{_ZONES}"):
            return set(range(_MAX_ZONES))
        return set(map(int, files.read_text(self.spark, zones_path).split()))

    def _scan(self, folders: list[_DeltaFolder]) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, {_VERSION_COLUMN} BIGINT"
        ).parquet(*(folder.path for folder in folders))

    def _merged(
        self,
        folders: list[_DeltaFolder],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        stored_df = self._scan(folders)
        rows = key_filter(stored_df) if key_filter else stored_df
        merged_df = self.merge(rows) if len(folders) > 1 else rows
        return merged_df.selectExpr(*stored_df.columns[:-1])

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.where(f"({self.deleted}) IS NOT TRUE") if self.deleted else rows

    def _commit(self, rows: DataFrame, first_version: int, last_version: int) -> None:
        folder = self._own.new(
            self.spark, self.location, f"{first_version:012d}-{last_version:012d}"
        )
        versioned_df = with_columns(rows, **{_VERSION_COLUMN: f"{last_version}L"})
        if self.zone:
            versioned_df.observe(
                observation := Observation(), *aliased_exprs(zones=self.zones_aggregate)
            ).write.parquet(folder)
            files.write_text(
                self.spark,
                f"{folder}/{_ZONES}",
                " ".join(map(str, sorted(observation.get["zones"]))),
            )
        else:
            versioned_df.write.parquet(folder)
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _compact(self, version: int) -> None:
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            self._unite(
                [folder for folder in self._current() if folder.first > version - span]
            )

    def _unite(self, folders: list[_DeltaFolder]) -> None:
        if len(folders) > 1:
            rows = self.read() if folders == self._current() else self._merged(folders)
            # Sort by the leading columns so that filters on them can skip most files.
            self._commit(
                rows.orderBy(rows.columns[:2]), folders[0].first, folders[-1].last
            )

    def _committed(self) -> list[_DeltaFolder]:
        markers = files.find(self.spark, f"{self.location}/*/{_COMMIT_MARKER}")
        return [_DeltaFolder.at(marker.rpartition("/")[0]) for marker in markers]

    def _written_by(self, version: int) -> list[_DeltaFolder]:
        return [
            folder
            for folder in self._committed()
            if folder.first == folder.last == version
        ]

    def _current(self) -> list[_DeltaFolder]:
        """Return the committed folders not covered by a wider version range, oldest first."""
        current = []
        for folder in sorted(
            self._committed(), key=lambda delta: (delta.first, -delta.last)
        ):
            if not current or folder.first > current[-1].last:
                current.append(folder)
        return current
