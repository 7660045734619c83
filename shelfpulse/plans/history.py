"""The persisted metric history used for merging and monitoring, and its incremental refresh job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import with_columns
from shelfpulse.operators.series import changes
from shelfpulse.operators.series.changes import LOAD_COLUMNS, POINT_KEYS
from shelfpulse.operators.series.points import last_loaded
from shelfpulse.session import (
    checkpoint,
    checkpoint_with_metrics,
    temporary_checkpoints,
)
from shelfpulse.sources import schemas
from shelfpulse.sources.manifest import (
    FileClaim,
    FileManifest,
    FileSource,
    collect_distinct_paths,
)
from shelfpulse.sources.upsert_table import UpsertTable, appended, keep_latest_by

_DAY = "unix_date(date(ds))"


@dataclass(frozen=True)
class MetricHistory:
    """Deduplicated metric history with incremental file ingestion.

    `points` has one row per point: the finite value with the latest `loaded_at`, with ties broken by greatest value.
    Each point tracks its source file. If that file is rewritten or withdrawn, the point falls back to its latest
    remaining load, or is deleted. Loads without a source file are stored in `unfiled` to support this fallback.

    A run has five steps, each committed atomically: claim the changed files in `manifest`, write change counts to
    `counts`, record the values to be replaced in `revisions`, upsert `points`, and append to `log`. The next run
    resumes an interrupted one with the same files. Committed counts and revisions are reused and the points upsert
    is idempotent, so no row is lost or double-counted.
    """

    points: UpsertTable
    unfiled: UpsertTable
    manifest: FileManifest
    counts: UpsertTable
    revisions: UpsertTable
    log: UpsertTable

    @classmethod
    def open(cls, spark: SparkSession, state_dir: str) -> MetricHistory:
        return cls(
            UpsertTable(
                spark,
                f"{state_dir}/history",
                schemas.HISTORY,
                keep_latest_by(*POINT_KEYS),
                deleted="y IS NULL",
                zone=_DAY,
            ),
            UpsertTable(
                spark,
                f"{state_dir}/history_unfiled",
                schemas.METRIC_POINTS,
                last_loaded,
                zone=_DAY,
            ),
            FileManifest.open(spark, f"{state_dir}/history_files"),
            UpsertTable(
                spark, f"{state_dir}/history_counts", schemas.HISTORY_COUNTS, appended
            ),
            UpsertTable(
                spark,
                f"{state_dir}/history_revisions",
                schemas.HISTORY_REVISIONS,
                appended,
            ),
            UpsertTable(
                spark, f"{state_dir}/history_log", schemas.HISTORY_LOG, appended
            ),
        )

    def runs(self) -> int:
        """Return the number of completed runs."""
        return self.log.version() + 1

    def read(self) -> DataFrame:
        """Return the current points with their load timestamps."""
        return self.points.read().drop("origin")

    def refresh(
        self, source_path: str, log_idle: bool = True, withdraw_missing: bool = False
    ) -> DataFrame:
        """Ingest new or rewritten files from `source_path` and return the new log rows.

        If `log_idle` is false and no files changed, no run is recorded and nothing is written. Points from deleted
        files are retained unless `withdraw_missing` is set.
        """
        source = FileSource(self.points.spark, source_path, schemas.METRIC_POINTS)
        completed_runs = self.runs()
        for claim in self.manifest.due(
            source, completed_runs, withdraw_missing, log_idle
        ):
            self._take_in(source, claim)
        return self.log.read().where(f"run > {completed_runs}")

    def merge(self, loads: DataFrame) -> None:
        """Idempotently upsert loads that have no source file, such as those from a feed."""
        incoming = with_columns(
            self.unfiled.upsert(last_loaded(loads)), origin="CAST(NULL AS BIGINT)"
        )
        stored = self.points.look_up(
            incoming.select(POINT_KEYS),
            self.unfiled.applied_zones(self.unfiled.version()),
        )
        self._apply(changes.compare_with_stored(incoming, stored))

    def _take_in(self, source: FileSource, claim: FileClaim) -> None:
        version = claim.run - 1
        with temporary_checkpoints():
            diff = self._effects(source, claim)
            counts = self.counts.upsert(changes.count_changes(diff), version)
            if claim.files.num_rows:
                if self.points.version() >= 0:
                    self.revisions.upsert(
                        with_columns(changes.revisions(diff), run=str(claim.run)),
                        version,
                    )
                self._apply(diff)
        report = changes.with_series_stats(
            counts, self.log.applied(version - 1), self.points.read()
        )
        self.log.upsert(with_columns(report, run=str(claim.run)), version)

    def _effects(self, source: FileSource, claim: FileClaim) -> DataFrame:
        """Diff the claimed files against only the stored points they contain or previously supplied."""
        outdated = claim.outdated
        outdated_keys = (
            [self.points.read(lambda df: df.where(outdated)).select(POINT_KEYS)]
            if outdated
            else []
        )
        incoming = changes.deduplicate_loads(source.read(claim.paths), *outdated_keys)
        incoming, stats = checkpoint_with_metrics(
            incoming, days=self.points.zones_aggregate
        )
        stored = self.points.look_up(incoming.select(POINT_KEYS), stats["days"])
        stored = (
            checkpoint(stored) if self.points.version() >= 0 else self.points.read()
        )
        diff = changes.compare_with_stored(incoming, stored, outdated)
        if outdated and (
            fallbacks := self._earlier_loads(
                source, claim.run, diff.where("falls").select(POINT_KEYS)
            )
        ):
            return checkpoint(
                changes.compare_with_stored(
                    changes.deduplicate_loads(incoming, *fallbacks), stored, outdated
                )
            )
        return diff

    def _earlier_loads(
        self, source: FileSource, run: int, keys: DataFrame
    ) -> list[DataFrame]:
        """Return the remaining loads for `keys` from before `run`. Min/max bounds let the scan skip most row groups."""
        bound_exprs = {
            name: f"array(string(min({name})), string(max({name})))"
            for name in POINT_KEYS
        }
        keys, bounds = checkpoint_with_metrics(keys, **bound_exprs)
        if None in bounds["ds"]:
            return []
        in_bounds = " AND ".join(
            f"{name} BETWEEN '{low}' AND '{high}'"
            for name, (low, high) in bounds.items()
        )
        file_loads = source.read(
            collect_distinct_paths(self.manifest.intact(source).where(f"run < {run}"))
        )
        return [
            loads.where(in_bounds).join(keys, POINT_KEYS, "left_semi")
            for loads in (file_loads, self.unfiled.read())
        ]

    def _apply(self, diff: DataFrame) -> None:
        self.points.upsert(diff.where("wins").select(*POINT_KEYS, *LOAD_COLUMNS))


def refresh_history(
    spark: SparkSession, source: str, state_dir: str, withdraw_missing: bool = False
) -> DataFrame:
    """Run the scheduled incremental refresh of the history in `state_dir` from the metric loads in `source`.

    All unprocessed files are ingested, including late arrivals. A rewritten file replaces its previous contents,
    and with `withdraw_missing` a deleted file's loads are removed. Other files are reread only to find fallback
    values for the affected points.

    Returns one row per series delivered so far, with the `run`, the number of rows read (`n_read`), the number of
    points inserted (`n_inserted`), updated (`n_updated`) and deleted (`n_removed`), the total stored after the run
    (`n_points`), and the latest point's `ds` and `y`.
    """
    return MetricHistory.open(spark, state_dir).refresh(
        source, withdraw_missing=withdraw_missing
    )


def history_revisions(
    spark: SparkSession, state_dir: str, after_run: int = 0
) -> DataFrame:
    """Return the values replaced by runs after `after_run`, to identify series whose earlier results may be invalid.

    There is one row per `run` and point, with `y_before` and the new `y`, which is null if the point was deleted.
    Inserts and changes made by a feed between runs do not count as revisions.
    """
    revisions = MetricHistory.open(spark, state_dir).revisions.read()
    return revisions.where(revisions["run"] > after_run)
