"""Spark session setup, and the shared folder used for checkpoints and default outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from shelfpulse.defaults import apply_defaults, temporary_defaults
from shelfpulse.functions.columns import aliased_exprs
from shelfpulse.sources import files

# Minimum and maximum scan split sizes. Spark's 4 MiB minimum fits a million log rows, leaving most cores idle
# on small inputs. Its 128 MiB maximum fits so many rows that aggregations exceed task memory and spill.
_SCAN_DEFAULTS = {
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(32 * 1024 * 1024),
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The default state store keeps all streaming state on the heap. RocksDB keeps it on disk and uploads only changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfpulse").config(
        map=_SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_scan_defaults(spark: SparkSession) -> None:
    """Apply defaults for any file scan settings the user has not configured."""
    apply_defaults(spark, _SCAN_DEFAULTS)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless the user configured otherwise."""
    with temporary_defaults(spark, _STATE_DEFAULTS):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as set by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpulse-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/shelfpulse-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared folder, so they survive executor loss.

    `DataFrame.checkpoint` would retain Spark's size estimate. Estimates multiply at every join, and in a
    loop they eventually take longer to compute than the job itself. A table reports its actual size, which
    gives accurate broadcast decisions, and supports column pruning and predicate pushdown.
    """
    return _write_checkpoint(rows, _cleanup_stack.get())


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Return a `checkpoint` of `rows` and aggregate metrics, observed during the write to avoid an extra job."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *aliased_exprs(**aggregates))),
        observation.get,
    )


def cached(rows: DataFrame) -> DataFrame:
    """Eagerly cache `rows` on the executors. Unlike a checkpoint, this preserves partitioning.

    Lineage is not truncated, so partitions on a lost executor are recomputed.
    """
    if not rows.is_cached:
        rows.persist()
        if (cleanup := _cleanup_stack.get()) is not None:
            cleanup.callback(rows.unpersist)
        # Downstream plans only see the partitioning once the cache is materialized.
        rows.count()
    return rows


@contextmanager
def temporary_checkpoints() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the checkpoints created in this context and unpersist the DataFrames cached in it.

    Results must be written out or passed to the yielded function, which creates a checkpoint that
    outlives the context.
    """
    parent_cleanup = _cleanup_stack.get()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield lambda rows: _write_checkpoint(rows, parent_cleanup)


def _write_checkpoint(rows: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    folder = f"{get_shared_folder(spark)}/shelfpulse-checkpoint-{uuid.uuid4().hex}"
    if cleanup is not None:
        file_system, path = files.locate(spark, folder)
        cleanup.callback(file_system.delete, path, True)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
