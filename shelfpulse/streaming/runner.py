"""Ingest an input table's files into a streaming table in micro-batches."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.defaults import at_least
from shelfpulse.session import (
    apply_scan_defaults,
    resolve_output_folder,
    state_on_disk,
    temporary_checkpoints,
)
from shelfpulse.sources import files
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.schemas import INPUT_TABLES
from shelfpulse.sources.upsert_table import UpsertTable

CATCH_UP_BATCHES = 3

# By default the file source skips files that are a week older than the newest it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

# Keep files small so that many tasks can read a batch in parallel.
_MAX_FILE_ROWS = 100_000


class StreamingTable(ABC):
    """A table maintained incrementally from the given `columns` of the input table `source`.

    Subclasses are constructed with the `Inputs` and the table's storage folder.
    """

    source: str
    columns: Sequence[str]

    def lay_out_state(self, source_bytes: int) -> int:
        """Size a new stream's state for its source and return the minimum number of shuffle partitions."""
        return 0

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before `foreachBatch`, where filter pushdown and stateful operators are available."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. The batch may be replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""


def store_once(table: UpsertTable, changes: DataFrame, batch_id: int) -> None:
    """Upsert a stateful stream's micro-batch output, unless an earlier attempt already committed it."""
    if batch_id > table.version():
        table.upsert(changes, batch_id)
    else:
        # Spark commits a batch's state only if the batch is fully consumed.
        changes.write.format("noop").mode("append").save()


def start_stream(
    inputs: Inputs,
    table_cls: type[StreamingTable],
    source_path: str,
    folder: str,
    trigger_interval: str | None = None,
    **options: str | int,
) -> StreamingQuery:
    """Stream the Parquet files in `source_path` into the table in `folder`, resuming from its checkpoint.

    The query stops once it has caught up, unless a `trigger_interval` such as '1 minute' is given.
    `options` are passed to Spark's file source.
    """
    apply_scan_defaults(inputs.spark)
    table = table_cls(inputs, folder)
    min_partitions = table.lay_out_state(
        files.get_total_size(inputs.spark, source_path)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints():
            table.absorb(batch, batch_id)

    reader = inputs.spark.readStream.schema(INPUT_TABLES[table_cls.source]).options(
        **NO_FILE_AGE_LIMIT | options
    )
    writer = table.prepare(
        reader.parquet(source_path).select(*table_cls.columns)
    ).writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with state_on_disk(inputs.spark), at_least(
        inputs.spark, "spark.sql.shuffle.partitions", min_partitions
    ):
        return writer.option("checkpointLocation", f"{folder}/progress").start()


def catch_up(
    spark: SparkSession,
    table_cls: type[StreamingTable],
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest all unprocessed source data into the streaming table and return its contents.

    A source folder is streamed in place, regardless of its file count. A single-file source can only
    be overwritten, not appended to, so each version of the file gets its own streaming table.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    source_path = inputs.path(table_cls.source)
    if version := files.get_file_version(spark, source_path):
        folder = f"{folder}/file-{version}"
        source_path = _split_into_files(
            inputs.read(table_cls.source).select(*table_cls.columns), folder
        )
    source_files = (
        spark.read.schema(INPUT_TABLES[table_cls.source])
        .parquet(source_path)
        .inputFiles()
    )
    # Start a new table with a single file to fail fast. A resumed stream must not use this filter,
    # or it would miss files from the batch it has to replay.
    if source_files and not files.find(spark, f"{folder}/progress"):
        start_stream(
            inputs,
            table_cls,
            source_path,
            folder,
            pathGlobFilter=min(source_files).rpartition("/")[2],
        ).awaitTermination()
    files_per_batch = ceil(max(len(source_files) - 1, 1) / (CATCH_UP_BATCHES - 1))
    start_stream(
        inputs, table_cls, source_path, folder, maxFilesPerTrigger=files_per_batch
    ).awaitTermination()
    return table_cls(inputs, folder).read()


def _split_into_files(df: DataFrame, folder: str) -> str:
    """Stage `df` once as multiple files, since a micro-batch reads whole files, and return the staging path."""
    marker_glob = f"{folder}/inbox-*/_COMPLETE"
    if not files.find(df.sparkSession, marker_glob):
        staging_path = f"{folder}/inbox-{uuid.uuid4().hex[:8]}"
        rows_per_file = ceil(df.count() / CATCH_UP_BATCHES)
        df.write.option(
            "maxRecordsPerFile", min(rows_per_file, _MAX_FILE_ROWS)
        ).parquet(staging_path)
        files.touch(df.sparkSession, f"{staging_path}/_COMPLETE")
    return files.find(df.sparkSession, marker_glob)[0].rpartition("/")[0]
