"""Helpers for any Hadoop-compatible file system. They never overwrite data or delete another run's output."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.defaults import temporary_defaults

_PUBLISHED = "_PUBLISHED"

# One open writer per partition lets a task skip sorting. Above this limit, Spark sorts the remaining rows.
_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class OwnedFolders:
    """Tracks the folders created by one run, which are the only data that run may delete."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, spark: SparkSession, parent: str, prefix: str) -> str:
        """Register and return a fully qualified folder path that is unique across runs."""
        folder = f"{qualify_path(spark, parent)}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._made.add(folder)
        return folder

    def remove(self, spark: SparkSession, folders: Iterable[str]) -> list[str]:
        """Delete the given folders if this run owns them or their parent, and return the deleted paths."""
        owned_folders = [
            folder
            for folder in folders
            if folder in self._made or dirname(folder) in self._made
        ]
        for folder in owned_folders:
            file_system, hadoop_path = locate(spark, folder)
            file_system.delete(hadoop_path, True)
        return owned_folders


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_file_version(spark: SparkSession, path: str) -> str | None:
    """Return a version string built from the file's modification time and size, or None for a folder."""
    file_system, hadoop_path = locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def get_total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob pattern."""
    file_system, path = locate(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob pattern, sorted by path."""
    file_system, hadoop_path = locate(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return dict(
        sorted((status.getPath().toString(), status.getLen()) for status in statuses)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    file_system, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another writer has created {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, hadoop_path = locate(spark, path)
    file_system.create(hadoop_path, False).close()


def publish_table(rows: DataFrame, table: str, *partition_by: str) -> DataFrame:
    """Publish `rows` as a new version of a single-writer Parquet table, and read it back.

    Data is written to a new `run=<n>` folder and committed by a marker file. A job can therefore be rerun
    or retried against the same location, and a failed write leaves the previous version current.
    """
    spark = rows.sparkSession
    existing_runs = [
        int(path.rpartition("=")[2]) for path in find(spark, f"{table}/run=*")
    ]
    folder = f"{table}/run={max(existing_runs, default=0) + 1:08d}"
    with temporary_defaults(spark, _WRITE_DEFAULTS if partition_by else {}):
        rows.write.partitionBy(*partition_by).parquet(folder)
    touch(spark, f"{folder}/{_PUBLISHED}")
    return spark.read.schema(rows.schema).parquet(folder).selectExpr(*rows.columns)


def get_published_path(spark: SparkSession, table: str) -> str:
    """Return the latest committed folder of a table written by `publish_table`. Its other folders may be expired."""
    markers = find(spark, f"{table}/run=*/{_PUBLISHED}")
    if not markers:
        raise FileNotFoundError(f"nothing has been published in {table}")
    return markers[-1].rpartition("/")[0]
