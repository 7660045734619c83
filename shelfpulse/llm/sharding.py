"""Split rows into contiguous, size-balanced shards using a global prefix sum of their byte sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from shelfpulse.llm.rows import wrap_with_row_id, unwrap_rows
from shelfpulse.session import checkpoint, temporary_checkpoints

# Per-record overhead in addition to the text: the 64-bit id.
RECORD_BYTES = 8

_SORT_COLUMNS = ("key", "size", "row_id")


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the size of the id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot`, the row's consecutive index within its shard.

    Rows are sorted by `order_by` and split into `num_shards` equal byte ranges. Each row is assigned to the
    range containing its midpoint, so no shard deviates from its target size by more than the largest row.
    Order by a hash of the id to randomise the corpus, or by a hash of the text to co-locate identical texts.
    Only keys and sizes are sorted.

    `size` defaults to `record_size`; null or negative sizes count as 0. Null keys sort first. Ties are
    broken by size, and every duplicate row gets its own slot, however many there are. Rows are never split,
    so a row larger than a shard can leave adjacent shards empty. Too few rows also leave shards empty.
    Other columns are preserved, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = record_size() if size is None else greatest(size.cast("long"), lit(0))
    wrapped = wrap_with_row_id(docs, key=struct(*order_by), size=size)
    with temporary_checkpoints() as checkpoint_result:
        prefix_sums, total_bytes = _with_prefix_sums(wrapped.select(*_SORT_COLUMNS))
        shard = expr(
            f"CAST(2 * bytes_before + size AS DECIMAL(20)) * {num_shards} div {max(2 * total_bytes, 1)}"
        )
        assigned = checkpoint_result(
            prefix_sums.select(
                "row_id",
                "rank",
                least(shard, lit(num_shards - 1)).cast("int").alias("shard"),
            )
        )
    # Small enough to broadcast: one row per shard.
    first_ranks = broadcast(assigned.groupBy("shard").agg(F.min("rank").alias("first")))
    slots = assigned.join(first_ranks, "shard").withColumn(
        "slot", col("rank") - col("first")
    )
    return unwrap_rows(wrapped.join(slots, "row_id"), "size", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Write a new Parquet table partitioned by `shard`. Within a partition, file name order follows `slot` order."""
    with temporary_checkpoints():
        assign_shards(docs, num_shards, order_by).orderBy(
            "shard", "slot"
        ).write.partitionBy("shard").parquet(path)


def _with_prefix_sums(sizes: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with their global `rank` and `bytes_before`, along with the total size in bytes."""
    partitioned = checkpoint(
        sizes.repartitionByRange(*_SORT_COLUMNS).withColumn(
            "part", spark_partition_id()
        )
    )
    # Small enough to collect: one row per partition.
    totals = sorted(
        partitioned.groupBy("part").agg(count("*"), F.sum("size")).collect()
    ) or [(0, 0, 0)]
    partition_ids, row_counts, byte_counts = zip(*totals)
    offset_columns = {
        "earlier_rows": [0, *accumulate(row_counts[:-1])],
        "earlier_bytes": [0, *accumulate(byte_counts[:-1])],
    }
    offsets = broadcast(
        sizes.sparkSession.createDataFrame(
            pa.table({"part": partition_ids} | offset_columns)
        )
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        "rank": col("earlier_rows") + row_number().over(window) - 1,
        "bytes_before": col("earlier_bytes") + F.sum("size").over(window) - col("size"),
    }
    return partitioned.join(offsets, "part").withColumns(prefix_sums), sum(byte_counts)
