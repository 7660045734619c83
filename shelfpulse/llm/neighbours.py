"""Pair each document with the next one by id, avoiding a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lead

from shelfpulse.functions.columns import sql_number_array, with_columns

_BLOCKS_PER_TASK = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the `next_text` by descending id, wrapping around. Null texts become empty strings.

    Ids are range-partitioned into blocks by quantile, and the leading rows of each block are replicated to
    the end of the previous block. Null ids sort last, and ties on id are broken by text.
    """
    docs = docs.selectExpr("CAST(doc_id AS BIGINT)", "coalesce(text, '') AS text")
    n_blocks = _BLOCKS_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = sql_number_array(
        (block + 1) / n_blocks for block in range(n_blocks)
    )
    quantiles = (
        docs.selectExpr(
            f"percentile_approx(doc_id, {probabilities}, {10 * n_blocks})"
        ).first()[0]
        or []
    )
    boundaries = sorted(set(quantiles[:-1]), reverse=True)
    steps = sql_number_array(
        1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))
    )
    boundary_expr = (
        f"get(CAST({sql_number_array(boundaries)} AS ARRAY<BIGINT>), found + step - 1)"
    )
    binary_search_expr = f"aggregate({steps}, 0, (found, step) -> IF({boundary_expr} >= doc_id, found + step, found))"
    partitioned = with_columns(
        docs, block=f"IF(doc_id IS NULL, {len(boundaries)}, {binary_search_expr})"
    )
    # Collects only one row per non-empty block.
    max_ids = sorted(partitioned.groupBy("block").agg(F.max("doc_id")).collect())
    if not max_ids:
        return docs.withColumn("next_text", col("text"))
    ring = (
        f"({block}, {'NULL' if max_id is None else max_id}, {max_ids[i - 1].block})"
        for i, (block, max_id) in enumerate(max_ids)
    )
    ring = docs.sparkSession.sql(
        f"VALUES {', '.join(ring)} AS ring(block, top, previous)"
    )
    replica_flag_expr = "explode(IF(doc_id <=> top, array(false, true), array(false)))"
    replicated = with_columns(
        partitioned.join(broadcast(ring), "block"), lent=replica_flag_expr
    )
    replicated = with_columns(replicated, block="IF(lent, previous, block)")
    next_text = lead("text").over(
        Window.partitionBy("block").orderBy("lent", desc("doc_id"), "text")
    )
    return (
        replicated.withColumn("next_text", next_text)
        .where("NOT lent")
        .select("doc_id", "text", "next_text")
    )
