"""Exact running percentiles of a series.

An expanding window would re-sort the history for every row. The two-heap algorithm inserts each value once.
"""

from __future__ import annotations

from heapq import heappop, heappush, heappushpop
from math import isnan

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf, collect_sorted_structs
from shelfpulse.operators.groups import Groups, SplitGroups
from shelfpulse.session import checkpoint


def with_running_percentile(
    df: DataFrame, series: Groups, output_col: str, value_expr: str, level: int
) -> DataFrame:
    """Add the interpolated percentile of the non-null values up to and including each row, ordered by `pos`."""
    pack_expr = collect_sorted_structs(
        "pos",
        "_value",
        *(column for column in df.columns if column not in (*series.keys, "pos")),
    )
    blocks = series.by("_block")
    df = with_columns(df, _value=f"double({value_expr})", _block=series.block_of("pos"))
    if isinstance(series, SplitGroups):
        df = checkpoint(df)
        packed = blocks.aggregate(
            df.repartition(series.partitions, *blocks.keys), _rows=pack_expr
        )
        packed = packed.join(
            _summarise_preceding_blocks(df, series, level), list(blocks.keys), "left"
        )
        state_cols = ["_earlier"]
    else:
        packed = blocks.aggregate(df, _rows=pack_expr)
        state_cols = []
    percentiles = packed.withColumn(
        output_col,
        apply_numpy_udf(
            _percentiles, "array<double>", "_rows._value", str(level), *state_cols
        ),
    )
    unpacked = percentiles.selectExpr(
        *series.keys, f"inline(arrays_zip(_rows, {output_col})) AS (_row, {output_col})"
    )
    return unpacked.selectExpr(*series.keys, "_row.*", output_col).drop("_value")


def _percentiles(values, level, earlier=None):
    num_seen, num_skipped, upper_heap = (
        (earlier.seen, earlier.skipped, sorted(earlier.band.tolist()))
        if earlier
        else (0, 0, [])
    )
    lower_heap, percentiles = [], []
    for value in values.tolist():
        if not isnan(value):
            heappush(upper_heap, -heappushpop(lower_heap, -value))
            num_seen += 1
        if not num_seen:
            percentiles.append(None)
            continue
        rank, remainder = divmod((num_seen - 1) * level, 100)
        while len(lower_heap) <= rank - num_skipped:
            heappush(lower_heap, -heappop(upper_heap))
        percentiles.append(
            -lower_heap[0] + (upper_heap[0] + lower_heap[0]) * remainder / 100
            if remainder
            else -lower_heap[0]
        )
    return percentiles


def _summarise_preceding_blocks(
    df: DataFrame, series: SplitGroups, level: int
) -> DataFrame:
    """Compute the initial state for each block of a split series from its preceding blocks.

    A block shifts the percentile's rank by at most its row count, so it needs only the preceding values within
    that rank distance (`band`), the count of values below them (`skipped`), and the total count (`seen`).
    The band is located using counts per block and bucket of sorted values.
    """
    rank_margin = series.block_rows + 2
    blocks = series.by("_block")
    buckets = series.by("_bucket")
    bucket_blocks = series.by("_bucket", "_block")
    values = df.where("_value IS NOT NULL").selectExpr(*blocks.keys, "pos", "_value")
    values = series.with_position(values, "_place", ["_value", "pos"])
    values = checkpoint(with_columns(values, _bucket=series.block_of("_place")))

    counts = series.attach(
        bucket_blocks.aggregate(values, _count="count(*)"),
        series.aggregate(df, _last="max(_block)"),
    )
    counts = with_columns(
        counts,
        _count=f"sum(_count) {buckets.over('_block')}",
        _until=f"coalesce(lead(_block) {buckets.over('_block')}, _last)",
    )
    counts = with_columns(
        counts.where("_block < _until"), _block="explode(sequence(_block + 1, _until))"
    )
    counts = with_columns(
        counts,
        _skipped=f"sum(_count) {blocks.over('_bucket')} - _count",
        _seen=f"sum(_count) {blocks.over()}",
    )
    target_rank = f"_seen * {level} div 100"
    required_buckets = counts.where(
        f"_skipped <= {target_rank} + {rank_margin} AND _skipped + _count >= {target_rank} - {rank_margin}"
    )

    # Most blocks need the same few buckets, so salt the join key to spread them across all tasks.
    required_buckets = with_columns(
        required_buckets, _salt=f"explode(sequence(0L, {series.partitions - 1}))"
    )
    salted_values = values.selectExpr(
        *buckets.keys,
        f"_place % {series.partitions} AS _salt",
        "_block AS _from",
        "_value",
    )
    bands = required_buckets.join(salted_values, [*buckets.keys, "_salt"]).where(
        "_from < _block"
    )
    return blocks.aggregate(
        bands,
        _earlier="struct(max(_seen) AS seen, min(_skipped) AS skipped, collect_list(_value) AS band)",
    )
