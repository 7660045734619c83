"""Data skew handling: group size limits, hot key detection and salted joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from shelfpulse.functions.columns import column_list, with_columns
from shelfpulse.session import checkpoint, checkpoint_with_metrics

MAX_GROUP_ROWS_SETTING = "spark.shelfpulse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# A table that grows with the data gets a broadcast hint only up to this many rows.
MAX_BROADCAST_ROWS = 20_000

# Expected sample count for a key at the size limit. The probability of getting fewer than half is below 1e-9.
_SAMPLES_AT_LIMIT = 128
_SKETCHED_KEYS = 1_000_000
_MAX_SUSPECTS = 1_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key assigned to a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class SizedCheckpoint:
    """Checkpointed `rows` with metrics from the write: the `total` row count, extra `measures`, and skew in `keys`.

    `crowded` holds all rows of every key that may exceed `max_group_rows`, or None if there are no such keys.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    total: int
    crowded: DataFrame | None
    measures: dict


def checkpoint_with_sizes(
    rows: DataFrame, /, *keys: str, **measures: str
) -> SizedCheckpoint:
    """Checkpoint the rows and, in the same job, detect which values of `keys` may have too many rows for one task.

    A write can only observe global aggregates, not per-key counts, so a small random sample of the keys feeds a
    fixed-size frequency sketch, to which each task adds a few entries. A key sampled at least half as often as one
    at the limit is a candidate hot key. If the sketch is saturated, every key is a candidate. This only affects the
    execution plan, never the result.
    """
    limit = max_group_rows(rows.sparkSession)
    key_hash = f"xxhash64({column_list(keys)})"
    candidate_threshold = min(_SAMPLES_AT_LIMIT, limit) / 2
    checkpointed, metrics = checkpoint_with_metrics(
        with_columns(
            rows, _drawn=f"IF(rand(0) < {_SAMPLES_AT_LIMIT / limit}, {key_hash}, NULL)"
        ),
        _total="count(*)",
        _draws="count(_drawn)",
        _frequent=f"approx_top_k(_drawn, {_MAX_SUSPECTS + 1}, {_SKETCHED_KEYS})",
        **measures,
    )
    checkpointed = checkpointed.drop("_drawn")
    candidates = [
        f"{item}L"
        for item, count in metrics["_frequent"]
        if item is not None and count >= candidate_threshold
    ]
    # The sketch retains every key whose sample count exceeds this bound.
    error_bound = 4 * metrics["_draws"] / _SKETCHED_KEYS
    if error_bound >= candidate_threshold or len(candidates) >= _MAX_SUSPECTS:
        candidate_rows = checkpointed
    else:
        candidate_rows = (
            checkpointed.where(f"{key_hash} IN ({', '.join(candidates)})")
            if candidates
            else None
        )
    return SizedCheckpoint(
        checkpointed,
        keys,
        metrics["_total"],
        candidate_rows,
        {name: metrics[name] for name in measures},
    )


def salted_join(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "inner",
    may_be_hot: bool = True,
) -> DataFrame:
    """Join each of `lookups` to `rows` in turn, salting the join keys that are hot in `rows`.

    Keys are counted first unless `may_be_hot` is false, so checkpoint `rows` if its keys are expensive to
    compute. The rows of a hot key are spread over salt buckets in proportion to its size, and only that key's
    lookup rows are replicated to each bucket; without hot keys this is a plain join that writes nothing. Only the
    top `MAX_BROADCAST_ROWS` keys are salted, as any other has too small a fraction of the rows to cause a
    straggler. `how` must be 'inner' or one of the left join types.
    """
    limit = max_group_rows(rows.sparkSession)
    key_hash = f"xxhash64({column_list(on)})"
    hot_keys = (
        rows.selectExpr(f"{key_hash} AS _key")
        .groupBy("_key")
        .count()
        .where(f"count > {limit}")
    )
    if may_be_hot and not hot_keys.isEmpty():
        top_keys = hot_keys.orderBy(desc("count")).limit(MAX_BROADCAST_ROWS)
        salt_counts = broadcast(
            checkpoint(top_keys.selectExpr("_key", f"ceil(count / {limit}) AS _shares"))
        )

        def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined = with_columns(df, _key=key_hash).join(salt_counts, "_key", "left")
            return with_columns(joined, _salt=salt_expr).drop("_key", "_shares")

        # Rows may be exact duplicates, so salt on a checkpointed row ID to stay deterministic across retries.
        rows = checkpoint(with_columns(rows, _row="monotonically_increasing_id()"))
        rows = with_salt(rows, "pmod(xxhash64(_row), coalesce(_shares, 1))")
        lookups = [
            with_salt(lookup, "explode(sequence(0L, coalesce(_shares, 1) - 1))")
            for lookup in lookups
        ]
        on = [*on, "_salt"]
    for lookup in lookups:
        rows = rows.join(lookup, list(on), how)
    return rows.drop("_row", "_salt")
