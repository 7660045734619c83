"""Skew-tolerant window functions and group aggregations.

A window function sends all rows of a group to one task. That is the fastest plan for normal-sized
groups but fails on very large ones. `group_by_size` therefore counts the rows in each group and
splits the DataFrame in two: `WholeGroups` handles normal-sized groups with plain windows after a single
shuffle, and `SplitGroups` computes the same results for oversized groups block by block. An operator
is written once, as a function of `(rows, groups)`, and `GroupedRows.apply` runs it on both parts.

Expressions are SQL strings. Sorting is ascending with nulls first; negate a number to sort descending.
Group keys must not be null. Percentile and lookback methods expect time series: `ds` must be unique
within each group, and lookback methods also require `pos`, the zero-based row index ordered by `ds`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfpulse.functions.columns import (
    column_list,
    aliased_exprs,
    sql_number_array,
    with_columns,
)
from shelfpulse.operators.skew import (
    MAX_BROADCAST_ROWS,
    SizedCheckpoint,
    max_group_rows,
    salted_join,
)
from shelfpulse.session import cached, checkpoint, checkpoint_with_metrics

_ROWS_PER_TASK = 2_000_000
_MAX_TASKS = 200_000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class Groups(ABC):
    """Strategy for distributing rows grouped by `keys` across `partitions` tasks."""

    keys: tuple[str, ...]
    partitions: int

    def aggregate(self, rows: DataFrame, /, **aggregates: str) -> DataFrame:
        """Aggregate to one row per group."""
        return rows.groupBy(*self.keys).agg(*aliased_exprs(**aggregates))

    def over(self, *order: str, frame: str = "") -> str:
        """Build an OVER clause partitioned by the group keys. Use only when groups are known to be small."""
        order_clause = f"ORDER BY {', '.join(order)}" if order else ""
        return f"OVER (PARTITION BY {column_list(self.keys)} {order_clause} {frame})"

    @abstractmethod
    def by(self, *keys: str, fan_out: int | None = None) -> Groups:
        """Add grouping keys. `fan_out` is the maximum number of subgroups per group, if known."""

    @abstractmethod
    def gather(self, rows: DataFrame) -> DataFrame:
        """Shuffle the rows into the partitioning that the other methods reuse."""

    @abstractmethod
    def block_of(self, position: str) -> str:
        """Return an expression mapping a position within a group to the ID of its task-sized block."""

    @abstractmethod
    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join a lookup table that has few rows per group."""

    def attach(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table that has at most one row per group."""
        return self.join(rows, lookup, how)

    @abstractmethod
    def with_totals(self, rows: DataFrame, /, **aggregates: str) -> DataFrame:
        """Add group-level aggregates to every row. Each expression must be a single aggregate call."""

    @abstractmethod
    def with_running_sum(
        self, rows: DataFrame, name: str, value: str, order: Sequence[str]
    ) -> DataFrame:
        """Add the cumulative sum of `value`, including the current row. `order` must be unique within a group."""

    @abstractmethod
    def with_position(
        self, rows: DataFrame, name: str = "pos", order: Sequence[str] = ("ds",)
    ) -> DataFrame:
        """Add a zero-based row index. `order` must be unique within a group."""

    @abstractmethod
    def with_rank(self, rows: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
        """Rank the rows from 1; ties share a rank and leave gaps."""

    @abstractmethod
    def percentile(
        self, rows: DataFrame, value: str, level: int | str
    ) -> tuple[DataFrame, str]:
        """Return the prepared rows and an aggregate expression for the exact, interpolated percentile, ignoring nulls.

        `level` is an integer percentage, or a column that is constant within a group.
        """

    def with_percentile(
        self, rows: DataFrame, name: str, value: str, level: int | str
    ) -> DataFrame:
        """Add the group's `percentile` to every row."""
        prepared_df, percentile_expr = self.percentile(rows, value, level)
        return self.with_totals(prepared_df, **{name: percentile_expr}).selectExpr(
            *rows.columns, name
        )

    @abstractmethod
    def with_recent(
        self, rows: DataFrame, name: str, aggregate: str, width: int
    ) -> DataFrame:
        """Add a rolling aggregate over the `width` rows ending at each row; null until the window is full."""

    @abstractmethod
    def with_lagged(
        self, rows: DataFrame, name: str, value: str, offset: str
    ) -> DataFrame:
        """Add `value` lagged by `offset` rows. The offset must be positive and constant per group."""

    @abstractmethod
    def with_as_of(
        self, rows: DataFrame, name: str, value: str, days: int
    ) -> DataFrame:
        """Add `value` from the latest row whose `ds` is at least `days` days earlier."""

    def with_previous(self, rows: DataFrame, name: str, value: str) -> DataFrame:
        """Add `value` from the previous row."""
        return self.with_recent(rows, name, f"first({value})", 2)

    def with_trailing_mean(
        self, rows: DataFrame, name: str, value: str, width: int | str
    ) -> DataFrame:
        """Add a rolling mean over the `width` rows ending at each row; null until the window is full.

        `width` may be a column that is constant within a group. The group is then split into segments of
        that length, and each window sum is a suffix sum of one segment plus a prefix sum of the next. Unlike
        subtracting cumulative sums, this prevents one huge value from degrading the precision of later means.
        """
        if isinstance(width, int):
            return self.with_recent(rows, name, f"avg({value})", width)
        segments = self.by("_run")
        rows = with_columns(rows, _run=f"pos div {width}")
        rows = segments.with_running_sum(rows, "_head", value, ["pos"])
        rows = segments.with_running_sum(rows, "_tail", value, ["-pos"])
        rows = self.with_lagged(rows, "_rest", "_tail", f"greatest({width} - 1, 1)")
        mean_expr = f"IF((pos + 1) % {width} = 0, _head, _head + _rest) / {width}"
        return with_columns(rows, **{name: mean_expr}).drop(
            "_run", "_head", "_tail", "_rest"
        )


@dataclass(frozen=True)
class WholeGroups(Groups):
    """Strategy for groups that are each known to fit in a single task."""

    def by(self, *keys, fan_out=None):
        return replace(self, keys=(*self.keys, *keys))

    def gather(self, rows):
        return rows.repartition(self.partitions, *self.keys)

    def block_of(self, position):
        return "0L"

    def join(self, rows, lookup, how="inner"):
        return rows.join(lookup, list(self.keys), how)

    def with_totals(self, rows, /, **aggregates):
        return with_columns(
            rows, **{name: f"{sql} {self.over()}" for name, sql in aggregates.items()}
        )

    def with_running_sum(self, rows, name, value, order):
        return with_columns(
            rows, **{name: f"sum({value}) {self.over(*order, frame=_CUMULATIVE_FRAME)}"}
        )

    def with_position(self, rows, name="pos", order=("ds",)):
        return with_columns(rows, **{name: f"row_number() {self.over(*order)} - 1L"})

    def with_rank(self, rows, name, order):
        return with_columns(rows, **{name: f"rank() {self.over(*order)}"})

    def percentile(self, rows, value, level):
        if isinstance(level, int):
            return rows, f"percentile({value}, {level / 100})"
        # The built-in `percentile` only accepts a constant level.
        index_expr = f"row_number() {self.over(f'{value} NULLS LAST')} - 1"
        return with_columns(
            rows, _place=index_expr, _values=f"count({value}) {self.over()}"
        ), _interpolated_percentile_expr(value, level)

    def with_recent(self, rows, name, aggregate, width):
        window = self.over(
            "ds", frame=f"ROWS BETWEEN {width - 1} PRECEDING AND CURRENT ROW"
        )
        return with_columns(
            rows, **{name: f"IF(pos >= {width - 1}, {aggregate} {window}, NULL)"}
        )

    def with_previous(self, rows, name, value):
        return with_columns(rows, **{name: f"lag({value}) {self.over('ds')}"})

    def with_lagged(self, rows, name, value, offset):
        # `lag` only accepts a constant offset, so partition by position modulo the offset and lag by 1.
        phased_df = with_columns(rows, _phase=f"pos % {offset}")
        return self.by("_phase").with_previous(phased_df, name, value).drop("_phase")

    def with_as_of(self, rows, name, value, days):
        as_of_frame = (
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{days}' DAY PRECEDING"
        )
        return with_columns(
            rows, **{name: f"last({value}) {self.over('ds', frame=as_of_frame)}"}
        )


@dataclass(frozen=True)
class SplitGroups(Groups):
    """Strategy that splits groups into blocks of about `block_rows`, so no task processes an entire group.

    `members` holds the group keys. `count` is an upper bound on the number of groups, or None if unknown.
    """

    block_rows: int
    members: DataFrame
    count: int | None

    def by(self, *keys, fan_out=None):
        count = self.count * fan_out if self.count and fan_out else None
        return replace(self, keys=(*self.keys, *keys), count=count)

    def gather(self, rows):
        return rows

    def block_of(self, position):
        return f"({position}) div {self.block_rows}"

    def join(self, rows, lookup, how="inner"):
        return salted_join(checkpoint(rows), [lookup], self.keys, how)

    def attach(self, rows, lookup, how="inner"):
        if self.count is None or self.count > MAX_BROADCAST_ROWS:
            return self.join(rows, lookup, how)
        filtered_lookup = lookup.join(
            broadcast(self.members), self.members.columns, "left_semi"
        )
        return rows.join(broadcast(checkpoint(filtered_lookup)), list(self.keys), how)

    def with_totals(self, rows, /, **aggregates):
        rows = checkpoint(rows)
        return self.attach(rows, self.aggregate(rows, **aggregates))

    def with_running_sum(self, rows, name, value, order):
        partitioned_df = rows.repartitionByRange(
            self.partitions, *self.keys, *map(expr, order)
        )
        partitioned_df = checkpoint(
            with_columns(partitioned_df, _range="spark_partition_id()")
        )
        ranges = self.by("_range")
        preceding_window = self.over(
            "_range", frame="ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        offsets = with_columns(
            ranges.aggregate(partitioned_df, _sum=f"sum({value})"),
            _carry=f"sum(_sum) {preceding_window}",
        )
        # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
        offsets = broadcast(
            checkpoint(offsets.where("_carry IS NOT NULL").drop("_sum"))
        )
        running_sum_expr = f"coalesce(_carry, 0) + sum({value}) {ranges.over(*order, frame=_CUMULATIVE_FRAME)}"
        summed_df = with_columns(
            partitioned_df.join(offsets, list(ranges.keys), "left"),
            **{name: running_sum_expr},
        )
        return summed_df.drop("_range", "_carry")

    def with_position(self, rows, name="pos", order=("ds",)):
        return with_columns(
            self.with_running_sum(rows, name, "1", order), **{name: f"{name} - 1"}
        )

    def with_rank(self, rows, name, order):
        # Pre-aggregate by sort key, since tied rows may make up most of the group.
        rows = checkpoint(with_columns(rows, _standing=f"struct({', '.join(order)})"))
        tie_groups = self.by("_standing")
        cumulative_counts = self.with_running_sum(
            tie_groups.aggregate(rows, _tied="count(*)"),
            "_reached",
            "_tied",
            ["_standing"],
        )
        ranks = cumulative_counts.selectExpr(
            *tie_groups.keys, f"CAST(_reached - _tied + 1 AS INT) AS {name}"
        )
        return tie_groups.attach(rows, ranks).drop("_standing")

    def percentile(self, rows, value, level):
        counted_df = self.with_totals(rows, _values=f"count({value})")
        return self.with_position(
            counted_df, "_place", [f"{value} IS NULL", value, "ds"]
        ), _interpolated_percentile_expr(value, level)

    def with_recent(self, rows, name, aggregate, width):
        # Copy each block's trailing rows into the next block so windows can span block boundaries.
        block_size = max(self.block_rows, width)
        padded_df = with_columns(
            rows,
            _block=f"explode(sequence(pos div {block_size}, (pos + {width - 1}) div {block_size}))",
        )
        blocks = WholeGroups((*self.keys, "_block"), self.partitions)
        return (
            blocks.with_recent(padded_df, name, aggregate, width)
            .where(f"_block = pos div {block_size}")
            .drop("_block")
        )

    def with_lagged(self, rows, name, value, offset):
        rows = checkpoint(rows)
        shifted_df = rows.selectExpr(
            *self.keys, f"pos + {offset} AS pos", f"{value} AS {name}"
        )
        return rows.join(shifted_df, [*self.keys, "pos"], "left")

    def with_as_of(self, rows, name, value, days):
        # Emit each row twice, as a data event and as a backdated lookup request, and sort them together.
        # A request's index minus the `pos` earlier requests is the number of rows at or before its cutoff.
        rows = checkpoint(rows)
        events = rows.selectExpr(
            *self.keys,
            "pos",
            f"stack(2, ds, false, timestampadd(DAY, -{days}, ds), true) AS (_time, _request)",
        )
        requests = self.with_position(events, "_place", ["_time", "_request"]).where(
            "_request"
        )
        requests = requests.selectExpr(*self.keys, "pos", "_place - pos - 1 AS _source")
        source_values = rows.selectExpr(
            *self.keys, "pos AS _source", f"{value} AS {name}"
        )
        as_of_values = salted_join(
            checkpoint(requests), [source_values], [*self.keys, "_source"]
        ).drop("_source")
        return rows.join(as_of_values, [*self.keys, "pos"], "left")


def _interpolated_percentile_expr(value: str, level: int | str) -> str:
    """Build a linearly interpolated percentile aggregate from the sort index `_place` and non-null count `_values`."""
    scaled_distance = f"abs(100L * _place - (_values - 1) * {level})"
    return f"sum(IF({scaled_distance} < 100, ({value}) * ((100 - {scaled_distance}) / 100), NULL))"


Operator = Callable[..., DataFrame]


@dataclass(frozen=True)
class GroupedRows:
    """A DataFrame split by group size, with each part paired with its partitioning strategy."""

    parts: tuple[tuple[DataFrame, Groups], ...]

    @property
    def keys(self) -> tuple[str, ...]:
        return self.parts[0][1].keys

    @property
    def rows(self) -> DataFrame:
        return union_all(rows for rows, _ in self.parts)

    def map(self, operator: Operator, *args, **options) -> GroupedRows:
        """Run `operator(rows, groups, ...)` on each part and keep the results separate."""
        return GroupedRows(
            tuple(
                (operator(rows, groups, *args, **options), groups)
                for rows, groups in self.parts
            )
        )

    def apply(self, operator: Operator, *args, **options) -> DataFrame:
        """Run `operator(rows, groups, ...)` on each part and union the results."""
        return self.map(operator, *args, **options).rows

    def repeated(self, key: str, values: Sequence[str | int]) -> GroupedRows:
        """Replicate each group once per value of a new grouping key, without a shuffle."""
        replicated = self.map(
            lambda rows, _: with_columns(
                rows, **{key: f"explode({sql_number_array(values)})"}
            )
        )
        return replicated.by(key, len(values))

    def by(self, key: str, fan_out: int) -> GroupedRows:
        """Add a grouping key that yields at most `fan_out` subgroups per group, without a shuffle."""
        return GroupedRows(
            tuple(
                (rows, groups.by(key, fan_out=fan_out)) for rows, groups in self.parts
            )
        )

    def where(self, condition: str) -> GroupedRows:
        return self.map(lambda rows, _: rows.where(condition))

    def attach(self, lookup: DataFrame, how: str = "inner") -> GroupedRows:
        return self.map(lambda rows, groups: groups.attach(rows, lookup, how))

    def cached(self) -> GroupedRows:
        """Cache the rows so downstream steps can reuse them without another shuffle."""
        return self.map(lambda rows, _: cached(rows))


def group_by_size(
    rows: DataFrame,
    *keys: str,
    shrink: Operator | None = None,
    task_rows: int = _ROWS_PER_TASK,
) -> GroupedRows:
    """Count the rows in each group and separate out the oversized groups.

    The count runs eagerly and reads only the key columns. If `rows` is expensive, use `group_sized_checkpoint`.
    `shrink` optionally pre-aggregates the oversized groups; only those that remain oversized are split.
    `task_rows` caps the average number of rows per task; lower it when per-row processing is expensive.
    """
    sizes = rows.groupBy(*keys).count()
    is_oversized = f"count > {max_group_rows(rows.sparkSession)}"
    total_rows, oversized_count = sizes.selectExpr(
        "coalesce(sum(count), 0)", f"count_if({is_oversized})"
    ).first()
    oversized_keys = (
        checkpoint(sizes.where(is_oversized).drop("count")) if oversized_count else None
    )
    return _split_oversized_groups(
        rows, keys, total_rows, oversized_keys, oversized_count, shrink, task_rows
    )


def group_sized_checkpoint(sized_checkpoint: SizedCheckpoint) -> GroupedRows:
    """Split a `checkpoint_with_sizes` result by group size. Counts only potentially oversized groups, so usually no job runs."""
    if sized_checkpoint.crowded is None:
        return _split_oversized_groups(
            sized_checkpoint.rows, sized_checkpoint.keys, sized_checkpoint.total
        )
    sizes = sized_checkpoint.crowded.groupBy(*sized_checkpoint.keys).count()
    oversized_groups = sizes.where(f"count > {max_group_rows(sizes.sparkSession)}")
    oversized_keys, metrics = checkpoint_with_metrics(
        oversized_groups.drop("count"), oversized="count(*)"
    )
    return _split_oversized_groups(
        sized_checkpoint.rows,
        sized_checkpoint.keys,
        sized_checkpoint.total,
        oversized_keys,
        metrics["oversized"],
    )


def _split_oversized_groups(
    rows: DataFrame,
    keys: tuple[str, ...],
    total: int,
    members: DataFrame | None = None,
    oversized: int = 0,
    shrink: Operator | None = None,
    task_rows: int = _ROWS_PER_TASK,
) -> GroupedRows:
    spark = rows.sparkSession
    row_limit = max_group_rows(rows.sparkSession)
    # Round up to a multiple of the core count, since one task more than there are cores would double a stage's runtime.
    cores = spark.sparkContext.defaultParallelism
    partitions = cores * max(ceil(min(total / task_rows, _MAX_TASKS) / cores), 1)
    whole_groups = WholeGroups(keys, partitions)
    if not oversized:
        return GroupedRows(((whole_groups.gather(rows), whole_groups),))
    split_groups = SplitGroups(
        keys,
        partitions,
        block_rows=max(row_limit // 4, 2),
        members=members,
        count=oversized,
    )
    flagged_df = split_groups.attach(
        rows, with_columns(members, _oversized="true"), "left"
    )
    normal_df, oversized_df = (
        flagged_df.where(f"_oversized IS {state}").select(rows.columns)
        for state in ("NULL", "TRUE")
    )
    if shrink:
        return group_by_size(
            normal_df.unionByName(checkpoint(shrink(oversized_df, split_groups))),
            *keys,
            task_rows=task_rows,
        )
    return GroupedRows(
        ((whole_groups.gather(normal_df), whole_groups), (oversized_df, split_groups))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
