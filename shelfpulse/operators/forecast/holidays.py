"""The holiday calendar. All entries belong to one holiday, whose effect depends on the day offset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.operators.skew import MAX_BROADCAST_ROWS

_IS_VALID_HOLIDAY = "ds IS NOT NULL AND lower_window <= upper_window"


def _explode_holiday_windows(holidays: DataFrame) -> DataFrame:
    covered = with_columns(
        holidays.where(_IS_VALID_HOLIDAY),
        day_offset="explode(sequence(lower_window, upper_window))",
    )
    return with_columns(covered, day="date_add(to_date(ds), day_offset)")


def build_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per covered `day`, with the distinct `offsets` from the holidays that cover it.

    An entry with a null or a reversed window covers nothing, and times of day are ignored. The covered
    days are counted, and a calendar of ordinary size is marked for broadcast.
    """
    (size,) = (
        holidays.where(_IS_VALID_HOLIDAY)
        .selectExpr("coalesce(sum(1L + upper_window - lower_window), 0)")
        .first()
    )
    calendar = (
        _explode_holiday_windows(holidays)
        .groupBy("day")
        .agg(*aliased_exprs(offsets="sort_array(collect_set(day_offset))"))
    )
    return broadcast(calendar) if size <= MAX_BROADCAST_ROWS else calendar


def with_holiday_offsets(rows: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Add the `offsets` that cover the date of `ds`; empty on an ordinary day, and without a calendar."""
    if calendar is None:
        return with_columns(rows, offsets="CAST(array() AS ARRAY<INT>)")
    dated = with_columns(rows, day="to_date(ds)").join(calendar, "day", "left")
    return with_columns(dated, offsets="coalesce(offsets, array())").drop("day")
