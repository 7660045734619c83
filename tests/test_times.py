"""Tests for forecast step arithmetic against a brute-force calendar iteration."""

from datetime import datetime, timedelta
from itertools import count, islice, takewhile
from random import Random

from shelfpulse.functions.times import micros_between, step_time, steps_until
from tests.compare import collect_rows
from tests.tables import DAY, HOUR

MICROSECOND = timedelta(microseconds=1)
ORIGINS = [
    datetime(2022, 12, 31),
    datetime(2024, 1, 30, 23, 59),
    datetime(2024, 2, 29, 2, 30),
    datetime(1969, 1, 1),
]


def _generate_time_steps(origin, freq):
    if freq == "H":
        return (origin + offset * HOUR for offset in count(1))
    days = (origin + offset * DAY for offset in count(1))
    return (day for day in days if freq == "D" or (day + DAY).day == 1)


def test_time_steps_match_calendar_iteration(spark):
    rng = Random(4)
    cases = [
        (
            origin,
            freq,
            step,
            next(islice(_generate_time_steps(origin, freq), step - 1, None)) + offset,
        )
        for origin in ORIGINS
        for freq in "DMH"
        for step in (1, 2, 3, 10, 14)
        for offset in (-MICROSECOND, timedelta(0), rng.uniform(-90, 90) * DAY)
    ]
    df = spark.createDataFrame(
        cases, "origin TIMESTAMP_NTZ, freq STRING, step INT, time TIMESTAMP_NTZ"
    )
    df = df.selectExpr(
        "*",
        step_time("origin", "freq", "step"),
        steps_until("origin", "freq", "time"),
        micros_between("origin", "time"),
    )
    for origin, freq, step, time, step_timestamp, num_steps, micros in collect_rows(df):
        assert step_timestamp == next(
            islice(_generate_time_steps(origin, freq), step - 1, None)
        )
        assert num_steps == len(
            list(takewhile(time.__ge__, _generate_time_steps(origin, freq)))
        )
        assert micros == (time - origin) // MICROSECOND
