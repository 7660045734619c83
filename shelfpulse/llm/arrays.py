"""Helpers for array columns, implemented with Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return transform(array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count`, exclusive. Unlike `sequence`, the result can be empty."""
    return F.slice(sequence(lit(0), count), 1, count)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    Appending to an array copies it, so a sequential scan would take quadratic time. Instead, each element is
    combined with the one 1, 2, 4, ... positions earlier (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        steps = indices(ceil(log2(greatest(size(initial), lit(1)))).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2.0, step).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)
