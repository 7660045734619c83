"""Default Spark settings, applied only when the user has not configured them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Call `apply_defaults` on entry and unset the applied keys on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def at_least(spark: SparkSession, key: str, min_value: int) -> Iterator[None]:
    """Raise a numeric setting to `min_value` if it is lower, and restore it on exit."""
    original_value = spark.conf.get(key)
    if int(original_value) >= min_value:
        yield
        return
    spark.conf.set(key, str(min_value))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit suited to large rows, such as long texts and packed series."""
    apply_defaults(spark, _BATCH_DEFAULTS)
