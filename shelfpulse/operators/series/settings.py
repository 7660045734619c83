"""Per-series options that an owner can configure, with their valid ranges and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.numeric import finite_or_null
from shelfpulse.operators.groups import Groups

CYCLE_DAY = 365
SEN_LEVEL = 90
SMOOTH_N = 5
MIN_SAMPLES = 10

# Maps each option to its validation predicate and default. If `eps` is unset, the radius is derived from the data.
OPTIONS = {
    "freq": ("freq IN ('D', 'M')", "'D'"),
    "predict_freq_num": ("predict_freq_num >= 1", 1),
    "cycle_day": ("cycle_day >= 1", CYCLE_DAY),
    "sen_level": ("sen_level BETWEEN 1 AND 99", SEN_LEVEL),
    "smooth_n": ("smooth_n >= 1", SMOOTH_N),
    "eps": (f"{finite_or_null('eps')} > 0", "NULL"),
    "min_samples": ("min_samples >= 2", MIN_SAMPLES),
}


def resolve_option(option: str, **defaults: int) -> str:
    """Build an expression for the option's value if valid, falling back to `defaults` and then to the `OPTIONS` default."""
    is_valid, default = OPTIONS[option]
    return f"IF({is_valid}, {option}, {defaults.get(option, default)})"


def with_settings(
    rows: DataFrame, series: Groups, settings: DataFrame, *options: str, **defaults: int
) -> DataFrame:
    """Join the named options to each row by series, using defaults for missing or invalid values."""
    joined = series.attach(rows, settings.selectExpr(*series.keys, *options), "left")
    return with_columns(
        joined, **{option: resolve_option(option, **defaults) for option in options}
    )


def validate_settings(settings: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the effective options for every known series, and the names of any rejected as invalid."""
    series_with_data = loads.selectExpr("series_id", "true AS has_data").distinct()
    rejection_exprs = ", ".join(
        f"IF({option} IS NOT NULL AND ({is_valid}) IS NOT TRUE, '{option}', NULL)"
        for option, (is_valid, _) in OPTIONS.items()
    )
    all_series = series_with_data.join(
        with_columns(settings, has_settings="true"), "series_id", "full"
    )
    return all_series.fillna(False, ["has_data", "has_settings"]).selectExpr(
        "series_id",
        "has_data",
        "has_settings",
        *(f"{resolve_option(option)} AS {option}" for option in OPTIONS),
        f"array_compact(array({rejection_exprs})) AS rejected",
    )
