"""Numeric expressions shared by the monitoring rules."""

# Thresholds and radii are scaled by this factor so that boundary values are classified
# consistently regardless of upstream floating-point rounding.
EDGE_TOLERANCE = "(1 + 1e-9)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def round_half_even(value: str) -> str:
    """Round to the nearest integer, with ties rounded to even."""
    return f"CAST(rint({value}) AS INT)"


def percentage_error(actual: str = "y", forecast: str = "yhat") -> str:
    """Return the absolute percentage error as a fraction, or null if the actual value is 0."""
    return f"abs(try_divide({forecast}, {actual}) - 1)"
