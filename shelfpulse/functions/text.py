"""Strict parsers for string values.

Spark's casts are too permissive for input validation ('7d' is a valid double, '2024' a valid timestamp),
so each parser checks the format first. Leading and trailing spaces are ignored, and malformed values
become null.
"""

from shelfpulse.functions.numeric import finite_or_null

_DECIMAL = r"(\d+\.?\d*|\.\d+)"
_NUMBER = rf"[+-]?{_DECIMAL}([eE][+-]?\d+)?"
_ZERO = r"[+-]?(0+\.?0*|\.0+)"
_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def _matches(text: str, pattern: str) -> str:
    return rf"trim({text}) RLIKE r'\A(?>{pattern})\z'"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"IF({_matches(text, pattern)}, try_cast(trim({text}) AS {sql_type}), NULL)"


def is_zero(text: str) -> str:
    """Check whether the string is a decimal zero. The common case '0' skips the regex."""
    return f"({text} = '0' OR {_matches(text, _ZERO)})"


def parse_timestamp(text: str) -> str:
    """Parse a valid timestamp in `yyyy-MM-dd HH:mm:ss` format, or `yyyy-MM-dd` for midnight."""
    return _cast_if_matches(text, _TIMESTAMP, "TIMESTAMP_NTZ")


def parse_number(text: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return finite_or_null(_cast_if_matches(text, _NUMBER, "DOUBLE"))


def parse_positive_decimal(text: str) -> str:
    """Parse a strictly positive number consisting of digits and an optional decimal point."""
    return f"nullif({finite_or_null(_cast_if_matches(text, _DECIMAL, 'DOUBLE'))}, 0)"


def parse_boolean(text: str) -> str:
    """Parse 'True' or 'False' (case-sensitive) as a boolean."""
    return f"CASE trim({text}) WHEN 'True' THEN true WHEN 'False' THEN false END"
