"""Scalar expression builders.

Each function takes and returns Spark SQL expression strings for use with `selectExpr`, `where` and `expr`.
The expressions are independent of the session time zone and do not raise on invalid data in ANSI mode.
"""
