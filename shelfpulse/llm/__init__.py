"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Every operator takes DataFrames and returns a DataFrame,
processes texts without truncation, and ignores or passes through extra columns. Output columns overwrite
input columns of the same name. `jobs` applies the operators to a directory of tables.
"""
