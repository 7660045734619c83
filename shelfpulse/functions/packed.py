"""NumPy functions over rows that each pack a block of points into arrays.

Unlike a grouped pandas function, packing can share one aggregation with built-in aggregates, lets a
packed block be stored or joined like any row, and sends many short series to Python in one Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfpulse.defaults import limit_arrow_batch_size


class Packed(SimpleNamespace):
    """A struct with an attribute per field, or an array of structs with an array per field."""


def collect_sorted_structs(*fields: str) -> str:
    """An aggregate that packs the fields of a block's rows into an array, sorted by the first."""
    return f"sort_array(collect_list(struct({', '.join(fields)})))"


def apply_numpy_udf(
    function: Callable, returns: str, *arguments: str, together: int | None = None
) -> Column:
    """Call `function` once per row on the given SQL expressions.

    Arrays arrive as NumPy arrays; structs and arrays of structs arrive as `Packed`. With `together`, the
    function takes a list of up to that many rows, each a tuple of the arguments, and gives a result for each.
    """
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def on_batch(*columns: pa.Array) -> pa.Array:
        rows = (tuple(map(_unpack, row)) for row in zip(*columns))
        if together:
            values = (
                value
                for some in batched(rows, together)
                for value in function(list(some))
            )
        else:
            values = (function(*row) for row in rows)
        # Each result is converted at once, as Python objects take many times the memory.
        results = [pa.array([value], arrow_type) for value in values]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    on_batch.__name__ = function.__name__
    return arrow_udf(on_batch, data_type)(*map(expr, arguments))


def _unpack(value: pa.Scalar):
    if value.is_valid and pa.types.is_list(value.type):
        return _unpack_array(value.values)
    if value.is_valid and pa.types.is_struct(value.type):
        return Packed(**{name: _unpack(field) for name, field in value.items()})
    return value.as_py()


def _unpack_array(values: pa.Array):
    if pa.types.is_struct(values.type):
        return Packed(
            **dict(zip(values.type.names, map(_unpack_array, values.flatten())))
        )
    return values.to_numpy(zero_copy_only=False)
