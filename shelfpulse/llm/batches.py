"""Passing texts to NumPy code in portions of a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfpulse.defaults import limit_arrow_batch_size

# Working arrays take some twenty times the bytes of their text. At this size they stay in the CPU's caches.
_CHUNK_BYTES = 512 * 1024


def apply_text_udf(
    function: Callable[[list[bytes]], tuple], returns: str, text: Column
) -> Column:
    """A struct per text. `function` takes UTF-8 texts, null being empty, and returns a sequence per field."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(returns)
    fields = list(to_arrow_type(data_type))

    def as_struct(columns: tuple) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def on_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"")
        return pa.concat_arrays(
            [
                as_struct(function(texts[portion].to_pylist()))
                for portion in chunk_slices(texts)
            ]
        )

    on_batch.__name__ = function.__name__
    return arrow_udf(on_batch, data_type)(text.cast("string").cast("binary"))


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit hashes as a column of type `array<bigint>`."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts that are small enough to work on at once."""
    portion = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // _CHUNK_BYTES
    )
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
    return map(slice, cuts, cuts[1:])
