"""Deduplicate a stream's product impressions within each page view, however far apart they arrive.

`dropDuplicates` would read and write the state store for every impression and shuffle each page view across all
tasks, where its shared values no longer compress. Instead, each day's page views are hashed into buckets. A bucket is
one state row holding its distinct keys as a compressed Arrow table. Keys are compared by value, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DEDUP_KEY = ("dt", "query", "sku", "pvid")

# Pass strings to Python as bytes so that invalid UTF-8 cannot fail the stream.
_BINARY_KEY_SCHEMA = ", ".join(f"{name} BINARY" for name in DEDUP_KEY)
_ARROW_KEY_SCHEMA = pa.schema([(name, pa.binary()) for name in DEDUP_KEY])

_CHUNKS_PER_PASS = 32


def deduplicate_exposures(exposures: DataFrame, buckets_per_day: int) -> DataFrame:
    """Deduplicate a stream on `DEDUP_KEY`, keeping all rows with a null `pvid`.

    `buckets_per_day` must stay the same for the lifetime of the stream.
    """
    bucket_expr = f"xxhash64(dt, pmod(xxhash64(query, coalesce(pvid, sku)), {buckets_per_day})) AS bucket"
    bucketed_df = exposures.selectExpr(
        bucket_expr, *(f"binary({name}) AS {name}" for name in DEDUP_KEY)
    )
    deduplicated_df = bucketed_df.groupBy("bucket").applyInPandasWithState(
        _emit_unseen_rows,
        _BINARY_KEY_SCHEMA,
        "shown BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.selectExpr(
        *(f"string({name}) AS {name}" for name in DEDUP_KEY)
    )


def _emit_unseen_rows(
    _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen_keys = (
        pa.ipc.open_stream(bytes(state.get[0])).read_all()
        if state.exists
        else _ARROW_KEY_SCHEMA.empty_table()
    )
    initial_count = len(seen_keys)
    for chunk_batch in batched(chunks, _CHUNKS_PER_PASS):
        columns = {
            name: np.concatenate([chunk[name].to_numpy() for chunk in chunk_batch])
            for name in DEDUP_KEY
        }
        incoming_keys = pa.table(columns, _ARROW_KEY_SCHEMA)
        has_pvid = incoming_keys["pvid"].is_valid().to_numpy()
        is_new = (
            _first_occurrence_mask(pa.concat_tables([seen_keys, incoming_keys]))[
                len(seen_keys) :
            ]
            & has_pvid
        )
        seen_keys = pa.concat_tables([seen_keys, incoming_keys.filter(is_new)])
        if (emit_mask := is_new | ~has_pvid).any():
            yield pd.DataFrame(
                {name: values[emit_mask] for name, values in columns.items()}
            )
    if len(seen_keys) > initial_count:
        state.update((_serialize_compressed(seen_keys),))


def _first_occurrence_mask(table: pa.Table) -> np.ndarray:
    indexed = table.append_column("place", pa.array(np.arange(len(table))))
    first_occurrences = indexed.group_by(list(DEDUP_KEY), use_threads=False).aggregate(
        [("place", "min")]
    )
    return (
        np.bincount(first_occurrences["place_min"].to_numpy(), minlength=len(table)) > 0
    )


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()
