"""Lay out each daily partition as sorted files close to a target size.

The compression ratio is unknown until the data is written. The initial write therefore uses a size estimate, and
only partitions whose files miss the target are rewritten, using the measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfpulse.functions.columns import column_list, sql_string_array, with_columns

TARGET_FILE_BYTES = 2 * 1024**3


class DataFile(NamedTuple):
    """Metadata for a data file. `rows` is only counted for oversized files."""

    name: str
    bytes: int
    rows: int = 1


@dataclass(frozen=True)
class FileLayout:
    """The layout of a daily partition: rows are sorted by `order`, and file names follow the same order.

    No multi-row file exceeds twice `target_bytes`. Excluding one file, the average is at least a quarter of the target.
    """

    order: tuple[str, ...]
    target_bytes: int = TARGET_FILE_BYTES

    def __post_init__(self) -> None:
        if self.target_bytes < 1:
            raise ValueError(
                f"the target file size must be positive, got {self.target_bytes}"
            )

    def is_too_large(self, size: int) -> bool:
        return size > 2 * self.target_bytes

    def misses(self, day_files: Sequence[DataFile], allow_merge: bool = True) -> bool:
        """Return whether any file needs splitting or, with `allow_merge`, there are too many small files."""
        too_many_files = (len(day_files) - 1) * self.target_bytes > 4 * sum(
            file.bytes for file in day_files
        )
        return (allow_merge and too_many_files) or any(
            self._pieces(file) > 1 for file in day_files
        )

    def estimated(
        self, df: DataFrame, days: Sequence[str], expected_bytes: float
    ) -> DataFrame:
        """Repartition and sort `df` for the initial write. Range sampling is skipped if one file per day suffices."""
        num_files = ceil(expected_bytes / self.target_bytes)
        if num_files > len(days):
            partitioned_df = df.repartitionByRange(num_files, "dt", *self.order)
        else:
            partitioned_df = df.repartitionById(
                max(len(days), 1),
                expr(f"int(array_position({sql_string_array(days)}, dt))"),
            )
        return partitioned_df.sortWithinPartitions("dt", *self.order)

    def destinations(
        self, day_files: Sequence[DataFile], allow_merge: bool = True, start_id: int = 0
    ) -> list[range]:
        """Map each input file to a range of output file IDs. Oversized files span several; small files may share one."""
        id_ranges, end_id, bin_bytes = [], start_id, inf
        for file in day_files:
            bin_bytes += file.bytes
            if not allow_merge or bin_bytes > self.target_bytes:
                end_id = end_id + self._pieces(file)
                bin_bytes = file.bytes
            id_ranges.append(range(end_id - self._pieces(file), end_id))
        return id_ranges

    def measured(
        self,
        stored_df: DataFrame,
        files_by_day: Mapping[str, Sequence[DataFile]],
        allow_merge: bool = True,
    ) -> DataFrame:
        """Repartition and sort `stored_df` using measured file sizes, with one task per output file in `destinations`."""
        assignments, num_files = [], 0
        for dt, day_files in files_by_day.items():
            for file, output_ids in zip(
                day_files, self.destinations(day_files, allow_merge, num_files)
            ):
                assignments.append(
                    (dt, file.name, file.rows, output_ids.start, len(output_ids))
                )
                num_files = output_ids.stop
        rewrite_plan = pa.table(
            list(map(list, zip(*assignments))),
            ["dt", "_file", "_rows", "_number", "_pieces"],
        )
        df = with_columns(stored_df, _file="_metadata.file_name")
        df = df.join(
            stored_df.sparkSession.createDataFrame(rewrite_plan), ["dt", "_file"]
        )
        # Break ties on all remaining columns so that split points are deterministic across task retries.
        order_by = column_list(dict.fromkeys([*self.order, *stored_df.columns]))
        row_index_expr = (
            f"row_number() OVER (PARTITION BY _number ORDER BY {order_by}) - 1"
        )
        split_df = with_columns(
            df.where("_pieces > 1"),
            _number=f"_number + ({row_index_expr}) * _pieces div _rows",
        )
        partitioned_df = (
            df.where("_pieces = 1")
            .unionByName(split_df)
            .repartitionById(num_files, expr("int(_number)"))
        )
        return partitioned_df.select(stored_df.columns).sortWithinPartitions(
            "dt", *self.order
        )

    def _pieces(self, file: DataFile) -> int:
        return (
            min(ceil(file.bytes / self.target_bytes), file.rows)
            if self.is_too_large(file.bytes)
            else 1
        )
