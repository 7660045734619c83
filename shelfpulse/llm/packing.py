"""Pack document pieces into as few training sequences as possible using the minimum bin slack heuristic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfpulse.llm.rows import wrap_with_row_id, unwrap_rows

BLOCK_PIECES = 100_000


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, so that no sequence exceeds `capacity`.

    Each sequence takes the longest remaining piece, then the combination of other pieces that minimises
    unused capacity (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Offsets are contiguous; sequence ids are not.

    Pieces are hash-partitioned into blocks of about `block_pieces`, and only row ids and lengths are shuffled
    for packing. Each block therefore follows the corpus length distribution, however many pieces are identical,
    and packing blocks independently costs about one partially filled sequence per block.

    Every row is assigned, including duplicates. A null `length` is treated as 0; a length below 0 or above
    `capacity` raises ValueError. Pieces of equal length are assigned in input order. Other columns are
    preserved, and empty input produces empty output.
    """
    rows = wrap_with_row_id(pieces, length=coalesce(col("length").cast("long"), lit(0)))
    n_pieces, n_invalid = rows.agg(
        F.count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}")
    n_blocks = n_pieces // block_pieces + 1

    def pack_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("row_id")
        bin_ids, offsets = place(block["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * n_blocks + key[0].as_py()
        return pa.table(
            {"row_id": block["row_id"], "sequence_id": sequence_ids, "offset": offsets}
        )

    partitioned = rows.select(
        "row_id", "length", pmod(xxhash64("row_id"), lit(n_blocks)).alias("block")
    )
    assignments = partitioned.groupBy("block").applyInArrow(
        pack_block, "row_id long, sequence_id long, offset long"
    )
    return unwrap_rows(rows.join(assignments, "row_id"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per sequence, with its `length`, token `ids` and source `pieces`."""
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    pieces = transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), pieces.alias("pieces")
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Zero-length items go at the start of bin 0."""
    sorted_indices = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths)
    cursors = np.cumsum(counts) - counts
    bin_ids = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    n_bins = 0
    length_counts = {
        length: int(counts[length])
        for length in np.flatnonzero(counts)[::-1].tolist()
        if length
    }
    for pattern, repeats in _iter_bin_patterns(length_counts, capacity):
        offset = 0
        for length in pattern:
            selected = sorted_indices[cursors[length] : cursors[length] + repeats]
            bin_ids[selected], offsets[selected] = (
                np.arange(n_bins, n_bins + repeats),
                offset,
            )
            cursors[length] += repeats
            offset += length
        n_bins += repeats
    return bin_ids, offsets


def find_best_subset(length_counts: dict[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum not exceeding `capacity`. `length_counts` must be ordered longest first.

    Solves subset sum with a bitset, where bit s is set if some combination sums to s. The search stops at the
    first exact fit, which saves short pieces for the bins that need them.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            next_sums = (reachable_sums | reachable_sums << length) & capacity_mask
            if next_sums == reachable_sums:
                break
            history.append((length, reachable_sums))
            reachable_sums = next_sums
        if reachable_sums >> capacity:
            break
    target = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(history):
        if not previous_sums >> target & 1:
            selected.append(length)
            target -= length
    return selected


def _iter_bin_patterns(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Consume `length_counts`, yielding (bin pattern, repeat count). A pattern stays optimal while its pieces remain."""
    while length_counts:
        longest = next(iter(length_counts))
        pattern = [
            longest,
            *find_best_subset(
                length_counts | {longest: length_counts[longest] - 1},
                capacity - longest,
            ),
        ]
        pattern_counts = Counter(pattern)
        repeats = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                del length_counts[length]
        yield pattern, repeats
