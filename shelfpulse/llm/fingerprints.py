"""Fingerprints that identify which paragraphs differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests (Goodrich and
Mitzenmacher, 2011; Eppstein et al., 2011). Each digest is inserted into one cell in each of three tables.
Subtracting two fingerprints cancels all shared paragraphs. A digest can be recovered from a pure cell (one
holding a single digest), and removing it from its other cells may make those pure too. This is called peeling.

All operations are row-local and use built-in Spark functions. A sketch is an array of its non-empty
cells, each with `place` (cell index), `count` (signed digest count), `key` (XOR of the digests) and `check`
(XOR of their hashes). A paragraph is a non-blank line with surrounding whitespace trimmed; duplicates
count once. Null texts are treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfpulse.llm.arrays import indices, let
from shelfpulse.llm.rows import unwrap_rows, wrap_rows

# Cells per table in a fingerprint. Its 24 cells usually recover a dozen differing paragraphs.
WIDTH = 8

_NUM_TABLES = 3
# Sketch widths for retries, up to the largest whose cell indices fit in a 32-bit integer.
_RETRY_WIDTHS = [WIDTH * 4**retry for retry in range(1, 14)]
# A sketch with spare capacity peels in a few passes. One that needs more is retried at a larger width.
_PEEL_PASSES = 12
_WHITE_SPACE = " \t\r\f\v"
_CELL_SCHEMA = "struct<place: int, count: int, key: bigint, check: int>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct `xxhash64` values of a text's paragraphs."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"),
        lambda line: btrim(line, lit(_WHITE_SPACE)),
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(text: Column) -> Column:
    """Return a string of under 1,000 characters that depends only on the text's set of paragraphs."""
    return let(paragraph_digests(text), _serialise_sketch)


def diff_fingerprints(old_fingerprint: Column, new_fingerprint: Column) -> Column:
    """Recover the `removed` and `added` digests from two fingerprints. `complete` is true if all were recovered."""
    cells = concat(
        _parse_sketch(old_fingerprint, 1), _parse_sketch(new_fingerprint, -1)
    )
    return _peel_cells(_sum_cells(cells), lit(WIDTH))


def compare_versions(
    pairs: DataFrame, old_col: str = "old_text", new_col: str = "new_text"
) -> DataFrame:
    """Add both texts' fingerprints and their paragraph-level diff, regardless of the size of the change.

    The columns are `old_fingerprint`, `new_fingerprint`, the sorted `removed` and `added` digests, the
    `width` of the sketch that recovered them, and `likeness`, the Jaccard similarity of the paragraphs.
    If the diff exceeds the fingerprints' capacity, it is retried with sketches four times as wide each time.

    Null or empty texts have no paragraphs, and two such texts have a `likeness` of 1. Long texts are not
    truncated. Each input row, including duplicates, produces one output row with its other columns preserved.
    """
    before, after = col("before"), col("after")
    df = wrap_rows(
        pairs,
        before=paragraph_digests(col(old_col)),
        after=paragraph_digests(col(new_col)),
    )
    df = df.withColumns(
        {
            "old_fingerprint": _serialise_sketch(before),
            "new_fingerprint": _serialise_sketch(after),
        }
    )
    df = df.withColumn(
        "change", diff_fingerprints(col("old_fingerprint"), col("new_fingerprint"))
    )

    def retry_diff(diff: Column, width: Column) -> Column:
        exceeds_capacity = F.abs(size(before) - size(after)) > _NUM_TABLES * width
        cells = concat(
            _cell_contributions(before, 1, width), _cell_contributions(after, -1, width)
        )
        return when(diff["complete"] | exceeds_capacity, diff).otherwise(
            _peel_cells(_sum_cells(cells), width)
        )

    df = df.withColumn(
        "change", aggregate(lit(_RETRY_WIDTHS), "change", retry_diff)
    ).select("*", "change.*")
    similarity = try_divide(
        size(before) - size("removed"), size(before) + size("added")
    )
    df = df.withColumn("likeness", coalesce(similarity, lit(1.0)))
    return unwrap_rows(
        df,
        "old_fingerprint",
        "new_fingerprint",
        "removed",
        "added",
        "width",
        "likeness",
    )


def _make_cell(
    position: Column, count: Column, key: Column, checksum: Column
) -> Column:
    return struct(
        position.alias("place"),
        count.alias("count"),
        key.alias("key"),
        checksum.alias("check"),
    )


def _cell_contributions(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell contributions to each table for inserting (sign 1) or deleting (sign -1) the digests."""

    def hash_to_cells(digest: Column) -> Column:
        positions = (
            table * width + pmod(F.hash(lit(table), width, digest), width)
            for table in range(_NUM_TABLES)
        )
        return array(
            *(
                _make_cell(position, lit(sign), digest, F.hash(digest))
                for position in positions
            )
        )

    return flatten(transform(digests, hash_to_cells))


def _sum_cells(contributions: Column) -> Column:
    """Sum the contributions per cell and drop empty cells. Sorting keeps this near-linear at any width."""

    def add_cells(a: Column, b: Column) -> Column:
        key, checksum = (a[field].bitwiseXOR(b[field]) for field in ("key", "check"))
        return _make_cell(b["place"], a["count"] + b["count"], key, checksum)

    def sum_runs(ordered: Column) -> Column:
        def sum_run(run_starts: Column, n: Column) -> Column:
            run = sequence(
                run_starts[n], coalesce(get(run_starts, n + 1), size(ordered)) - 1
            )
            return aggregate(
                run,
                struct(*map(lit, [0] * 4)).cast(_CELL_SCHEMA),
                lambda acc, i: add_cells(acc, ordered[i]),
            )

        def is_run_start(i: Column) -> Column:
            return ~ordered[i]["place"].eqNullSafe(get(ordered, i - 1)["place"])

        run_starts = F.filter(indices(size(ordered)), is_run_start)
        return let(
            run_starts,
            lambda run_starts: transform(
                run_starts, lambda _, n: sum_run(run_starts, n)
            ),
        )

    return F.filter(
        let(sort_array(contributions), sum_runs),
        lambda cell: (cell["key"] != 0) | (cell["count"] != 0),
    )


def _peel_cells(cells: Column, width: Column) -> Column:
    """Decode the difference of two sketches by peeling all pure cells in each pass."""

    def make_state(
        cells: Column, removed: Column, added: Column, stuck: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            stuck.alias("stuck"),
        )

    def find_pure_keys(cells: Column, sign: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["check"] == F.hash(cell["key"])),
        )
        return array_distinct(pure["key"])

    def peel_keys(state: Column, removed: Column, added: Column) -> Column:
        remaining = _sum_cells(
            concat(
                state["cells"],
                _cell_contributions(removed, -1, width),
                _cell_contributions(added, 1, width),
            )
        )
        next_state = make_state(
            remaining,
            concat(state["removed"], removed),
            concat(state["added"], added),
            lit(False),
        )
        return when(size(removed) + size(added) > 0, next_state).otherwise(
            state.withField("stuck", lit(True))
        )

    def run_pass(state: Column, _: Column) -> Column:
        keys = array(
            find_pure_keys(state["cells"], 1), find_pure_keys(state["cells"], -1)
        )
        return when(state["stuck"], state).otherwise(
            let(keys, lambda keys: peel_keys(state, keys[0], keys[1]))
        )

    def build_result(state: Column) -> Column:
        digests = (sort_array(state[side]).alias(side) for side in ("removed", "added"))
        return struct(
            (size(state["cells"]) == 0).alias("complete"),
            *digests,
            width.alias("width"),
        )

    empty = array().cast("array<bigint>")
    return aggregate(
        indices(lit(_PEEL_PASSES)),
        make_state(cells, empty, empty, lit(False)),
        run_pass,
        build_result,
    )


def _serialise_sketch(digests: Column) -> Column:
    """Serialise as comma-separated values: the paragraph count, then each cell as `place:count:key:check` in hex."""

    def serialise_cell(cell: Column) -> Column:
        unsigned_checksum = cell["check"].cast("long").bitwiseAND(0xFFFFFFFF)
        return concat_ws(
            ":",
            *map(F.hex, (cell["place"], cell["count"], cell["key"], unsigned_checksum)),
        )

    cells = _sum_cells(_cell_contributions(digests, 1, lit(WIDTH)))
    return concat_ws(
        ",", size(digests).cast("string"), transform(cells, serialise_cell)
    )


def _parse_sketch(serialised: Column, sign: int) -> Column:
    def parse_cell(fields: Column) -> Column:
        position, count, key, checksum = (
            conv(fields[i], 16, -10).cast("long") for i in range(4)
        )
        signed_checksum = shiftright(shiftleft(checksum, 32), 32)
        return _make_cell(
            position.cast("int"),
            sign * count.cast("int"),
            key,
            signed_checksum.cast("int"),
        )

    cells = F.slice(split(serialised, ","), 2, _NUM_TABLES * WIDTH)
    return transform(transform(cells, lambda cell: split(cell, ":")), parse_cell)
