"""Find, merge and replace text spans using Spark's built-in functions.

A span is a struct with the integers `start` and `end`: zero-based code point offsets, with `end` exclusive.
Find spans in `make_valid_utf8(text)`, because Spark's functions disagree on the length of invalid UTF-8.
Every function runs in roughly linear time in the text length or the number of spans.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfpulse.llm.arrays import indices, let, prefix_scan

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches as spans with a `value`. `pattern` must not match an empty string."""

    def locate_matches(matches: Column) -> Column:
        # Scan the text a second time, for the gaps between matches, only if something matched.
        gaps = split(when(size(matches) > 0, text).otherwise(""), pattern)
        strides = zip_with(
            F.slice(gaps, 1, size(matches)),
            matches,
            lambda gap, value: length(gap) + length(value),
        )
        return zip_with(
            matches, prefix_scan(strides, lambda acc, stride: acc + stride), make_span
        )

    def make_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def prefix_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans before each index, or -1 if none. The result is one longer than `spans`."""
    return array_prepend(prefix_scan(spans["end"], greatest), -1)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into disjoint spans in ascending order."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        group_starts = F.filter(
            indices(size(ordered)), lambda i: ordered[i]["start"] > max_ends[i]
        )

        def merge_group(group_starts: Column, n: Column) -> Column:
            end = max_ends[coalesce(get(group_starts, n + 1), size(ordered))]
            return struct(
                ordered[group_starts[n]]["start"].alias("start"), end.alias("end")
            )

        return let(
            group_starts,
            lambda group_starts: transform(
                group_starts, lambda _, n: merge_group(group_starts, n)
            ),
        )

    return let(
        sort_array(spans),
        lambda ordered: let(
            prefix_max_end(ordered), lambda max_ends: merge(ordered, max_ends)
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each region of the text covered by `spans` with `replacement`. Spans may overlap.

    A text without spans is returned unchanged. Otherwise, invalid UTF-8 bytes become U+FFFD.
    """

    def extract_gaps(utf32: Column, merged: Column) -> Column:
        starts = array_prepend(merged["end"], 0)
        ends = array_append(merged["start"], (length(utf32) / 4).cast("int"))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(utf32, 4 * start + 1, 4 * (end - start)),
        )
        # Decoding strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return transform(
            segments,
            lambda segment: decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32"),
        )

    # Use fixed-width UTF-32: in UTF-8, every substring call would scan from the start of the text.
    encoded = encode(make_valid_utf8(text), "UTF-32")
    gaps = let(
        encoded,
        lambda utf32: let(
            merge_spans(spans), lambda merged: extract_gaps(utf32, merged)
        ),
    )
    return when(size(spans) > 0, array_join(gaps, replacement)).otherwise(text)
