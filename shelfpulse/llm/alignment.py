"""Token alignment between two tokenizers, used to transfer a model from one tokenizer to the other.

Tokens are linked if their byte spans overlap, and a group is a connected component of those links. Components are
computed by pointer jumping (Wyllie, 1979), vectorized over many texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    inline_outer,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from shelfpulse.defaults import limit_arrow_batch_size
from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.llm.batches import chunk_slices
from shelfpulse.llm.byte_tokenizers import TOKEN_IDS_TYPE, ByteTokenizer, list_offsets
from shelfpulse.llm.rows import max_lookup_rows, unwrap_rows, wrap_rows
from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint, temporary_checkpoints

_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
_COLUMNS = ("n_a", "n_b", "n_groups", "groups", "links")
_LINK_AGGREGATES = {
    "n_links": "sum(n)",
    "n_best": "sum(IF(is_best, n, 0))",
    "count_sum": "sum(n * count)",
}

# Delimiters after a token ID: within one side, between sides A and B, between groups, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Tokenize `text`, prefixed with a space, using tokenizers A and B and add the alignment columns.

    `n_a` and `n_b` are the token counts. Tokens are split into `n_groups` groups at the byte boundaries shared by
    both tokenizers. `groups` serializes their IDs in order, e.g. `a1,a2|b1;a3|b2,b3`; see `parse_groups`. `links`
    contains each ID pair `(a, b)` whose tokens overlap in the text, with its occurrence count `n`.

    Each file is a byte-level BPE from the `tokenizers` library (`.json`) or a SentencePiece model, and only needs
    to exist on the driver. No special tokens are added, and special token strings are treated as plain text.

    A text yields no tokens if it is null, empty or fails to round-trip byte for byte through either tokenizer.
    Invalid UTF-8 is replaced with U+FFFD. Texts may be of any length. Each input row, including duplicates, produces
    one output row with its other columns preserved, so empty input gives empty output. No shuffle is required.
    """
    limit_arrow_batch_size(spark := docs.sparkSession)
    definitions = spark.sparkContext.broadcast(
        [(path, Path(path).read_bytes()) for path in (a_file, b_file)]
    )

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _Aligner(
            *(ByteTokenizer.load(*definition) for definition in definitions.value)
        )
        for texts in batches:
            yield aligner.align(texts.cast(pa.binary()))
            # Python workers are reused across tasks and would otherwise retain their hash tables' peak memory.
            pa.default_memory_pool().release_unused()

    prefixed_text = when(
        col("text") != "", concat(lit(" "), make_valid_utf8("text"))
    ).otherwise("")
    wrapped_df = wrap_rows(
        docs, aligned=arrow_udf(align, _ALIGNMENT_SCHEMA)(prefixed_text.cast("binary"))
    )
    return unwrap_rows(wrapped_df.select("row", "aligned.*"), *_COLUMNS)


def parse_groups(groups: Column) -> Column:
    """Parse a `groups` string into an array of structs with token ID arrays `a` and `b`."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(substring_index(group, "|", side), ",").cast("array<int>")

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Compute the corpus-wide link `count` per ID pair `(a, b)`, flagging the top pair for each `b` as `is_best`.

    All pairs tied for the highest count are flagged. The best pairs map B's vocabulary to A's.
    """
    return _count_links(aligned_df.select(inline_outer("links")))


def with_link_statistics(aligned_df: DataFrame) -> DataFrame:
    """Replace `links` with each text's link count `n_links`, best-link count `n_best` and `count_sum`.

    The last two use `link_counts` over all rows, including duplicates. Texts without tokens get zeros. The most
    frequent pairs, up to a fixed limit, are broadcast. This resolves nearly all links map-side, so only rare
    pairs need a shuffle join.
    """
    indexed_df = wrap_rows(
        aligned_df, row_id=monotonically_increasing_id(), links=col("links")
    )
    exploded_df = indexed_df.withColumn("row", col("row").dropFields("links"))
    exploded_df = exploded_df.selectExpr(
        "row", "row_id", "posexplode_outer(links) AS (place, link)"
    )
    # One row per link keeps read batches small. The other columns are stored only on each text's first link.
    links_df = checkpoint(
        exploded_df.selectExpr("IF(place > 0, NULL, row) AS row", "row_id", "link.*")
    )
    with temporary_checkpoints() as checkpoint_result:
        totals_df = checkpoint_result(
            _aggregate_link_totals(
                links_df.drop("row").where("n > 0"), checkpoint(_count_links(links_df))
            )
        )
    joined_df = (
        links_df.where("row IS NOT NULL")
        .select("row", "row_id")
        .join(totals_df, "row_id", "left")
    )
    return unwrap_rows(joined_df.fillna(0, list(_LINK_AGGREGATES)), *_LINK_AGGREGATES)


def _count_links(links_df: DataFrame) -> DataFrame:
    counts_df = (
        links_df.where("n > 0").groupBy("a", "b").agg(*aliased_exprs(count="sum(n)"))
    )
    return with_columns(counts_df, is_best="count = max(count) OVER (PARTITION BY b)")


def _aggregate_link_totals(links_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    frequent_df = broadcast(
        counts_df.orderBy(desc("count")).limit(max_lookup_rows(links_df.sparkSession))
    )
    joined_df = links_df.join(frequent_df, ["a", "b"], "left")
    rekeyed_df = with_columns(
        joined_df, a="IF(count IS NULL, a, NULL)", b="IF(count IS NULL, b, NULL)"
    )
    partial_totals_df = checkpoint(
        rekeyed_df.groupBy("row_id", "a", "b").agg(*aliased_exprs(**_LINK_AGGREGATES))
    )
    rare_df = partial_totals_df.where("a IS NOT NULL").selectExpr(
        "row_id", "a", "b", "n_links AS n"
    )
    rare_totals_df = (
        salted_join(rare_df, [counts_df], ["a", "b"])
        .groupBy("row_id")
        .agg(*aliased_exprs(**_LINK_AGGREGATES))
    )
    combined_df = (
        partial_totals_df.where("a IS NULL").drop("a", "b").unionByName(rare_totals_df)
    )
    return combined_df.groupBy("row_id").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in _LINK_AGGREGATES})
    )


class AlignmentGroups(NamedTuple):
    """The group index of every A and B token, and the two token indices of each link."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def find_alignment_groups(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> AlignmentGroups:
    """Find the alignment groups of two token sequences over the same bytes, given each token's byte length.

    Each token points to the token on the other side that contains its last byte, i.e. its rightmost overlap.
    Two tokens that end at the same offset would form a cycle, so the A token points to itself instead and becomes
    the component's root. Each iteration then replaces every pointer with its target's, doubling the jump distance.
    """
    a_indices = np.arange(len(a_lengths))
    b_indices = np.arange(len(b_lengths))
    a_to_b = np.repeat(b_indices, b_lengths)[np.cumsum(a_lengths) - 1]
    b_to_a = np.repeat(a_indices, a_lengths)[np.cumsum(b_lengths) - 1]
    is_root = b_to_a[a_to_b] == a_indices
    successors = np.concatenate(
        [np.where(is_root, a_indices, len(a_indices) + a_to_b), b_to_a]
    )
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    groups = (np.cumsum(is_root) - 1)[successors]
    # Every link ends where one of its tokens ends, so the links are the initial pointers, deduplicating mutual pairs.
    one_way = np.flatnonzero(a_to_b[b_to_a] != b_indices)
    link_indices = np.concatenate([a_indices, b_to_a[one_way]]), np.concatenate(
        [a_to_b, one_way]
    )
    return AlignmentGroups(*np.split(groups, [len(a_indices)]), *link_indices)


class _Aligner:
    """Aligns texts as one concatenated sequence, which is safe because no token or group crosses a text boundary."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self.a = a
        self.b = b
        self.size = max(len(a.token_bytes), len(b.token_bytes))
        self.written = pa.array(
            f"{token_id}{separator}"
            for separator in _SEPARATORS
            for token_id in range(self.size)
        )

    def align(self, texts: pa.BinaryArray) -> pa.StructArray:
        a_ids, b_ids = self.a.encode(texts), self.b.encode(texts)
        is_lossless = self.a.spells(a_ids, texts) & self.b.spells(b_ids, texts)
        if not is_lossless.all():
            a_ids, b_ids = (
                pc.if_else(is_lossless, ids, pa.scalar([], TOKEN_IDS_TYPE))
                for ids in (a_ids, b_ids)
            )
        return pa.concat_arrays(
            [self._aligned(a_ids[chunk], b_ids[chunk]) for chunk in chunk_slices(texts)]
        )

    def _aligned(self, a_lists: pa.ListArray, b_lists: pa.ListArray) -> pa.StructArray:
        a_ids = a_lists.flatten().to_numpy()
        b_ids = b_lists.flatten().to_numpy()
        a_offsets = list_offsets(a_lists)
        b_offsets = list_offsets(b_lists)
        alignment = find_alignment_groups(
            self.a.token_lengths[a_ids], self.b.token_lengths[b_ids]
        )
        # End offset of each group in the A and B token sequences.
        a_ends = np.cumsum(np.bincount(alignment.a_groups))
        b_ends = np.cumsum(np.bincount(alignment.b_groups))

        interleaved_ids = np.empty(len(a_ids) + len(b_ids), np.int32)
        text_ends = a_offsets + b_offsets
        interleaved_ids[
            np.arange(len(a_ids)) + np.append(0, b_ends)[alignment.a_groups]
        ] = a_ids
        interleaved_ids[np.arange(len(b_ids)) + a_ends[alignment.b_groups]] = b_ids
        separators = np.zeros(len(interleaved_ids), np.int32)
        for separator_index, ends in enumerate(
            [a_ends + np.append(0, b_ends)[:-1], a_ends + b_ends, text_ends], 1
        ):
            separators[ends[ends > 0] - 1] = separator_index
        groups = pa.ListArray.from_arrays(
            text_ends, self.written.take(interleaved_ids + self.size * separators)
        )

        sizes = (
            np.diff(offsets)
            for offsets in (
                a_offsets,
                b_offsets,
                np.searchsorted(a_ends, a_offsets, "right"),
            )
        )
        links = self._links(
            np.diff(a_offsets),
            alignment.a_linked,
            a_ids[alignment.a_linked],
            b_ids[alignment.b_linked],
        )
        columns = [
            *(pa.array(counts, pa.int64()) for counts in sizes),
            pc.binary_join(groups, ""),
            links,
        ]
        return pa.StructArray.from_arrays(columns, _COLUMNS)

    def _links(
        self, a_counts: np.ndarray, a_indices: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> pa.ListArray:
        """Count the occurrences of each distinct pair of linked token IDs per text."""
        text_indices = np.repeat(np.arange(len(a_counts)), a_counts)[a_indices]
        keys, counts = np.unique(
            (text_indices * self.size + a) * self.size + b, return_counts=True
        )
        text_indices, pairs = np.divmod(keys, self.size**2)
        fields = [
            values.astype(np.int32) for values in (*np.divmod(pairs, self.size), counts)
        ]
        offsets = np.searchsorted(text_indices, np.arange(len(a_counts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["a", "b", "n"])
        )
