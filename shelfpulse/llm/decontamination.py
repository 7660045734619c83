"""Detect and remove evaluation benchmark contamination in training documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
A benchmark item's windows are its n-grams of `window_words` words. A shorter item is a single window, and an
item without words has none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from shelfpulse.llm.batches import apply_text_udf
from shelfpulse.llm.rows import unwrap_rows, wrap_rows
from shelfpulse.llm.sharding import assign_shards, record_size
from shelfpulse.llm.spans import SPANS_SCHEMA, merge_spans, replace_spans
from shelfpulse.llm.words import WordBatch, make_normalisation_table
from shelfpulse.operators.groups import union_all
from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint

# Maximum benchmark bytes per broadcast. The resulting index is about ten times as large.
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_NORMALISATION_TABLE = make_normalisation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_MATCH_SCHEMA = f"n_words long, word_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by any benchmark window), and the matching `spans` and `item_ids`.

    `benchmark` has `item_id` and `text` columns. Its windows are broadcast as a hash set, every document
    window is looked up in it, and each hit is verified word by word. Documents are not shuffled. A
    benchmark larger than `max_broadcast_bytes` is split into shards of that size, which costs one scan per
    shard plus a single join to merge the results.

    `item_ids` are sorted, distinct strings. An item with a null id still matches but is not listed. Null or
    empty texts have no words on either side, and long texts are not truncated. Each input row produces one
    output row with its other columns preserved; duplicate items have no effect. Either table may be empty.
    Invalid UTF-8 bytes are read as U+FFFD.
    """
    return unwrap_rows(
        _scan(docs, benchmark, window_words, max_broadcast_bytes),
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, unchanged."""
    return unwrap_rows(
        _scan(docs, benchmark, window_words, max_broadcast_bytes).where("n_hit = 0")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with the spans matched by `find_contamination` removed from `text`. Null texts stay null."""
    scanned = _scan(docs, benchmark, window_words, max_broadcast_bytes)
    return unwrap_rows(
        scanned.withColumn("text", replace_spans(col("row.text"), col("spans"), "")),
        "text",
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    first_shard, *remaining_shards = _split_benchmark(benchmark, max_bytes)
    df = wrap_rows(
        docs,
        found=_search_index(_broadcast_index(first_shard, window_words), col("text")),
    )
    if remaining_shards:
        df = _merge_remaining_matches(df, remaining_shards, window_words)
    n_hit = aggregate(
        "found.word_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return df.select("row", "found.*", n_hit.alias("n_hit"))


def _merge_remaining_matches(
    df: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Merge the remaining shards' matches into `found`. Only matches are checkpointed, deduplicated by text digest."""
    df = df.withColumn("digest", unhex(sha2(coalesce("row.text", lit("")), 256)))

    def find_matches(shard: DataFrame) -> DataFrame:
        index = _broadcast_index(shard, window_words)
        scanned = df.select(
            "digest", _search_index(index, col("row.text")).alias("more")
        )
        matches = checkpoint(scanned.where("size(more.spans) > 0").distinct())
        # Release the broadcast so executors hold at most two shards, regardless of benchmark size.
        index.destroy()
        return matches

    extra_matches = (
        union_all(map(find_matches, shards))
        .groupBy("digest")
        .agg(collect_list("more").alias("more"))
    )
    all_matches = array_prepend(coalesce("more", array()), col("found"))
    spans = (
        merge_spans(flatten(all_matches[name])).alias(name)
        for name in ("word_spans", "spans")
    )
    item_ids = sort_array(array_distinct(flatten(all_matches["item_ids"]))).alias(
        "item_ids"
    )
    joined = salted_join(df, [extra_matches], ["digest"], "left")
    return joined.select(
        "row", struct("found.n_words", *spans, item_ids).alias("found")
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into shards that exceed `max_bytes` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    items = items.distinct()
    size = record_size() + coalesce(octet_length("item_id"), lit(0))
    num_shards = (items.agg(F.sum(size)).first()[0] or 0) // max_bytes + 1
    if num_shards == 1:
        return [items]
    sharded = checkpoint(assign_shards(items, num_shards, ["item_id"], size))
    return [sharded.where(col("shard") == shard) for shard in range(num_shards)]


def _broadcast_index(items: DataFrame, window_words: int) -> Broadcast:
    rows = items.select(
        "item_id", make_valid_utf8("text").cast("binary").alias("text")
    ).collect()
    index = _BenchmarkIndex.of(
        [row.item_id for row in rows], [bytes(row.text) for row in rows], window_words
    )
    # Broadcast plain values so executors can deserialise them without this package.
    return items.sparkSession.sparkContext.broadcast(asdict(index))


def _search_index(index: Broadcast, text: Column) -> Column:
    def search_texts(texts: list[bytes]) -> tuple:
        return _BenchmarkIndex(
            **index.value | {"items": WordBatch(**index.value["items"])}
        ).search(texts)

    return apply_text_udf(search_texts, _MATCH_SCHEMA, make_valid_utf8(text))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index of benchmark windows sorted by `hashes`. `starts` holds each window's word offset in `items`.

    `present` is a bitmap of hash prefixes that rejects almost all non-matching hashes in a single lookup.
    """

    item_ids: list[str | None]
    items: WordBatch
    item_widths: np.ndarray
    widths: list[int]
    hashes: np.ndarray
    starts: np.ndarray
    shift: int
    present: np.ndarray

    @classmethod
    def of(
        cls, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> _BenchmarkIndex:
        items = WordBatch.of(texts, _NORMALISATION_TABLE)
        item_widths = np.minimum(np.diff(items.firsts), window_words)
        starts = np.arange(len(items.hashes))
        item_indices = items.text_of(starts)
        in_bounds = starts + item_widths[item_indices] <= items.firsts[item_indices + 1]
        starts = starts[in_bounds]
        window_widths = item_widths[item_indices[in_bounds]]
        hashes = np.zeros(len(starts), np.uint64)
        widths = np.unique(window_widths).tolist()
        for width in widths:
            hashes[window_widths == width] = items.windows(width)[
                starts[window_widths == width]
            ]
        prefix_bits = max(len(hashes).bit_length() + 3, 20)
        present = np.zeros(1 << prefix_bits, bool)
        present[hashes >> (64 - prefix_bits)] = True
        order = np.argsort(hashes)
        return cls(
            item_ids,
            items,
            item_widths,
            widths,
            hashes[order],
            starts[order],
            64 - prefix_bits,
            present,
        )

    def search(self, texts: list[bytes]) -> tuple:
        """Search the texts and return the `_MATCH_SCHEMA` fields, each with one value per text."""
        words = WordBatch.of(texts, _NORMALISATION_TABLE)
        windows = defaultdict(list)
        phrases = defaultdict(set)
        ids_by_phrase = {}
        for text_idx, start, width, window_hash in self._hits(words):
            phrase = words.phrase(start, width)
            if phrase not in ids_by_phrase:
                ids_by_phrase[phrase] = self._items_with(phrase, window_hash)
            if ids_by_phrase[phrase]:
                windows[text_idx].append((start, start + width))
                phrases[text_idx].add(phrase)
        word_spans, spans, item_ids = ([[] for _ in texts] for _ in range(3))
        for text_idx, matches in windows.items():
            word_spans[text_idx], spans[text_idx] = _covered_spans(
                words, text_idx, matches
            )
            item_ids[text_idx] = sorted(
                set().union(*map(ids_by_phrase.get, phrases[text_idx])) - {None}
            )
        return np.diff(words.firsts), word_spans, spans, item_ids

    def _hits(self, words: WordBatch) -> Iterator[tuple[int, int, int, np.uint64]]:
        """Yield the text index, word offset, width and hash of each window whose hash is in the index."""
        for width in self.widths:
            hashes = words.windows(width)
            starts = np.flatnonzero(
                self.present.take((hashes >> self.shift).view(np.int64))
            )
            candidate_hashes = self.hashes.take(
                self.hashes.searchsorted(hashes[starts]), mode="clip"
            )
            starts = starts[candidate_hashes == hashes[starts]]
            text_indices = words.text_of(starts)
            in_bounds = starts + width <= words.firsts[text_indices + 1]
            for text_idx, start in zip(
                text_indices[in_bounds].tolist(), starts[in_bounds].tolist()
            ):
                yield text_idx, start, width, hashes[start]

    def _items_with(self, phrase: bytes, window_hash: np.uint64) -> set[str | None]:
        starts = self.starts[
            self.hashes.searchsorted(window_hash) : self.hashes.searchsorted(
                window_hash, "right"
            )
        ]
        candidates = zip(starts.tolist(), self.items.text_of(starts).tolist())
        matches = (
            idx
            for start, idx in candidates
            if self.items.phrase(start, self.item_widths[idx]) == phrase
        )
        return {self.item_ids[idx] for idx in matches}


def _covered_spans(
    words: WordBatch, text_idx: int, windows: list[tuple[int, int]]
) -> tuple[list, list]:
    """Merge a text's windows into spans and return them as both word offsets and code point offsets."""
    starts, ends = np.array(sorted(windows)).T
    max_ends = np.maximum.accumulate(ends)
    is_span_start = np.append(True, starts[1:] > max_ends[:-1])
    starts = starts[is_span_start]
    ends = max_ends[np.append(is_span_start[1:], True)]
    offset = words.offsets[text_idx]
    first_word = words.firsts[text_idx]
    data = np.frombuffer(words.folded, np.uint8)[offset : words.offsets[text_idx + 1]]
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    char_spans = np.searchsorted(
        char_offsets, [words.starts[starts] - offset, words.ends[ends - 1] - offset]
    )
    word_spans = np.array([starts, ends]) - first_word
    return list(zip(*word_spans.tolist())), list(zip(*char_spans.tolist()))
