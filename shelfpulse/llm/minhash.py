"""Word shingling, one-permutation MinHash signatures and locality-sensitive hashing (LSH) buckets."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column

from shelfpulse.llm.batches import to_list_array, apply_text_udf
from shelfpulse.llm.words import (
    WordBatch,
    combine_hashes,
    make_normalisation_table,
    mix,
)

_NORMALISATION_TABLE = make_normalisation_table(b" \t\n\v\f\r")
_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and operations for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lower-cased. Its shingle set holds the 64-bit hashes of its distinct
    n-grams of `shingle_words` words; a shorter text is a single shingle, and a text with no words has none.
    Two sets are near-duplicates if their Jaccard similarity, as a percentage, is at least `percent`.

    Sets with similarity s share no bucket with probability (1 - s ** rows) ** bands. With the defaults, this
    false negative rate is 5 in a million at the threshold, and 5 in 100 million at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.percent, self.bands, self.rows) < 1
            or self.percent > 100
        ):
            raise ValueError("the settings must be positive, and percent at most 100")

    def alike(self, intersection_size, size, other_size):
        """Test the Jaccard similarity threshold on columns or arrays. `intersection_size` may be an upper bound."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's `n_shingles`, its shingle set `digest` and its LSH `buckets`, one per band."""

        def sketch_texts(texts: list[bytes]) -> tuple:
            shingle_sets = self.sets_of(texts)
            bands = self.signatures(shingle_sets).reshape(
                len(shingle_sets), self.bands, self.rows
            )
            buckets = combine_hashes(
                [*np.moveaxis(mix(bands), 2, 0), mix(np.arange(self.bands))]
            )
            return (
                list(map(len, shingle_sets)),
                list(map(_digest, shingle_sets)),
                to_list_array(list(buckets)),
            )

        return apply_text_udf(
            sketch_texts, "n_shingles long, digest binary, buckets array<long>", text
        )

    def shingles(self, text: Column) -> Column:
        """Return a struct of the text's full set of `shingles` and its `digest`."""

        def shingle_texts(texts: list[bytes]) -> tuple:
            shingle_sets = self.sets_of(texts)
            return list(map(_digest, shingle_sets)), to_list_array(shingle_sets)

        return apply_text_udf(
            shingle_texts, "digest binary, shingles array<long>", text
        )

    def sets_of(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = WordBatch.of(texts, _NORMALISATION_TABLE)
        ngram_hashes = mix(words.windows(self.shingle_words))
        shingle_sets = []
        for start, end in pairwise(words.firsts.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    ngram_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                shingle_sets.append(
                    mix(combine_hashes(words.hashes[start:end, None]))
                    if end > start
                    else ngram_hashes[:0]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with the minimum hash in each of `bands * rows` bins (Li, Owen and Zhang, 2012)."""
        n_bins = self.bands * self.rows
        hashes = np.concatenate(shingle_sets)
        min_hashes = np.full(len(shingle_sets) * n_bins, _EMPTY_BIN)
        row_offsets = np.repeat(
            np.arange(len(shingle_sets)) * n_bins, list(map(len, shingle_sets))
        )
        np.minimum.at(
            min_hashes,
            row_offsets + ((hashes >> 32) * n_bins >> 32).view(np.int64),
            hashes,
        )
        return _densify(min_hashes.reshape(len(shingle_sets), n_bins))


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill empty bins using optimal densification (Shrivastava, 2017).

    Each empty bin copies the first occupied bin in a random probe sequence that is specific to that bin and shared
    by all sets. Two sets then collide in that bin with probability equal to their Jaccard similarity.
    """
    n_bins = min_hashes.shape[1]
    occupied = min_hashes != _EMPTY_BIN
    set_ids, empty_bins = np.nonzero(~occupied & occupied.any(axis=1, keepdims=True))
    for start in count(0, n_bins * _PROBE_BATCH_SIZE):
        if not len(set_ids):
            return min_hashes
        probes = (
            (mix(np.arange(start, start + n_bins * _PROBE_BATCH_SIZE)) % n_bins)
            .view(np.int64)
            .reshape(n_bins, -1)
        )
        hits = occupied[set_ids[:, None], probes[empty_bins]]
        has_hit = hits.any(axis=1)
        source_bins = probes[empty_bins, hits.argmax(axis=1)]
        min_hashes[set_ids[has_hit], empty_bins[has_hit]] = min_hashes[
            set_ids[has_hit], source_bins[has_hit]
        ]
        set_ids = set_ids[~has_hit]
        empty_bins = empty_bins[~has_hit]


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()
