"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPACE = ord(" ")

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def make_normalisation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and replaces the separators with spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection that maps similar integers to uncorrelated outputs."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def combine_hashes(hashes) -> np.ndarray:
    """Combine each sequence of hashes into one hash. The input has one array per position in the sequence."""
    combined = hashes[0].copy()
    for next_hashes in hashes[1:]:
        combined *= _GOLDEN
        combined += next_hashes
    return combined


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenised texts, normalised and concatenated in the `folded` buffer.

    Text `t` starts at byte `offsets[t]` and contains the words `firsts[t]:firsts[t + 1]`.
    Word `w` spans the bytes `starts[w]:ends[w]`.
    """

    folded: bytes
    offsets: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], table: bytes) -> WordBatch:
        """Tokenise UTF-8 texts using a `table` from `make_normalisation_table`."""
        buffer = b" ".join([b"", *texts, b" " * 8]).translate(table)
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(buffer, np.uint8) != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            buffer,
            offsets,
            np.searchsorted(starts, offsets),
            starts,
            ends,
            _hash(buffer, starts, ends),
        )

    def windows(self, width: int) -> np.ndarray:
        """Hash every n-gram of `width` words, including those that cross from one text into the next."""
        count = max(len(self.hashes) - width + 1, 0)
        return combine_hashes(
            [self.hashes[offset : offset + count] for offset in range(width)]
        )

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, words, "right") - 1

    def phrase(self, first: int, width: int) -> bytes:
        """Return `width` words starting at index `first`, joined by single spaces."""
        return b" ".join(
            self.folded[self.starts[first] : self.ends[first + width - 1]].split()
        )


def _hash(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks, so that most words need a single read."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    lengths = ends - starts
    hashes = mix(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _FIRST
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    first_chunk_idx = np.cumsum(n_extra_chunks) - n_extra_chunks
    offset = 8 * (
        np.arange(len(word_idx)) - np.repeat(first_chunk_idx, n_extra_chunks) + 1
    )
    chunks = (
        uint64_view[starts[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix(chunks + offset.astype(np.uint64) * _SECOND), first_chunk_idx
    )
    return hashes
