"""Extract hashed binary features from the word and word-shape n-grams of a batch of texts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np

from shelfpulse.llm.words import WordBatch, combine_hashes, mix

WORD_WIDTHS = (1, 2)
SHAPE_WIDTHS = (1, 2, 3)

_WHITESPACE_TABLE = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
# Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class. Every other byte is its own class.
_CHAR_CLASS_MEMBERS = (
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    bytes(range(128, 256)),
)
_CHAR_CLASS_TABLE = np.frombuffer(
    bytes.maketrans(
        b"".join(_CHAR_CLASS_MEMBERS),
        b"".join(m[:1] * len(m) for m in _CHAR_CLASS_MEMBERS),
    ),
    np.uint8,
)


def extract_hashed_features(
    texts: list[bytes], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs as two arrays. Feature indices are below `2 ** bits`.

    Words are split on ASCII whitespace, preserving case and punctuation. A word's shape encodes the character classes
    of its first and last two bytes, whether it repeats the previous word, and whether it ends a bigram already seen
    in the text. Shapes let a model detect all-caps text, markup and keyword stuffing in out-of-vocabulary words.
    """
    words = WordBatch.of(texts, _WHITESPACE_TABLE)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint64), np.diff(words.firsts)
    )
    keys = []
    for values, widths in (words.hashes, WORD_WIDTHS), (
        _hash_word_shapes(words, text_indices),
        SHAPE_WIDTHS,
    ):
        for width in widths:
            count = max(len(values) - width + 1, 0)
            hashes = mix(
                combine_hashes(
                    [values[offset : offset + count] for offset in range(width)]
                )
            )
            within_text = text_indices[:count] == text_indices[width - 1 :]
            keys.append(
                (
                    text_indices[:count] << np.uint64(bits)
                    | hashes >> np.uint64(64 - bits)
                )[within_text]
            )
    sorted_keys = np.sort(np.concatenate(keys)).view(np.int64)
    return np.divmod(sorted_keys[np.diff(sorted_keys, prepend=-1) != 0], 1 << bits)


def _hash_word_shapes(words: WordBatch, text_indices: np.ndarray) -> np.ndarray:
    data = np.frombuffer(words.folded, np.uint8)
    word_keys = words.hashes + mix(text_indices)
    previous_keys = np.append(np.uint64(0), word_keys)[:-1]
    is_new_bigram = np.zeros(len(word_keys), bool)
    is_new_bigram[
        np.unique(combine_hashes([previous_keys, word_keys]), return_index=True)[1]
    ] = True
    offsets = words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1
    shape_features = [
        *(_CHAR_CLASS_TABLE[data[offset]] for offset in offsets),
        word_keys == previous_keys,
        is_new_bigram,
    ]
    return mix(
        combine_hashes([feature.astype(np.uint64) for feature in shape_features])
    )
