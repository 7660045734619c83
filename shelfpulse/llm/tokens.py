"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from shelfpulse.defaults import limit_arrow_batch_size

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-task cache limit. Words beyond it are not cached and are re-encoded if they appear again.
_MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 256
_SPACING_PROBE = " One  word,\tthen\r\n\n2 more:\v\fit's é, e.g. so... "


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece: `doc_id`, its index `piece`, its `start` in the document, its `length` and `ids`.

    Each text is tokenized in full without adding special tokens, and `eos_id` is appended. Only documents
    longer than `capacity` tokens are split, into full pieces and a remainder. `ids` holds the token ids as
    little-endian unsigned 32-bit integers. `tokenizer_file` is in the format of the `tokenizers` library and
    only needs to exist on the driver.

    A null or empty text yields only `eos_id`, and invalid UTF-8 bytes are read as U+FFFD. Every row is a
    document, even if its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _select_encoder(Tokenizer.from_str(tokenizer_json.value))
        for batch in batches:
            ids, counts = encoder.encode(batch["text"].fill_null(""))
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_id),
                counts + 1,
                capacity,
            )
            # The Python worker outlives the task and would otherwise retain the peak memory of its hash tables.
            pa.default_memory_pool().release_unused()

    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    ).mapInArrow(tokenize, _PIECE_SCHEMA)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // capacity)
    doc_idx = np.repeat(np.arange(len(counts)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    start = piece_idx * capacity
    length = np.minimum(counts[doc_idx] - start, capacity)
    offsets = np.cumsum(np.append(0, length * _TOKEN_ID_DTYPE.itemsize), dtype=np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [doc_ids.take(doc_idx), piece_idx.astype(np.int32), start, length, packed]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _select_encoder(tokenizer: Tokenizer) -> _TextEncoder | _WordEncoder:
    """Use the per-word encoder if the tokenizer ignores whitespace, as it gives the same ids several times faster."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _SPACING_PROBE + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    per_word_ids = [
        token
        for word in _words(pa.array([probe]))[0].as_py()
        for token in _ids(tokenizer, word)
    ]
    return (
        _WordEncoder(tokenizer)
        if per_word_ids == _ids(tokenizer, probe)
        else _TextEncoder(tokenizer)
    )


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, separating commas and full stops to avoid encoding most words three times."""
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts.cast(pa.string()), "([a-z])([.,])", r"\1 \2")
    )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        encoded = [
            np.array(_ids(self.tokenizer, text), _TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), np.array(list(map(len, encoded)))


class _WordEncoder:
    """Tokenizes each distinct word once and caches its ids for later occurrences."""

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so a newline token can serve as the word delimiter.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.tokenizer = tokenizer
        self.word_end = tokenizer.token_to_id("\n")
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        word_lists = _words(texts)
        num_cached = len(self.words)
        # Dictionary indices follow first appearance, so cached words keep theirs and new words are appended.
        dict_encoded = pa.concat_arrays(
            [self.words, word_lists.flatten()]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self.word_ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self.words, self.word_ids = (
            dict_encoded.dictionary[:_MAX_CACHED_WORDS],
            word_ids[:_MAX_CACHED_WORDS],
        )
        token_ids = word_ids.take(dict_encoded.indices[num_cached:])
        counts = np.diff(token_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()])
        return token_ids.flatten().to_numpy().astype(
            _TOKEN_ID_DTYPE, copy=False
        ), counts.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = (
            words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                _ids(self.tokenizer, "\n".join([*batch, ""])) for batch in batches
            ),
            _TOKEN_ID_DTYPE,
        )
        ends = np.flatnonzero(ids == self.word_end)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[ids != self.word_end])
