"""Tokenizers whose tokens map to byte sequences: byte-level BPE and SentencePiece with byte fallback."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Size limit of the per-task word cache. Words that do not fit are re-encoded if they occur again.
_MAX_CACHED_WORDS = 500_000
# Longer words are not cached. In scripts without spaces they are whole lines, so the cache would hold the entire input.
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 64
_PROBE_TEXT = " One  word,\tthen\r\n\n2 more:\nit's.\n\n é e\u0301 ﬁ\xa0 so... "

# Byte-level BPE maps these bytes to themselves and all others to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "▁"


class ByteTokenizer(ABC):
    """Base tokenizer for texts with a leading space. `token_bytes` maps each token id to its bytes."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], TOKEN_IDS_TYPE)
        # If no token crosses a word boundary, each distinct word only needs to be encoded once.
        within_words = len(
            _words(pa.array([token + b"end" for token in token_bytes])).values
        ) == len(token_bytes)
        probe = pa.array([_PROBE_TEXT.encode()])
        probe_ids = pa.array([self._ids(_PROBE_TEXT)], TOKEN_IDS_TYPE)
        self.by_word = bool(
            within_words
            and self.spells(probe_ids, probe)[0]
            and self._encode_by_word(probe) == probe_ids
        )

    @staticmethod
    def load(file_name: str, content: bytes) -> ByteTokenizer:
        """Load a `.json` file with the `tokenizers` library, or any other file as a SentencePiece model."""
        return (
            _ByteLevelTokenizer(content)
            if file_name.endswith(".json")
            else _SentencePieceTokenizer(content)
        )

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each UTF-8 text. Special tokens are neither added nor parsed from the input."""
        if self.by_word:
            return self._encode_by_word(texts)
        return pa.array(
            [self._ids(text.decode()) for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    def spells(self, ids: pa.ListArray, texts: pa.BinaryArray) -> np.ndarray:
        """Return whether each list of token ids decodes to exactly the bytes of its text."""
        tokens = pa.ListArray.from_arrays(
            list_offsets(ids), self.token_bytes.take(ids.flatten())
        )
        return pc.equal(pc.binary_join(tokens, b""), texts).to_numpy(
            zero_copy_only=False
        )

    @abstractmethod
    def _ids(self, text: str) -> list[int]:
        """Return the token ids of a text or word that starts with a space or a newline."""

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.array(map(self._ids, words), TOKEN_IDS_TYPE, size=len(words))

    def _encode_by_word(self, texts: pa.BinaryArray) -> pa.ListArray:
        words = _words(texts)
        num_cached = len(self._words)
        # Dictionary indices follow first occurrence, so cached words keep theirs and new words are appended.
        encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        new_ids = self._encode_words(
            encoded.dictionary[num_cached:].cast(pa.string()).to_pylist()
        )
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        cacheable = pc.less_equal(
            pc.binary_length(encoded.dictionary), _MAX_CACHED_WORD_BYTES
        )
        self._words, self._word_ids = (
            arr.filter(cacheable)[:_MAX_CACHED_WORDS]
            for arr in (encoded.dictionary, word_ids)
        )
        token_ids = word_ids.take(encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )


class _ByteLevelTokenizer(ByteTokenizer):
    def __init__(self, content: bytes):
        # Disable tokenizer parallelism, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_decoder = dict(
            enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
        )
        tokens = (
            self.tokenizer.id_to_token(i) or ""
            for i in range(self.tokenizer.get_vocab_size())
        )
        super().__init__(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches and split the ids by byte offset. A word with trailing whitespace ends its batch."""
        forced_splits = (
            i
            for i, word in enumerate(words, 1)
            if word[-1] == " " or not word[-1].isprintable()
        )
        boundaries = sorted(
            {*range(0, len(words), _WORDS_PER_CALL), *forced_splits, len(words)}
        )
        encoded_batches = (
            self._ids("".join(words[start:end])) for start, end in pairwise(boundaries)
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
        word_ends = np.cumsum([0, *(len(word.encode()) for word in words)])
        offsets = np.searchsorted(
            np.cumsum(self.token_lengths[ids]), word_ends, "right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class _SentencePieceTokenizer(ByteTokenizer):
    def __init__(self, content: bytes):
        self.processor = SentencePieceProcessor(model_proto=content)
        super().__init__(list(map(self._bytes, range(self.processor.get_piece_size()))))

    def _bytes(self, token_id: int) -> bytes:
        piece = self.processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.processor.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )

    def _ids(self, text: str) -> list[int]:
        """Encode `text`, allowing for the space the model prepends. Before a newline, that extra token is dropped."""
        return (
            self.processor.encode(text[1:])
            if text.startswith(" ")
            else self.processor.encode(text)[1:]
        )


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text before every space or newline that follows a visible character and is not the last byte."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    joined = b"".join(texts.to_pylist())
    # Pad the end so that lookbehind from the first bytes wraps around to zeros.
    data = np.frombuffer(joined + b"\0\0\0", np.uint8)
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data[separators - lag] for lag in (1, 2, 3))
    # All non-ASCII whitespace and the SentencePiece space marker have UTF-8 lead byte C2, E1, E2 or E3.
    follows_visible = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | (prev2 > 0xC2)
        | (prev3 == 0xE0)
        | (prev3 > 0xE3)
    )
    is_start = np.zeros(len(data), bool)
    is_start[separators[follows_visible]] = True
    is_start[offsets - 1] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), words
    )
