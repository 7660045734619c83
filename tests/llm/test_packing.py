import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from shelfpulse.llm.packing import (
    assemble_sequences,
    find_best_subset,
    pack_pieces,
    place,
)
from shelfpulse.llm.tokens import token_pieces
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text

EDGE_CASE_FRAGMENTS = [
    "it's",
    "'S",
    "e\u0301",
    "ΑΣ",
    "<|endoftext|>",
    "12",
    *"\u0301İ!., \n\v\x1c\x85\u2003😀",
]


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_gapless(placements, capacity):
    """Assert (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_document_tokens(spark, name):
    rng = random.Random(9)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "a " * 63, "a " * 64]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(100)]
    docs = [*enumerate(texts), (None, "no id"), *[(3, texts[3])] * 200]
    pieces_df = token_pieces(
        corpora.add_colliding_columns(make_df(spark, docs), "ids", "length"),
        tokenizer_path,
        capacity=64,
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, 64, block_pieces=500)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        actual.update(
            (p.doc_id, p.piece, tuple(ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenized_docs = [
        (doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in docs
    ]
    expected = [
        (doc_id, start // 64, tuple(ids[start : start + 64]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert actual == Counter(expected)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_finds_max_subset_sum_within_capacity(lengths, capacity):
    best_subset = find_best_subset(
        dict(sorted(Counter(lengths).items(), reverse=True)), capacity
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(best_subset) <= Counter(lengths) and sum(best_subset) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_packing_is_optimal_where_first_fit_decreasing_is_not():
    lengths = np.array([5, 4, 4, 3, 2, 2] * 1000)
    assert assert_gapless(zip(*place(lengths, 10), lengths), 10) == 2000


def test_handles_edge_case_lengths_and_colliding_columns(spark):
    pieces_df = corpora.add_colliding_columns(
        make_df(spark, [(None,), (0,), (8,), (8,), (3,)], "length int"), "offset"
    )
    rows = corpora.assert_colliding_columns_preserved(pack_pieces(pieces_df, 8))
    assert (
        len(rows) == 5
        and assert_gapless(
            [(row.sequence_id, row.offset, row.length or 0) for row in rows], 8
        )
        == 3
    )
    with pytest.raises(ValueError):
        pack_pieces(pieces_df, 7)
