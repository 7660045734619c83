import json
import random
import re
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from shelfpulse.llm.alignment import find_alignment_groups

FRAGMENTS = [
    *"   \n\n\t\r\v\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff\u200b\0",
    *(
        "a",
        "The",
        "'s",
        "'",
        "ll",
        "12",
        "...",
        "é",
        "e\u0301",
        "ﬁ",
        "ж",
        "क",
        "漢字",
        "한",
        "😀",
        "\U0010fffd",
        "\ufffd",
    ),
    *("<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]


def generate_fuzz_texts(count):
    rng = random.Random(11)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)]


@given(st.sets(st.integers(1, 199)), st.sets(st.integers(1, 199)))
def test_alignment_groups_split_at_shared_token_boundaries(a_boundaries, b_boundaries):
    a_spans, b_spans = (
        list(pairwise([0, *sorted(boundaries), 200]))
        for boundaries in (a_boundaries, b_boundaries)
    )
    alignment = find_alignment_groups(
        *(
            np.array([end - start for start, end in spans])
            for spans in (a_spans, b_spans)
        )
    )
    for groups, spans in (alignment.a_groups, a_spans), (alignment.b_groups, b_spans):
        assert groups.tolist() == [
            sum(boundary <= start for boundary in a_boundaries & b_boundaries)
            for start, _ in spans
        ]
    overlaps = [
        (i, j)
        for i, a in enumerate(a_spans)
        for j, b in enumerate(b_spans)
        if a[0] < b[1] and b[0] < a[1]
    ]
    assert (
        sorted(zip(alignment.a_linked.tolist(), alignment.b_linked.tolist()))
        == overlaps
    )


def test_tokens_without_shared_boundaries_form_one_group():
    lengths = [2] * 100_000, [1, *[2] * 99_999, 1]
    assert set(accumulate(lengths[0])) & set(accumulate(lengths[1])) == {200_000}
    alignment = find_alignment_groups(*map(np.array, lengths))
    assert (
        not alignment.a_groups.any()
        and not alignment.b_groups.any()
        and len(alignment.a_linked) == 200_000
    )
