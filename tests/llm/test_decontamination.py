import random
import re

import numpy as np
import pytest

from shelfpulse.llm import decontamination, words
from shelfpulse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import group_limit
from tests.llm import corpora
from tests.llm.corpora import BENCHMARK_SCHEMA, EDGE_CASE_TEXTS, make_df, generate_text

QUESTION = "What is the sum of 2 and 2 in base three, Émile?"


def find_words(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(docs, items):
    ngram_index = {}
    for item_id, text in items:
        tokens = [match[0] for match in find_words(text)]
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        matches, hit_indices, covered_offsets, item_ids = (
            find_words(text),
            set(),
            set(),
            set(),
        )
        tokens = [match[0] for match in matches]
        for width in set(map(len, ngram_index)):
            for start in range(len(tokens) - width + 1):
                if matched_ids := ngram_index.get(tuple(tokens[start : start + width])):
                    hit_indices.update(range(start, start + width))
                    covered_offsets.update(
                        range(matches[start].start(), matches[start + width - 1].end())
                    )
                    item_ids |= matched_ids
        yield doc_id, len(tokens), len(hit_indices), sorted(
            map(str, item_ids - {None})
        ), covered_offsets, [matches[i] for i in hit_indices]


@pytest.mark.parametrize("max_bytes", [1 << 20, 1000])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(spark, max_bytes):
    rng = random.Random(10)
    items = [
        (i, generate_text(i, rng.choice([1, 3, 9, 10, 11, 25]))) for i in range(20)
    ]
    items += [
        *enumerate(EDGE_CASE_TEXTS, 30),
        (None, QUESTION),
        (100, items[0][1]),
        items[1],
        (2, "second text"),
    ]
    source_texts = [text for _, text in items if text] + [QUESTION.upper(), "É"]

    def sample_excerpt():
        tokens = rng.choice(source_texts).split(" ")
        return rng.choice([" ", ", ", "_\n"]).join(tokens[rng.choice([0, 0, 1, 4]) :])

    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(sample_excerpt() for _ in range(4)) for _ in range(150)),
        "second",
        "text",
    ]
    docs = [
        *enumerate([*texts, f"{generate_text(99, 120_000)} {QUESTION}"]),
        (None, QUESTION),
        (None, QUESTION),
    ]
    rows = find_contamination(
        make_df(spark, docs), make_df(spark, items, BENCHMARK_SCHEMA), 10, max_bytes
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs)
    for (
        doc_id,
        n_words,
        n_hit,
        item_ids,
        covered_offsets,
        hit_words,
    ) in brute_force_contamination(docs, items):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (n_words, n_hit, item_ids)
        assert covered_offsets <= {
            offset for span in row.spans for offset in range(*span)
        }
        assert sum(
            len(find_words(row.text[slice(*span)])) for span in row.spans
        ) == len(hit_words)


def test_drops_heavily_duplicated_contaminated_docs_across_benchmark_chunks(spark):
    items = [(i, generate_text(i, 12)) for i in range(3)]
    texts = [None, "clean", *(f"see {text}" for _, text in items)] * 30
    with group_limit(spark, 8):
        clean_rows = drop_contaminated(
            make_df(spark, enumerate(texts)),
            make_df(spark, items, BENCHMARK_SCHEMA),
            10,
            130,
        ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        i for i, text in enumerate(texts) if text in (None, "clean")
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        words,
        "_hash",
        lambda normalized, starts, ends: np.zeros(len(starts), np.uint64),
    )
    index = decontamination._BenchmarkIndex.of(["1", "2"], [b"a b", b"c d"], 10)
    assert index.search([b"x y z", b"x c d"])[1:] == (
        [[], [(1, 3)]],
        [[], [(2, 5)]],
        [[], ["2"]],
    )


def test_removes_contaminated_documents_or_spans(spark):
    texts = [None, "clean", f"😀 Q: {QUESTION} A: 11."]
    docs_df = corpora.add_colliding_columns(make_df(spark, enumerate(texts)), "n_hit")
    benchmark_df = make_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    assert [
        row.text
        for row in corpora.assert_colliding_columns_preserved(
            drop_contaminated(docs_df, benchmark_df)
        )
    ] == texts[:2]
    cleaned_rows = corpora.assert_colliding_columns_preserved(
        remove_contaminated_spans(docs_df, benchmark_df)
    )
    assert [row.text for row in cleaned_rows] == [None, "clean", "😀 Q: ? A: 11."]


def test_invalid_utf8_does_not_shift_span_offsets(spark):
    # The invalid bytes are synthetic test data.
    docs_df = corpora.make_df_from_bytes(spark, [b"\x80\x80 \xf0 one two three end"])
    cleaned_df = remove_contaminated_spans(
        docs_df, make_df(spark, [(1, "one two three")], BENCHMARK_SCHEMA)
    )
    assert cleaned_df.first().text == "\ufffd\ufffd \ufffd  end"
