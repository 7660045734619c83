import math
import zlib

import numpy as np
import pytest

from shelfpulse.llm import language_id
from shelfpulse.llm.byte_network import WINDOW_BYTES, ByteNetwork
from shelfpulse.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_df,
    generate_text,
)

LABELLED_DOCS = [
    (i, generate_text(i, 10 + i % 200, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 40)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [
        (None, None, "aa"),
        (1, "123", "zz"),
        (2, generate_text(0, 9), None),
        *[(3, generate_text(1, 9, "bb"), "bb")] * 100,
    ]
    return train_language_model(
        corpora.add_colliding_columns(
            make_df(spark, LABELLED_DOCS + edge_case_docs, DOCUMENTS_SCHEMA), "lot"
        ),
        steps=60,
    )


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 😀", "ж", "ж"]
    docs_df = corpora.add_colliding_columns(
        make_df(spark, enumerate(texts)), "Score", "best"
    )
    rows = corpora.assert_colliding_columns_preserved(
        identify_languages(docs_df, model)
    )
    assert model.languages == ("aa", "bb", "cc") and [row.text for row in rows] == texts
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and row.score > 0
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert (rows[-1].lang_pred, rows[-1].score) == (rows[-2].lang_pred, rows[-2].score)


def test_classifies_long_text_without_truncation(spark, model):
    prefix = generate_text(1, 40_000, "aa")
    suffix = generate_text(2, 90_000, "cc")
    row = identify_languages(make_df(spark, [(1, f"{prefix} {suffix}")]), model).first()
    assert row.lang_pred == "cc"
    assert row.score == pytest.approx(
        len(suffix.encode()) / len((prefix + suffix).encode()), abs=0.02
    )


def test_filter_drops_unselected_languages_and_low_confidence_texts(spark, model):
    multilingual_text = " ".join(
        generate_text(1, 500, lang).encode()[:1920].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs_df = make_df(
        spark,
        enumerate(
            [
                generate_text(1, 30, "aa"),
                generate_text(1, 30, "bb"),
                multilingual_text,
                None,
                "42",
            ]
        ),
    )
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ("bb",)).collect()
    ] == [1]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    samples = [
        language_id._sample_training_windows(
            make_df(spark, rows, DOCUMENTS_SCHEMA), 30, 300
        )
        for rows in (LABELLED_DOCS, LABELLED_DOCS[::-1])
    ]
    assert sorted(samples[0]) == sorted(samples[1]) and len(samples[0]) == 30


def test_training_sample_is_unaffected_by_millions_of_duplicates(spark):
    docs_df = make_df(
        spark, [*LABELLED_DOCS, (0, "einzu", "bb")], DOCUMENTS_SCHEMA
    ).select("lang", "text")
    duplicates_df = spark.range(3_000_000).selectExpr("'bb' AS lang", "'einzu' AS text")
    assert sorted(
        language_id._sample_training_windows(docs_df.union(duplicates_df), 30, 300)
    ) == sorted(language_id._sample_training_windows(docs_df, 30, 300))


def test_samples_windows_evenly_across_long_text(spark):
    text = "".join(letter * 10_000 for letter in "abcdefghij")
    ((_, windows),) = language_id._sample_training_windows(
        make_df(spark, [(1, text, "aa")], DOCUMENTS_SCHEMA), 10, 100
    )
    assert {len(window) for window in windows} == {WINDOW_BYTES}
    assert all(
        9 <= [window[0] for window in windows].count(letter) <= 11
        for letter in b"abcdefghij"
    )


def test_classification_matches_reference_implementation():
    rng = np.random.default_rng(1)
    filter_banks = tuple(rng.normal(size=(width, 256, 3)) for width in (2, 5))
    network = ByteNetwork(filter_banks, rng.normal(size=(6, 3)), rng.normal(size=3))

    def compute_probabilities(window):
        features = [
            max(
                0,
                *(
                    sum(
                        table[window[offset + i], channel]
                        for i, table in enumerate(bank)
                    )
                    for offset in range(65 - len(bank))
                ),
            )
            for bank in filter_banks
            for channel in range(3)
        ]
        exp_logits = [
            math.exp(bias + math.sumprod(features, weights))
            for bias, weights in zip(network.bias, network.weights.T)
        ]
        return [value / sum(exp_logits) for value in exp_logits]

    texts = [
        b"A",
        b"x" * 64,
        generate_text(1, 30, "bb").title().encode(),
        generate_text(2, 20, "cc").encode(),
    ]
    for text, actual in zip(texts, network.classify(texts), strict=True):
        windows = [
            text.lower()[start : start + 64] for start in range(0, len(text), 64)
        ]
        weighted_probs = [
            [len(window) * p for p in compute_probabilities(window.ljust(64, b"\0"))]
            for window in windows
        ]
        assert actual.tolist() == pytest.approx(
            [sum(column) / len(text) for column in zip(*weighted_probs)]
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = tuple(rng.normal(size=(width, 256, 3)) for width in (2, 5))
    network = ByteNetwork(filter_banks, rng.normal(size=(6, 2)), np.ones(2))
    windows = rng.integers(0, 256, (WINDOW_BYTES, 8))
    labels = rng.integers(0, 2, 8)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(8), labels]).mean()

    for params, gradient in zip(
        [*network.banks, network.weights, network.bias],
        network.gradients(windows, labels),
    ):
        perturbation = 1e-7 * rng.normal(size=params.shape)
        initial_loss = compute_loss()
        params += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
