"""Tests for the quality classifier. The low-quality texts are synthetic test data."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfpulse.llm import quality
from shelfpulse.llm.ngrams import extract_hashed_features
from shelfpulse.llm.quality import (
    QualityModel,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from shelfpulse.llm.support_vectors import (
    fit_platt_scaling,
    dual_coordinate_descent,
    sigmoid,
)
from tests.llm import corpora
from tests.llm.corpora import LABELS_SCHEMA, EDGE_CASE_TEXTS, make_df, generate_text


def generate_low_quality_text(seed, n_words):
    clean_words = generate_text(seed, n_words).split()
    variants = (
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word} |" for word in clean_words],
        sorted(clean_words[:5] * (n_words // 5)),
    )
    return " ".join(variants[seed % 3])


DOCS = [
    (i, generate_text(i, 30 + i) if i % 4 else generate_low_quality_text(i, 30 + i))
    for i in range(160)
]
QUALITY_LABELS = [(i, int(i % 4 > 0)) for i in range(160)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def extract_features(text, bits=18):
    return extract_hashed_features([(text or "").encode()], bits)[1].tolist()


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_df(spark, [*DOCS, (None, "no id"), (200, None), (201, "x"), DOCS[1]])
    labels_df = make_df(
        spark,
        [
            *QUALITY_LABELS,
            (None, 1),
            (200, 0),
            (200, 1),
            (201, None),
            (201, 7),
            (999, 1),
            QUALITY_LABELS[2],
        ],
        LABELS_SCHEMA,
    )
    return train_quality_model(
        corpora.add_colliding_columns(docs_df, "label", "lot"),
        corpora.add_colliding_columns(labels_df, "text"),
    )


def test_log_count_ratios_use_all_rows_and_svm_uses_bounded_sample(spark, monkeypatch):
    fit_calls, original_fit = [], quality.NbSvm.fit
    monkeypatch.setattr(
        quality.NbSvm,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    docs_df = make_df(spark, DOCS)
    labels_df = make_df(spark, QUALITY_LABELS, LABELS_SCHEMA)
    ratios = train_quality_model(
        docs_df, labels_df, bits=10, max_documents=20, max_indicators=2048
    ).machine.ratios
    _, sample_rows, sample_labels, _ = fit_calls[-1]
    assert (
        0 < sample_labels.sum() < len(sample_rows) < 20
        and sum(map(len, sample_rows)) <= 2048
    )

    counts = Counter(
        (QUALITY_LABELS[doc_id][1], feature)
        for doc_id, text in DOCS
        for feature in extract_features(text, 10)
    )
    totals = [
        sum(counts[label, feature] + 1 for feature in range(1024)) for label in (0, 1)
    ]
    likelihood_ratios = (
        (counts[1, feature] + 1) / totals[1] / ((counts[0, feature] + 1) / totals[0])
        for feature in range(1024)
    )
    assert ratios.tolist() == pytest.approx(list(map(math.log, likelihood_ratios)))


def test_scores_match_reference_implementation_on_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500, 60),
        generate_low_quality_text(501, 60),
        generate_low_quality_text(501, 60),
    ]
    docs_df = corpora.add_colliding_columns(
        make_df(spark, enumerate(texts)), "Score", "predicted"
    )
    rows = corpora.assert_colliding_columns_preserved(score_quality(docs_df, model))
    ratios = model.machine.ratios
    weights = model.machine.weights
    for row, text in zip(rows, texts, strict=True):
        norm = math.hypot(*(ratios[feature] for feature in extract_features(text))) or 1
        margin = model.machine.bias + sum(
            weights[feature] * ratios[feature] / norm
            for feature in extract_features(text)
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.slope * margin - model.offset))
        )
    assert [row.predicted for row in rows[-3:]] == [1, 0, 0] and len(
        {row.score for row in rows[:3]}
    ) == 1


def test_load_returns_latest_saved_model_with_identical_scores(spark, model, tmp_path):
    docs_df = make_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(500, 60),
                generate_low_quality_text(501, 60),
            ]
        ),
    )
    for saved_model in model, QualityModel(None, 18, 0.0, 1.5):
        saved_model.save(spark, str(tmp_path))
        loaded_model = QualityModel.load(spark, str(tmp_path))
        assert (
            score_quality(docs_df, loaded_model).collect()
            == score_quality(docs_df, saved_model).collect()
        )


def test_drops_unseen_low_quality_text_and_scores_long_text_without_truncation(
    spark, model
):
    docs_df = make_df(
        spark,
        [
            (i, generate_low_quality_text(i, 80) if i % 2 else generate_text(i, 80))
            for i in range(600, 630)
        ],
    )
    assert [row.doc_id for row in filter_by_quality(docs_df, model).collect()] == list(
        range(600, 630, 2)
    )
    long_text = f"{generate_text(1, 100)} " * 3000
    clean_row, noisy_row = (
        score_quality(
            make_df(
                spark,
                [(1, long_text), (2, long_text + generate_low_quality_text(3, 500))],
            ),
            model,
        )
        .select("score")
        .collect()
    )
    assert noisy_row.score < clean_row.score


def test_extracts_one_feature_per_distinct_ngram_regardless_of_other_texts_in_batch():
    def get_char_class(byte):
        return next(
            (
                pattern
                for pattern in ("[a-z]", "[A-Z]", "[0-9]", "[\x80-\xff]")
                if re.match(pattern, chr(byte))
            ),
            byte,
        )

    def extract_ngrams(text):
        words = text.split()
        bigrams = list(zip([None, *words], words))
        shapes = [
            (
                get_char_class(word[0]),
                get_char_class(word[-2:][0]),
                get_char_class(word[-1]),
                prev_word == word,
                bigrams.index((prev_word, word)) == position,
            )
            for position, (prev_word, word) in enumerate(bigrams)
        ]
        ngram_specs = (
            (values, width)
            for values, max_width in ((words, 2), (shapes, 3))
            for width in range(1, max_width + 1)
        )
        return {
            tuple(values[i : i + width])
            for values, width in ngram_specs
            for i in range(len(values) - width + 1)
        }

    texts = [
        *EDGE_CASE_TEXTS,
        "one one One, 12 a b a b",
        "a b",
        *(generate_low_quality_text(i, 20) for i in range(3)),
    ]
    texts = [(text or "").encode() for text in texts]
    text_indices, features = extract_hashed_features(texts, 40)
    feature_sets = [
        set(features[text_indices == text_index].tolist())
        for text_index in range(len(texts))
    ]
    assert [len(feature_set) for feature_set in feature_sets] == np.bincount(
        text_indices
    ).tolist()
    for text, feature_set in zip(texts, feature_sets):
        assert [len(feature_set & other) for other in feature_sets] == [
            len(extract_ngrams(text) & extract_ngrams(other)) for other in texts
        ]


@pytest.mark.parametrize("cost", [0.1, 5])
def test_coordinate_descent_closes_duality_gap_on_non_separable_data(cost):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(120, 6)) * (rng.random((120, 6)) < 0.6)
    signs = np.sign(points[:, 0] - points[:, 1] + 0.5 + rng.normal(size=120))
    feature_indices = [np.flatnonzero(point) for point in points]
    weights, bias, duals = dual_coordinate_descent(
        feature_indices, [*map(np.take, points, feature_indices)], signs, 6, cost, 1e-4
    )
    assert [*weights, bias] == pytest.approx([*(duals * signs) @ points, duals @ signs])
    assert duals.min() == 0 and duals.max() == cost
    l2_penalty = (weights @ weights + bias**2) / 2
    primal = (
        l2_penalty + cost * np.maximum(1 - signs * (points @ weights + bias), 0).sum()
    )
    assert primal == pytest.approx(duals.sum() - l2_penalty, rel=1e-4)


def test_platt_scaling_recovers_true_parameters_from_balanced_sample():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=100_000)
    labels = (rng.random(len(margins)) < sigmoid(2 * margins + 3)).astype(int)
    sample_indices = np.concatenate(
        [np.flatnonzero(labels == label)[:5000] for label in (0, 1)]
    )
    assert fit_platt_scaling(
        margins[sample_indices], labels[sample_indices], np.bincount(labels)
    ) == pytest.approx((2, 3), abs=0.1)
    assert (
        fit_platt_scaling(
            -margins[sample_indices], labels[sample_indices], np.bincount(labels)
        )[0]
        == 0
    )


@pytest.mark.parametrize(
    "marks, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (2, 0)], 1 / 2)]
)
def test_falls_back_to_smoothed_prior_with_insufficient_training_data(
    spark, marks, score
):
    docs_df = make_df(spark, [(1, "same"), (2, "same"), (3, None)])
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, make_df(spark, marks, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)
