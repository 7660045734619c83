"""Language identification using a byte-level convolutional network trained on a labelled corpus."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfpulse.llm.arrays import indices, let
from shelfpulse.llm.batches import apply_text_udf
from shelfpulse.llm.byte_network import BATCH_WINDOWS, WINDOW_BYTES, ByteNetwork
from shelfpulse.llm.rows import unwrap_rows, wrap_rows
from shelfpulse.llm.sampling import StratifiedSample

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. With no training rows, `languages` is empty and `network` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 20_000,
    kernel_sizes: tuple[int, ...] = (2, 3, 5),
    n_filters: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, with `n_filters` filters per kernel size and `steps` window batches.

    Training runs on the driver, on at most `max_documents` distinct texts split equally across languages. The
    texts with the lowest hashes are sampled, so the model does not depend on row order, ids, partitioning or
    duplicate texts. Only the windows needed for the batches are collected, sampled across the full length of
    each text. Increase `n_filters` and `steps` for more than a dozen languages.

    Rows with no label or no letters are excluded.
    """
    sample = sorted(
        _sample_training_windows(labelled_df, max_documents, steps * BATCH_WINDOWS)
    )
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique(
        [lang for lang, windows in sample for _ in windows], return_inverse=True
    )
    texts = [bytes(window) for _, windows in sample for window in windows]
    return LanguageModel(
        tuple(languages.tolist()),
        ByteNetwork.train(texts, labels, kernel_sizes, n_filters, steps, seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its `score` between 0 and 1.

    The score is that language's mean probability over all windows of the text, so a bilingual text scores
    roughly the proportion of its dominant language. Ties go to the language that sorts first. Null texts and
    texts with no letters get `und` with score 0, as do all texts if the model is untrained.
    Returns one row per input row, including duplicates, and preserves the other columns. Empty input gives
    empty output. No shuffle is required.
    """
    return unwrap_rows(_with_prediction(docs, model), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return the rows, unchanged, that are in `languages` (default: any known one) and score at least `min_score`.

    An untrained model drops only texts with no letters, and raises `ValueError` if `languages` is given.
    """
    if model.network is None:
        if languages is not None:
            raise ValueError("the model knows no language, as no text had a label")
        return docs.where(_has_letter())
    is_allowed = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(*languages)
    )
    return unwrap_rows(
        _with_prediction(docs, model).where(is_allowed & (col("score") >= min_score))
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_training_windows(
    labelled_df: DataFrame, max_documents: int, total_windows: int
) -> list[tuple[str, list[bytes]]]:
    """Collect `(language, windows)` for each sampled text, targeting about `total_windows` windows overall."""
    valid_df = labelled_df.select(
        col("lang").cast("string").alias("label"), "text"
    ).dropna(subset="label")
    sample = StratifiedSample.of(valid_df.where(_has_letter()), max_documents)
    if not sample.texts:
        return []
    window_quotas = (
        (lang, ceil(total_windows / len(sample.texts) / min(n_texts, sample.quota)))
        for lang, n_texts in sample.texts.items()
    )
    windows_per_text = create_map(*map(lit, chain.from_iterable(window_quotas)))[
        col("label")
    ]

    def sample_windows(data: Column) -> Column:
        """Sample one window per equal-sized segment, capped at four per window length as more would be redundant."""
        n_offsets = greatest(length(data) - WINDOW_BYTES, lit(0)).cast("long") + 1
        n_windows = least(windows_per_text, F.ceil(4 * n_offsets / WINDOW_BYTES)).cast(
            "int"
        )

        def extract_window(i: Column) -> Column:
            start = floor(
                (i * n_offsets + pmod(xxhash64("lot", i), n_offsets)) / n_windows
            )
            return substring(data, start.cast("int") + 1, WINDOW_BYTES)

        return transform(indices(n_windows), extract_window)

    return (
        sample.take(let(col("text").cast("binary"), sample_windows))
        .select("label", "content")
        .collect()
    )


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    if model.network is None:
        return wrap_rows(docs, lang_pred=lit(UNDETERMINED), score=lit(0.0))

    def predict(texts: list[bytes]) -> tuple:
        probabilities = model.network.classify(texts)
        return [
            model.languages[class_id] for class_id in probabilities.argmax(axis=1)
        ], probabilities.max(axis=1)

    df = wrap_rows(
        docs,
        readable=_has_letter(),
        best=apply_text_udf(predict, "lang string, score double", col("text")),
    )
    has_letter = col("readable")
    language = when(has_letter, col("best.lang"))
    score = when(has_letter, col("best.score"))
    return df.withColumns(
        {"lang_pred": language.otherwise(UNDETERMINED), "score": score.otherwise(0.0)}
    )
