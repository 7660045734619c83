"""Score document quality with a support vector machine trained on naive Bayes n-gram features (NBSVM)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from shelfpulse.defaults import limit_arrow_batch_size
from shelfpulse.llm.batches import apply_text_udf, chunk_slices
from shelfpulse.llm.ngrams import extract_hashed_features
from shelfpulse.llm.rows import join_lookup, unwrap_rows, wrap_rows
from shelfpulse.llm.sampling import StratifiedSample
from shelfpulse.llm.support_vectors import (
    NbSvm,
    fit_platt_scaling,
    held_out_margins,
    sigmoid,
)
from shelfpulse.session import temporary_checkpoints
from shelfpulse.sources import files

MIN_SCORE = 0.3

_MODEL_SCHEMA = "bits INT, slope DOUBLE, offset DOUBLE, bias DOUBLE, ratios ARRAY<DOUBLE>, weights ARRAY<DOUBLE>"


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier. The log odds of good quality are `offset + slope * margin`, or `offset` without an SVM."""

    machine: NbSvm | None
    bits: int
    slope: float
    offset: float

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model as a single-row Parquet table. Any previous version stays active until the write completes."""
        row = {"bits": self.bits, "slope": self.slope, "offset": self.offset}
        row |= {
            name: getattr(self.machine, name, None)
            for name in ("bias", "ratios", "weights")
        }
        files.publish_table(
            spark.createDataFrame(pa.Table.from_pylist([row]), _MODEL_SCHEMA).coalesce(
                1
            ),
            folder,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load the latest saved model, so that all batches of a corpus are scored consistently."""
        row = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(files.get_published_path(spark, folder))
            .first()
        )
        svm = (
            None
            if row.bias is None
            else NbSvm(np.array(row.ratios), np.array(row.weights), row.bias)
        )
        return cls(svm, row.bits, row.slope, row.offset)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bits: int = 18,
    cost: float = 1.0,
    max_documents: int = 10_000,
    max_indicators: int = 16_000_000,
) -> QualityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    N-grams from the full texts are hashed into `2 ** bits` features, with log-count ratios computed over all labelled
    rows. The SVM is fitted on the driver, with `cost` as the hinge loss weight. Its training set is limited to
    `max_documents` distinct, untruncated texts and `max_indicators` non-zero features, with half of each limit per
    class. Scores are calibrated on cross-validated margins to the class priors of all labelled rows.

    Null texts are treated as empty. Null ids and other labels are ignored, and conflicting labels resolve to 0.
    If either class is missing, every text gets the same score: the proportion of class 1 with add-one smoothing.
    """
    if max_indicators < 2 << bits:
        raise ValueError(
            "max_indicators must allow for one text of each class with all features"
        )
    valid_labels = labels.where(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    with temporary_checkpoints():
        labelled = join_lookup(
            docs.select("doc_id", coalesce("text", lit("")).alias("text")),
            valid_labels,
            "doc_id",
        )
        sample = StratifiedSample.of(labelled, max_documents)
        class_sizes = np.array([sample.rows.get(label, 0) for label in (0, 1)])
        if not class_sizes.all():
            return QualityModel(
                None,
                bits,
                0.0,
                float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))),
            )
        counts = feature_counts(labelled, bits)
        feature_rows, classes = _sample_training_features(
            sample, bits, max_indicators // 2
        )
    slope, offset = fit_platt_scaling(
        held_out_margins(counts, feature_rows, classes, cost), classes, class_sizes
    )
    return QualityModel(
        NbSvm.fit(counts, feature_rows, classes, cost), bits, slope, offset
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score`, the probability that the full `text` is good quality, and `predicted` (1 if `score >= min_score`, else 0).

    Null, empty and blank texts all get the score of a text with no features. Texts may be any length, and identical
    texts get identical scores. Each input row, including duplicates, produces one output row with its other columns
    preserved, so empty input produces empty output. No shuffle is required.
    """
    scored = _with_score(docs, model)
    return unwrap_rows(
        scored.withColumn("predicted", (col("score") >= min_score).cast("int")),
        "score",
        "predicted",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with their columns unchanged."""
    return unwrap_rows(_with_score(docs, model).where(col("score") >= min_score))


def feature_counts(labelled: DataFrame, bits: int) -> np.ndarray:
    """Count the rows whose `text` contains each feature, per `label` (0 or 1). Counts are pre-aggregated per partition."""
    limit_arrow_batch_size(labelled.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << bits, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                text_indices, features = extract_hashed_features(
                    batch["text"][chunk].to_pylist(), bits
                )
                np.add.at(
                    totals,
                    (batch["label"][chunk].to_numpy()[text_indices] << bits) + features,
                    1,
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch([cells.astype(np.int32), totals[cells]], ["cell", "n"])

    partial_counts = labelled.select("label", col("text").cast("binary")).mapInArrow(
        count_partition, "cell int, n long"
    )
    cells, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    return np.bincount(cells.to_numpy(), totals.to_numpy(), 2 << bits).reshape(2, -1)


def _sample_training_features(
    sample: StratifiedSample, bits: int, max_per_class: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the feature indices and class label of each sampled text."""

    def extract_feature_lists(texts: list[bytes]) -> tuple:
        text_indices, features = extract_hashed_features(texts, bits)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return (
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), features.astype(np.int32)
            ),
        )

    sampled = sample.take(
        apply_text_udf(extract_feature_lists, "features array<int>", col("text"))[
            "features"
        ]
    )
    sampled = sampled.withColumn(
        "so_far",
        F.sum(size("content")).over(Window.partitionBy("label").orderBy("place")),
    )
    table = sampled.where(col("so_far") <= max_per_class).toArrow()
    classes = table["label"].to_numpy()
    feature_rows = [features.values.to_numpy() for features in table["content"]]
    order = np.lexsort([table["place"].to_numpy(), classes])
    return [feature_rows[i] for i in order], classes[order]


def _with_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    if model.machine is None:
        return wrap_rows(docs, score=lit(float(sigmoid(model.offset))))

    def score_texts(texts: list[bytes]) -> tuple:
        margins = model.machine.margins(
            *extract_hashed_features(texts, model.bits), len(texts)
        )
        return (sigmoid(model.slope * margins + model.offset),)

    return wrap_rows(
        docs, score=apply_text_udf(score_texts, "score double", col("text"))["score"]
    )
