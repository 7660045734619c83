"""Bounded stratified sampling of labelled texts, independent of row order, ids and duplicates."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

MAX_LABELS = 2_000

_HASH_RANGE = 1 << 62


@dataclass(frozen=True)
class StratifiedSample:
    """A sample of up to `quota` distinct texts per label, selected by lowest hash.

    `rows` holds the row count per label, and `texts` the approximate distinct text count per label.
    """

    lots: DataFrame
    quota: int
    rows: dict
    texts: dict

    @classmethod
    def of(cls, labelled: DataFrame, max_texts: int) -> StratifiedSample:
        """Create a sample that splits `max_texts` evenly across labels. `label` and `text` must be non-null."""
        hashed = labelled.select(
            "label", "text", pmod(xxhash64("text"), lit(_HASH_RANGE)).alias("lot")
        )
        label_limit = min(MAX_LABELS, max_texts)
        label_stats = (
            hashed.groupBy("label")
            .agg(count("*"), approx_count_distinct("lot"))
            .take(label_limit + 1)
        )
        if len(label_stats) > label_limit:
            raise ValueError(f"there are more than {label_limit} labels")
        row_counts, distinct_counts = (
            {row[0]: row[column] for row in label_stats} for column in (1, 2)
        )
        return cls(
            hashed, max_texts // max(len(label_stats), 1), row_counts, distinct_counts
        )

    def take(self, content: Column) -> DataFrame:
        """Return each sampled text's `label`, 1-based rank within that label (`place`) and evaluated `content`."""
        # Pre-filter to about twice the quota, so the exact ranking sorts few rows regardless of input size.
        fractions = (
            (label, (2 * self.quota + 64) / n_distinct)
            for label, n_distinct in self.texts.items()
        )
        fraction = create_map(*map(lit, chain.from_iterable(fractions)))[col("label")]
        candidates = (
            self.lots.where(col("lot") / _HASH_RANGE < fraction)
            .select("label", "lot", content.alias("content"))
            .distinct()
        )
        ranked = candidates.withColumn(
            "place", row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        return ranked.where(col("place") <= self.quota).select(
            "label", "place", "content"
        )
