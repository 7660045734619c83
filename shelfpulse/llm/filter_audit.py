"""Incrementally audit what each document filter removes under every possible filter order.

Each document gets a bitmask of the filters it fails. The report only needs document counts per part and mask, so
texts are read once and never shuffled.

The duplicate filter depends on other documents: it fails a document whose text also appears under a smaller id.
In a stream that id may arrive later, so the state tracks the smallest id seen for each text. When a smaller one
arrives, the earlier document's mask is retracted from its part's counter and counted again as a duplicate.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import permutations
from math import ceil, factorial
from posixpath import split
from string import ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfpulse.functions.columns import (
    aliased_exprs,
    sql_string_array,
    text_literal,
    with_columns,
)
from shelfpulse.llm.batches import apply_text_udf
from shelfpulse.session import (
    checkpoint,
    checkpoint_with_metrics,
    state_on_disk,
    temporary_checkpoints,
)
from shelfpulse.sources import files
from shelfpulse.sources.manifest import FileManifest, FileSource, collect_distinct_paths
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by, sum_by
from shelfpulse.streaming.runner import NO_FILE_AGE_LIMIT, store_once

# Filters are SQL predicates over `text`, `words` and these metrics, which are much cheaper than the `words` array.
METRICS_SCHEMA = "n_words long, n_distinct long, n_capitals long, n_signs long"
_CAPITALS, _SIGNS = ascii_uppercase.encode(), b"#$%&*|"

# Failure conditions: too short, too repetitive, too much upper case, or containing markup characters.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5L * length(text)",
    "D": "n_signs > 0",
}
DUPLICATE_FILTER = "E"

# Capped because the report has a row for every step of every permutation.
MAX_FILTERS = 7

_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
_LABEL_SCHEMA = "doc_id BIGINT, labels INT"
_COUNTER_SCHEMA = "part STRING, flags INT, n BIGINT"
_ENTRY_SCHEMA = "digest BINARY, doc_id BIGINT, part STRING, flags INT, n BIGINT"

# Flag layout from the lowest bit: two label bits, then the filter mask, starting with the duplicate bit.
_GOOD, _TOXIC, _COPY = 1, 2, 4

# Calling Python costs about a millisecond per state key, so about this many texts are bucketed under each key.
_TEXTS_PER_KEY = 64
_MIN_KEYS = 256


@dataclass(frozen=True)
class FilterAudit:
    """An audit of `filters` (keyed by letter) and the duplicate filter `copy_filter`, persisted in `folder`.

    A part is a `source` value. Null sources and texts are treated as empty, and words are split on ASCII whitespace.
    Texts are never truncated and are compared by SHA-256. Every row is counted: rows that share a text and its
    smallest id all pass the duplicate filter, and a row with a null id passes it and never makes another row a
    duplicate. A document has a label if any row of `labels` sets it to 1. Other columns are ignored, and the report
    is empty if there are no documents.
    """

    spark: SparkSession
    folder: str
    filters: Mapping[str, str] = field(default_factory=FILTERS.copy)
    copy_filter: str = DUPLICATE_FILTER

    def __post_init__(self) -> None:
        names = [self.copy_filter, *self.filters]
        if (
            len(names) > MAX_FILTERS
            or len(set(names)) < len(names)
            or not all(len(name) == 1 for name in names)
        ):
            raise ValueError(
                f"at most {MAX_FILTERS} filters can be audited, each under a letter of its own"
            )

    def update(
        self,
        documents: str,
        labels: DataFrame,
        batches: int = 4,
        expected_texts: int | None = None,
    ) -> None:
        """Stream the unprocessed Parquet files at `documents` into the audit, resuming any interrupted update.

        `batches` is the target number of micro-batches for all files at that path. `labels` has `doc_id`, `quality`
        and `toxic` columns. The first update sizes the state for `expected_texts`, which defaults to the row count.
        Pass a larger value if the corpus will grow more than a hundredfold.

        The state only tracks each text's smallest id, so it does not support deletes. If a file has been rewritten,
        or contains a counted document whose labels have changed, the audit therefore restarts from the current
        files. Labels for new or future documents do not trigger a restart, and a file that was only deleted keeps
        its existing counts.
        """
        source = FileSource(self.spark, documents, _DOCUMENT_SCHEMA)
        docs = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(documents)
        keys = self._state_keys(docs, expected_texts)
        if files.get_file_version(self.spark, documents):
            # The streaming file source accepts a directory or a glob, but not a single file path.
            documents = "{}/{{{}}}".format(
                *split(files.qualify_path(self.spark, documents))
            )
        max_files = max(ceil(len(docs.inputFiles()) / batches), 1)
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA).options(
            maxFilesPerTrigger=max_files, **NO_FILE_AGE_LIMIT
        )
        with temporary_checkpoints():
            label_flags = self._take_labels(_aggregate_label_flags(labels), source)
            self._manifest.claim(source)
            entries = self._entries(reader.parquet(documents), label_flags)
            self._start(_compute_counter_deltas(entries, keys)).awaitTermination()

    def masks(self) -> DataFrame:
        """Return the total (`n`), good-quality and toxic document counts per `part` and `mask`."""
        sums = aliased_exprs(
            n="sum(n)",
            good=f"sum(IF(flags & {_GOOD} != 0, n, 0))",
            toxic=f"sum(IF(flags & {_TOXIC} != 0, n, 0))",
        )
        counters = with_columns(
            self.counters.read().where("n != 0"), mask=f"int(flags div {_COPY})"
        )
        return counters.groupBy("part", "mask").agg(*sums)

    def report(self) -> DataFrame:
        """Return the `build_filter_order_report` output for all documents processed so far."""
        return build_filter_order_report(
            self.masks(), self.copy_filter + "".join(self.filters)
        )

    @property
    def counters(self) -> UpsertTable:
        """Document counts per part and flags. Each batch adds its deltas; negative deltas are retractions."""
        return UpsertTable(
            self.spark,
            f"{self._state_folder()}/counters",
            _COUNTER_SCHEMA,
            sum_by("part", "flags"),
        )

    @property
    def _manifest(self) -> FileManifest:
        """The manifest used to detect rewritten files, since the stream tracks files only by name."""
        return FileManifest.open(self.spark, f"{self.folder}/files")

    def _state_folder(self) -> str:
        """Return the state folder. Both restart counters are monotonic, so an earlier folder is never reused."""
        generation = (self._manifest.last_rewrite() or 0) + self._relabellings()
        return f"{self.folder}/restart={generation}" if generation else self.folder

    def _relabellings(self) -> int:
        return len(files.find(self.spark, f"{self.folder}/relabelled=*"))

    def _take_labels(self, flags: DataFrame, source: FileSource) -> DataFrame:
        """Upsert and return the label flags. Any restart marker is written first so an interruption cannot lose it."""
        table = UpsertTable(
            self.spark,
            f"{self.folder}/labels",
            _LABEL_SCHEMA,
            keep_latest_by("doc_id"),
            deleted="labels IS NULL",
        )
        if table.version() < 0 and not self._manifest.runs():
            return table.upsert(flags)
        flags = checkpoint(flags)
        joined = flags.join(
            table.read().withColumnRenamed("labels", "before"), "doc_id", "full"
        )
        changed, metrics = checkpoint_with_metrics(
            joined.where("NOT labels <=> before").drop("before"), rows="count(*)"
        )
        if metrics["rows"]:
            processed_ids = (
                source.read(collect_distinct_paths(self._manifest.intact(source)))
                .select("doc_id")
                .distinct()
            )
            if not changed.join(processed_ids, "doc_id", "left_semi").isEmpty():
                files.touch(
                    self.spark, f"{self.folder}/relabelled={self._relabellings() + 1}"
                )
            table.upsert(changed)
        return flags

    def _state_keys(self, docs: DataFrame, expected_texts: int | None) -> int:
        """Return the number of state keys. Both this number and the filters are fixed by the first update."""
        path = f"{self.folder}/settings.json"
        filters = [list(item) for item in self.filters.items()]
        if not files.exists(self.spark, path):
            keys = max((expected_texts or docs.count()) // _TEXTS_PER_KEY, _MIN_KEYS)
            files.write_text(
                self.spark, path, json.dumps({"keys": keys, "filters": filters})
            )
        settings = json.loads(files.read_text(self.spark, path))
        if settings["filters"] != filters:
            raise ValueError(f"the audit in {self.folder} was begun with other filters")
        return settings["keys"]

    def _entries(self, docs: DataFrame, label_flags: DataFrame) -> DataFrame:
        """Compute each document's flags and drop its text. Null ids get a null `digest` to skip deduplication."""
        texts = docs.selectExpr(
            "doc_id", "coalesce(source, '') AS part", "coalesce(text, '') AS text"
        )
        texts = texts.withColumn(
            "measures", apply_text_udf(_measure, METRICS_SCHEMA, col("text"))
        ).select("*", "measures.*")
        failure_bits = (
            f"IF({predicate}, {_COPY << bit}, 0)"
            for bit, predicate in enumerate(self.filters.values(), 1)
        )
        flagged = with_columns(
            texts, words=r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"
        ).selectExpr(
            "doc_id IS NOT NULL AS has_id",
            # Any placeholder for a null id works, as long as it avoids skew in the join.
            "coalesce(doc_id, xxhash64(text)) AS doc_id",
            "unhex(sha2(text, 256)) AS digest",
            "part",
            f"{' + '.join(['0', *failure_bits])} AS flags",
        )
        joined = flagged.join(label_flags, "doc_id", "left")
        flags = "flags + IF(has_id, coalesce(labels, 0), 0) AS flags"
        return joined.selectExpr(
            "IF(has_id, digest, NULL) AS digest", "doc_id", "part", flags, "1L AS n"
        )

    def _start(self, changes: DataFrame) -> StreamingQuery:
        counters = self.counters

        def upsert_counts(batch: DataFrame, batch_id: int) -> None:
            store_once(
                counters,
                batch.groupBy("part", "flags").agg(*aliased_exprs(n="sum(n)")),
                batch_id,
            )

        writer = changes.writeStream.foreachBatch(upsert_counts).trigger(
            availableNow=True
        )
        with state_on_disk(self.spark):
            return writer.option(
                "checkpointLocation", f"{self._state_folder()}/progress"
            ).start()


def build_filter_order_report(masks: DataFrame, letters: str) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`. `letters` names the filter for each mask bit.

    `removed` counts the documents dropped by the step's filter, including `good_lost` and `toxic_lost`, and `kept`
    counts those remaining. `redundant` counts documents that fail the filter but were dropped by an earlier step.
    Two metrics are independent of order: `unique_fails` counts documents that fail only this filter, and `shapley`
    is its total removals across all orders, i.e. its Shapley value times the number of orders.
    """
    orders = sql_string_array(map("".join, permutations(letters)))
    df = with_columns(masks.repartition("part"), filter_order=f"explode({orders})")
    df = with_columns(df, step=f"explode(sequence(1, {len(letters)}))")

    def build_mask_sql(operator: str) -> str:
        positions = (
            f"instr(filter_order, {text_literal(letter)})" for letter in letters
        )
        return " + ".join(
            f"IF({position} {operator} step, {1 << bit}, 0)"
            for bit, position in enumerate(positions)
        )

    df = with_columns(df, own=build_mask_sql("="), earlier=build_mask_sql("<"))
    df = with_columns(df, fails="mask & own != 0", reached="mask & earlier = 0")
    counts = aliased_exprs(
        kept="sum(IF(reached AND NOT fails, n, 0))",
        removed="sum(IF(reached AND fails, n, 0))",
        redundant="sum(IF(fails AND NOT reached, n, 0))",
        unique_fails="sum(IF(mask = own, n, 0))",
        good_lost="sum(IF(reached AND fails, good, 0))",
        toxic_lost="sum(IF(reached AND fails, toxic, 0))",
        # Among the filters a document fails, each comes first in the same number of orders.
        shapley=f"sum(IF(fails, n * ({factorial(len(letters))} div bit_count(mask)), 0))",
    )
    return df.groupBy("part", "filter_order", "step").agg(*counts)


def _measure(texts: list[bytes]) -> tuple:
    """Compute the `METRICS_SCHEMA` fields without decoding, since multi-byte UTF-8 characters have no ASCII bytes."""
    counts = np.empty((4, len(texts)), np.int64)
    for i, text in enumerate(texts):
        words = text.split()
        char_counts = (
            len(text) - len(text.translate(None, chars))
            for chars in (_CAPITALS, _SIGNS)
        )
        counts[:, i] = len(words), len(set(words)), *char_counts
    return tuple(counts)


def _aggregate_label_flags(labels: DataFrame) -> DataFrame:
    flags = f"IF(quality = 1, {_GOOD}, 0) + IF(toxic = 1, {_TOXIC}, 0) AS labels"
    flagged = labels.selectExpr("CAST(doc_id AS BIGINT)", flags).where(
        "labels > 0 AND doc_id IS NOT NULL"
    )
    return flagged.groupBy("doc_id").agg(*aliased_exprs(labels="bit_or(labels)"))


class _Entry(NamedTuple):
    """A group of `n` documents that share all other fields. If `digest` is None, the flags are final."""

    digest: bytes | None
    doc_id: int
    part: str
    flags: int
    n: int


class _DedupState:
    """Tracks the documents with the smallest id seen so far for each text."""

    def __init__(self, entries: Iterable[tuple] = ()):
        self._held: dict[bytes, tuple[int, Counter]] = {}
        for digest, *rest in entries:
            self.admit(_Entry(bytes(digest), *rest))

    def __iter__(self) -> Iterator[_Entry]:
        return (entry for digest in self._held for entry in self._of(digest))

    def admit(self, entry: _Entry) -> list[_Entry]:
        """Add an entry and return any newly identified duplicates: the entry itself or those it supersedes."""
        min_id, counts = self._held.setdefault(entry.digest, (entry.doc_id, Counter()))
        if entry.doc_id > min_id:
            return [entry]
        if entry.doc_id == min_id:
            counts[entry.part, entry.flags] += entry.n
            return []
        superseded = self._of(entry.digest)
        self._held[entry.digest] = entry.doc_id, Counter(
            {(entry.part, entry.flags): entry.n}
        )
        return superseded

    def _of(self, digest: bytes) -> list[_Entry]:
        doc_id, counts = self._held[digest]
        return [_Entry(digest, doc_id, *key, n) for key, n in counts.items()]


def _compute_counter_deltas(entries: DataFrame, keys: int) -> DataFrame:
    key = f"pmod(IF(digest IS NULL, xxhash64(doc_id), xxhash64(digest)), {keys})"
    grouped = with_columns(
        entries.mapInPandas(_preaggregate_duplicates, _ENTRY_SCHEMA), key=key
    ).groupBy("key")
    state_schema = f"originals ARRAY<STRUCT<{_ENTRY_SCHEMA}>>"
    return grouped.applyInPandasWithState(
        _update_state,
        _COUNTER_SCHEMA,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _iter_entries(frame: pd.DataFrame) -> Iterator[_Entry]:
    return map(_Entry, *(frame[name].tolist() for name in _Entry._fields))


def _preaggregate_duplicates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate the duplicates within each frame before the shuffle, so that no text becomes a hot key."""
    for frame in frames:
        originals, final_counts, sample_ids = _DedupState(), Counter(), {}
        for entry in _iter_entries(frame):
            duplicate_flag = 0 if entry.digest is None else _COPY
            for resolved in originals.admit(entry) if duplicate_flag else [entry]:
                final_counts[
                    resolved.part, resolved.flags | duplicate_flag
                ] += resolved.n
                sample_ids[resolved.part, resolved.flags | duplicate_flag] = (
                    resolved.doc_id
                )
        aggregated = (
            _Entry(None, sample_ids[key], *key, n) for key, n in final_counts.items()
        )
        yield pd.DataFrame([*originals, *aggregated], columns=_Entry._fields)


def _update_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Count each entry on arrival, then retract and recount it as a duplicate once its text has a smaller id."""
    originals = _DedupState(state.get[0] if state.exists else ())
    deltas = Counter()
    for frame in frames:
        for entry in _iter_entries(frame):
            deltas[entry.part, entry.flags] += entry.n
            for duplicate in originals.admit(entry) if entry.digest is not None else ():
                deltas[duplicate.part, duplicate.flags] -= duplicate.n
                deltas[duplicate.part, duplicate.flags | _COPY] += duplicate.n
    state.update((list(originals),))
    yield pd.DataFrame(
        [(*key, n) for key, n in deltas.items()], columns=["part", "flags", "n"]
    )
