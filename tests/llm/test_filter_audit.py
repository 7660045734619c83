import random
import re
from collections import Counter
from itertools import permutations

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.llm import filter_audit
from shelfpulse.llm.filter_audit import FilterAudit
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import LABELS_SCHEMA, make_df, generate_text

WORDS = [f"w{number:03d}" for number in range(100)]

# Texts exactly at each filter threshold and just past it.
BOUNDARY_TEXTS = [
    *(" ".join(WORDS[:count]) for count in (49, 50)),
    *(
        "\t".join(WORDS[:distinct] + WORDS[:1] * (100 - distinct))
        for distinct in (64, 65)
    ),
    *("X" * capitals + "😀" * (100 - capitals) for capitals in (5, 6)),
    "\xa0".join(WORDS),
    " ".join([*WORDS[:60], *map(str.upper, WORDS[:40])]),
    *(f"{generate_text(1, 60)} {symbol}" for symbol in "#$%&*|@"),
]


def build_reference_report(docs, labels):
    """Build the expected report by applying the filters sequentially, in every order, to each source."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    docs_by_source = {}
    for doc_id, text, _, source in docs:
        text, words = text or "", re.findall(r"[^ \t-\r]+", text or "")
        same_text_ids = (
            other[0]
            for other in docs
            if (other[1] or "") == text and None not in (doc_id, other[0])
        )
        fails_filter = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": any(other < doc_id for other in same_text_ids),
        }
        docs_by_source.setdefault(source or "", []).append(
            (doc_id, "".join(filter(fails_filter.get, fails_filter)))
        )
    rows, shapley = [], Counter()
    for source_key, source_docs in docs_by_source.items():
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = source_docs, []
            for step, filter_key in enumerate(order, 1):
                removed, remaining = (
                    [doc for doc in remaining if (filter_key in doc[1]) == fails]
                    for fails in (True, False)
                )
                overlaps = sum(filter_key in doc[1] for doc in already_removed), sum(
                    doc[1] == filter_key for doc in source_docs
                )
                removed_per_label = (
                    sum(doc[0] in labelled_ids for doc in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (
                        source_key,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        *overlaps,
                        *removed_per_label,
                    )
                )
                already_removed += removed
                shapley[source_key, filter_key] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def test_smaller_doc_id_retracts_previous_mask_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    labels_df = make_df(spark, [(5, 1, 0)], LABELS_SCHEMA)
    audit = FilterAudit(spark, str(tmp_path), {"S": "length(text) < 3"}, "X")
    original_store_once = filter_audit.store_once

    def store_then_crash(*args):
        original_store_once(*args)
        raise RuntimeError("lost before Spark could record the batch")

    corpora.write_file(input_dir / "0.parquet", [(5, "same", None, "late")])
    audit.update(str(input_dir), labels_df)
    assert collect_rows(audit.masks()) == [("late", 0, 1, 1, 0)]

    corpora.write_file(input_dir / "1.parquet", [(2, "same", None, "early")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(filter_audit, "store_once", store_then_crash)
        audit.update(str(input_dir), labels_df)
    corpora.write_file(
        input_dir / "2.parquet", [(3, "same", None, "early"), (9, "no", None, "late")]
    )
    audit.update(str(input_dir), labels_df)
    assert sorted(collect_rows(audit.counters.applied(1).select("part", "n"))) == [
        ("early", 1),
        ("late", -1),
        ("late", 1),
    ]
    assert sorted(
        collect_rows(audit.report().where("filter_order = 'SX'").drop("filter_order"))
    ) == [
        ("early", 1, 2, 0, 0, 0, 0, 0, 0),
        ("early", 2, 1, 1, 0, 1, 0, 0, 2),
        ("late", 1, 1, 1, 0, 1, 0, 0, 2),
        ("late", 2, 0, 1, 0, 1, 1, 0, 2),
    ]
    with pytest.raises(ValueError, match="other filters"):
        FilterAudit(spark, str(tmp_path)).update(str(input_dir), labels_df)


def test_label_changes_restart_audit_only_for_already_processed_documents(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    audit = FilterAudit(spark, str(tmp_path / "audit"))
    docs = [(1, "same", None, "a"), (2, "other", None, "a"), (3, "same", None, "b")]

    def update_and_count_restarts(ingested_docs, labels):
        audit.update(str(input_dir), make_df(spark, labels, LABELS_SCHEMA), batches=1)
        assert_same_rows(
            collect_rows(audit.report()), build_reference_report(ingested_docs, labels)
        )
        return len(list((tmp_path / "audit").glob("restart=*")))

    corpora.write_file(input_dir / "0.parquet", docs[:2])
    assert update_and_count_restarts(docs[:2], [(1, 1, 0), (None, 1, 1)]) == 0
    corpora.write_file(input_dir / "1.parquet", docs[2:])
    assert (
        update_and_count_restarts(
            docs, [(1, 1, 0), (2, 0, 0), (3, 1, 0), (9, 0, 1), (None, 0, 1)]
        )
        == 0
    )
    corrected_labels = [(2, 0, 1), (3, 1, 1)]
    assert [update_and_count_restarts(docs, corrected_labels) for _ in range(2)] == [
        1,
        1,
    ]


def test_preaggregates_duplicates_before_shuffle():
    duplicates_pdf = pd.DataFrame(
        {
            "digest": b"same",
            "doc_id": range(10_000, 0, -1),
            "part": "hot",
            "flags": 0,
            "n": 1,
        }
    )
    (aggregated_pdf,) = filter_audit._preaggregate_duplicates(iter([duplicates_pdf]))
    assert (
        aggregated_pdf["n"].tolist() == [1, 9999] and aggregated_pdf["doc_id"][0] == 1
    )


@pytest.mark.parametrize(
    "filters", [{"E": "true"}, {"long": "true"}, dict.fromkeys("ABCDFGH", "true")]
)
def test_rejects_invalid_filter_keys_and_too_many_filters(spark, filters):
    with pytest.raises(ValueError):
        FilterAudit(spark, "unused", filters)
