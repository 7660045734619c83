from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_df,
    generate_text,
)

CLEAN_DOCS = [
    (i, generate_text(i, 100 + i, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 15)
]
QUESTION = generate_text(1000, 15)


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    edge_case_docs = [
        *enumerate(EDGE_CASE_TEXTS[:3], 100),
        (None, generate_text(7000, 50)),
        CLEAN_DOCS[0],
        (200, generate_text(8000, 200_000), "aa"),
    ]
    docs_df = corpora.add_colliding_columns(
        make_df(spark, CLEAN_DOCS + edge_case_docs, DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "spans",
        "secrets",
        "length",
    )
    data_dir = corpora.write_tables(tmp_path, benchmark=[(1, QUESTION)])
    result_df = stage(spark, docs_df, data_dir)
    if name == "packing":
        rows = result_df.where("piece = 0").collect()
    else:
        rows = corpora.assert_colliding_columns_preserved(result_df)
        assert result_df.dtypes == docs_df.dtypes
    dropped_ids = {"language_id": [100, 101, 102], "near_dedup": [0]}.get(name, [])
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in CLEAN_DOCS + edge_case_docs
    ) - Counter(dropped_ids)
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []


def test_language_id_stage_keeps_texts_when_corpus_has_no_language_labels(spark):
    docs_df = make_df(
        spark, [*(row[:2] for row in CLEAN_DOCS), (100, "12 34")], DOCUMENTS_SCHEMA
    )
    assert dict(STAGES)["language_id"](spark, docs_df, "unread").count() == len(
        CLEAN_DOCS
    )
