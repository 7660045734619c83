import random

import xxhash
from pyspark.sql.functions import col

from shelfpulse.llm.fingerprints import (
    WIDTH,
    compare_versions,
    diff_fingerprints,
    fingerprint,
)
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df

PAIRS_SCHEMA = "old_text string, new_text string"


def hash_paragraphs(text):
    paragraphs = {line.strip(" \t\r\f\v") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), seed=42), signed=True)
        for paragraph in paragraphs
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_exact_diffs_of_any_size(spark, without_python_tasks):
    rng = random.Random(5)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] * 2
    for size in [*range(1, 40), 100, 300]:
        pairs.append(
            (
                make_paragraphs(rng.choices(range(2 * size), k=size)),
                make_paragraphs(rng.choices(range(2 * size), k=size)),
            )
        )
    pairs += [
        (make_paragraphs(range(20_000)), make_paragraphs(range(3, 20_002))),
        (make_paragraphs(range(3_000)), None),
    ]
    rows = compare_versions(make_df(spark, pairs, PAIRS_SCHEMA)).collect()
    assert [(row.old_text, row.new_text) for row in rows] == pairs
    for row in rows:
        old, new = hash_paragraphs(row.old_text), hash_paragraphs(row.new_text)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert len(row.old_fingerprint) < 1000
    small_change_to_long_text, large_change = rows[-2:]
    assert small_change_to_long_text.width == WIDTH and large_change.width >= 1000


def test_stored_fingerprints_recover_small_diffs_and_flag_large_diffs_incomplete(spark):
    pairs_df = make_df(
        spark,
        [
            (make_paragraphs(range(500)), make_paragraphs(new))
            for new in (range(2, 501), range(100, 500))
        ],
        PAIRS_SCHEMA,
    )
    fingerprints_df = make_df(
        spark,
        pairs_df.select(
            fingerprint(col("old_text")), fingerprint(col("new_text"))
        ).collect(),
        PAIRS_SCHEMA,
    )
    (small_diff,), (large_diff,) = fingerprints_df.select(
        diff_fingerprints(col("old_text"), col("new_text"))
    ).collect()
    assert (
        small_diff.complete
        and set(small_diff.removed) == hash_paragraphs(make_paragraphs([0, 1]))
        and set(small_diff.added) == hash_paragraphs(make_paragraphs([500]))
    )
    assert not large_diff.complete and set(large_diff.removed) <= hash_paragraphs(
        make_paragraphs(range(100))
    )


def test_handles_colliding_columns_and_empty_input(spark):
    pairs_df = corpora.add_colliding_columns(
        make_df(spark, [("a\nb", "b\nc")], PAIRS_SCHEMA),
        "before",
        "change",
        "Likeness",
        "complete",
    )
    result_df = compare_versions(pairs_df)
    (row,) = corpora.assert_colliding_columns_preserved(result_df)
    assert (row.before, row.complete, row.likeness) == ("before", "complete", 1 / 3)
    assert compare_versions(make_df(spark, [], PAIRS_SCHEMA)).collect() == []
