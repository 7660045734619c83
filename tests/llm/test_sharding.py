import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from shelfpulse.llm.sharding import assign_shards, write_shards
from tests.compare import collect_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text, setting

ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(50, "repeated")] * 150]
ROWS += [(i, generate_text(i, i % 40)) for i in range(10, 300)]


def assert_balanced(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, slot)
        for shard, count in sorted(Counter(row.shard for row in rows).items())
        for slot in range(count)
    ]
    target_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    for shard in range(num_shards):
        assert (
            abs(sum(row.size for row in rows if row.shard == shard) - target_size)
            <= max_row_size
        )
    return rows


def test_shards_are_contiguous_and_balanced_over_many_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sharded_df = assign_shards(
            corpora.add_colliding_columns(
                make_df(spark, ROWS), "Size", "shard", "rank", "part"
            ),
            7,
        )
        rows = assert_balanced(
            corpora.assert_colliding_columns_preserved(sharded_df), 7
        )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)


def test_shard_boundaries_match_naive_prefix_sum(spark):
    docs = [(i, generate_text(i, i * 7 % 50)) for i in range(200)]
    sizes = [len(text.encode()) + 8 for _, text in docs]
    shards = [
        int((sum(sizes[:i]) + size / 2) * 11 / sum(sizes))
        for i, size in enumerate(sizes)
    ]
    expected = [(i, shard, shards[:i].count(shard)) for i, shard in enumerate(shards)]
    assert (
        sorted(
            collect_rows(
                assign_shards(make_df(spark, docs[::-1]), 11).select(
                    "doc_id", "shard", "slot"
                )
            )
        )
        == expected
    )


def test_document_larger_than_shard_is_not_split(spark):
    rows = assert_balanced(
        assign_shards(
            make_df(spark, [(1, "a"), (2, "é" * 2_000_000), (3, None)]), 24
        ).collect(),
        24,
    )
    assert [(row.doc_id, row.shard) for row in rows] == [(1, 0), (2, 12), (3, 23)]


def test_null_sizes_are_treated_as_zero(spark):
    sharded_df = assign_shards(
        make_df(spark, [(1, None), (2, None)]), 3, size=length("text")
    )
    assert sorted(collect_rows(sharded_df.select("size", "shard", "slot"))) == [
        (0, 0, 0),
        (0, 0, 1),
    ]


def test_written_shards_read_back_in_order(spark, tmp_path):
    docs = [(i, generate_text(i, 5 + i % 9)) for i in reversed(range(100))]
    write_shards(make_df(spark, docs), str(tmp_path / "shards"), 4)
    files = [
        path
        for shard in range(4)
        for path in sorted(Path(tmp_path, f"shards/shard={shard}").glob("*.parquet"))
    ]
    assert [
        (row["doc_id"], row["text"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ] == sorted(docs)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, []), 0)
