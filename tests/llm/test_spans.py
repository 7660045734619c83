import random
import re
from itertools import accumulate, groupby

from pyspark.sql.functions import col

from shelfpulse.llm.arrays import prefix_scan
from shelfpulse.llm.spans import SPANS_SCHEMA, match_spans, merge_spans, replace_spans
from tests.llm.corpora import make_df


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [
        [random.Random(n).randrange(-9, 9) + i for i in range(n)]
        for n in (*range(18), 64, 1000)
    ]
    sums_df = make_df(spark, [(a,) for a in arrays], "a array<int>").select(
        prefix_scan(col("a"), lambda x, y: x + y)
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(a)) for a in arrays
    ]


def test_match_spans_returns_code_point_offsets(spark):
    texts = ["", "ab", "😀ab é abab😀😀a", "xyz", "ab" * 5, "é ab " * 3000]
    results = (
        make_df(spark, enumerate(texts))
        .select(match_spans(col("text"), "ab?"))
        .collect()
    )
    for text, (spans,) in zip(texts, results):
        assert list(map(tuple, spans)) == [
            (*match.span(), match[0]) for match in re.finditer("ab?", text)
        ]


def test_overlapping_spans_are_merged_and_replaced(spark):
    rng = random.Random(1)
    cases = [(None, []), ("", []), ("whole", [(0, 5)])]
    for _ in range(60):
        text = "".join(rng.choices("ab é😀\ufeff\0", k=40))
        starts = rng.choices(range(33), k=rng.randint(0, 7))
        cases.append((text, [(start, start + rng.randint(1, 8)) for start in starts]))
    df = make_df(spark, cases, f"text string, spans {SPANS_SCHEMA}")
    results = df.select(
        merge_spans(col("spans")), replace_spans(col("text"), col("spans"), "<>")
    ).collect()
    for (text, spans), (merged, replaced) in zip(cases, results):
        covered = {offset for start, end in spans for offset in range(start, end)}
        runs = [
            (in_span, list(offsets))
            for in_span, offsets in groupby(
                range(len(text or "")), covered.__contains__
            )
        ]
        assert list(map(tuple, merged)) == [
            (offsets[0], offsets[-1] + 1) for in_span, offsets in runs if in_span
        ]
        assert replaced == (
            text
            and "".join(
                "<>" if in_span else text[offsets[0] : offsets[-1] + 1]
                for in_span, offsets in runs
            )
        )
