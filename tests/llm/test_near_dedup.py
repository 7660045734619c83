import random
import re
from itertools import combinations

import numpy as np
import pytest

from shelfpulse.llm import near_dedup
from shelfpulse.llm.components import EDGE_SCHEMA, connected_components
from shelfpulse.llm.minhash import MinHash
from shelfpulse.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from shelfpulse.llm.rows import MAX_LOOKUP_ROWS_SETTING
from tests.compare import assert_same_rows, group_limit, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_df,
    generate_text,
    setting,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_dedup(docs):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    roots = find_connected_components([doc_id for doc_id, _ in docs], edges)
    return [
        (doc_id, len(doc_shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def make_near_threshold_corpus():
    """Build clusters near the similarity threshold, with members often similar pairwise but not to a central document."""
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a\0", "a", "É", "é"]
    texts += ["a b c d", "a b c d e", "A  b\nc\td e", "x " * 9, "x " * 5]
    texts += [" ".join(numbered_words[:count]) for count in (7, 8)] + [
        " ".join(numbered_words[100:end]) for end in (178, 203)
    ]
    texts += [
        " ".join(numbered_words[start : start + 60]) for start in range(210, 340, 7)
    ]
    texts += [
        replace_words(generate_text(1, 100), seed, 1 + seed % 3) for seed in range(150)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(100 + seed, 8 + seed % 25)}"
        for seed in range(120)
    ]
    texts += [generate_text(3, 40)] * 150 + [
        generate_text(4, 100_000),
        replace_words(generate_text(4, 100_000), 0, 2_000),
    ]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    return [
        *zip(ids, texts),
        (None, generate_text(3, 40)),
        (ids[-1], texts[-1]),
        (5000, generate_text(3, 40)),
        (5000, "a b c d"),
    ]


def test_near_threshold_clusters_match_brute_force(spark):
    docs = make_near_threshold_corpus()
    assert_same_rows(
        collect_rows(cluster_near_duplicates(make_df(spark, docs))),
        brute_force_dedup(docs),
    )


def test_matches_brute_force_with_small_blocks_and_shuffled_lookups(spark, monkeypatch):
    pruned_counts = []
    find_prunable = near_dedup._hopeless

    def record_pruned_count(*args):
        pruned_counts.append((pruned_df := find_prunable(*args)).count())
        return pruned_df

    monkeypatch.setattr(near_dedup, "_hopeless", record_pruned_count)
    docs = make_near_threshold_corpus()
    with setting(spark, MAX_LOOKUP_ROWS_SETTING, 0), group_limit(spark, 100):
        assert_same_rows(
            collect_rows(
                cluster_near_duplicates(make_df(spark, docs), block_shingles=4000)
            ),
            brute_force_dedup(docs),
        )
    assert pruned_counts[0] > 0


@pytest.mark.parametrize("shared, own", [(3, 1), (12, 4), (300, 100), (10, 30)])
def test_signature_match_rate_approximates_jaccard_similarity(shared, own):
    hashes = np.random.default_rng(0).integers(0, 2**64, (400, shared + own), np.uint64)
    minhash = MinHash()
    matches = minhash.signatures(list(hashes)) == minhash.signatures(
        list(hashes[:, :shared])
    )
    assert matches.mean() == pytest.approx(shared / (shared + own), abs=0.01)
    assert (
        shared < own
        or matches.reshape(400, minhash.bands, minhash.rows)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_finds_connected_components_across_many_blocks(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(i, i + 1) for i in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, i) for i in range(2000, 2300)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ] + [(7, 7), (1, 0)]
    with group_limit(spark, 250):
        actual = collect_rows(connected_components(make_df(spark, edges, EDGE_SCHEMA)))
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    docs = [(3, text), (None, text)] * 2 + [
        (4, replace_words(text, 1, 2)),
        (5, "other"),
        (6, None),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        corpora.add_colliding_columns(make_df(spark, docs), "kept", "component_id")
    )
    rows = corpora.assert_colliding_columns_preserved(deduplicated_df)
    assert sorted(str(row.doc_id) for row in rows) == [
        "3",
        "5",
        "6",
        "7",
        "None",
        "None",
    ]
    assert {row.kept for row in rows} == {"kept"}


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_df(spark, [])).collect() == []
