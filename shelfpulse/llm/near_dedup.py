"""Near-duplicate clustering using MinHash LSH buckets and hub-and-spoke comparisons.

1. Texts with identical shingle sets collapse into one *node*, so exact duplicates add no further work.
2. Within each bucket, every node is compared with a single hub on their full shingle sets, giving n - 1 pairs
   for n nodes. The hub is the node with the largest total bucket size, which among edited copies is the original.
3. A bucket is resolved once all its nodes are in one connected component. In unresolved buckets, two nodes may
   be similar to each other but not to the hub. Each node outside the hub's component then acts as a hub in turn,
   within tiles of bounded size, so every candidate pair is covered without being materialised as a row.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    size,
    struct,
    xxhash64,
)

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.llm.components import EDGE_SCHEMA, connected_components
from shelfpulse.llm.minhash import MinHash
from shelfpulse.llm.rows import join_lookup, unwrap_rows, wrap_rows
from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint, temporary_checkpoints

# Approximate number of shingles per block. Each tile contains two blocks.
BLOCK_SHINGLES = 1 << 20
# Per-node overhead, measured in shingles, which bounds the number of very short texts in a block.
_NODE_WEIGHT = 128


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Two documents share an edge if `minhash` considers their texts similar. `component_id` is the smallest id
    in the connected component, and the document with that id is marked as `kept`.

    Rows with a null id, a null text or no words have no edges and are kept. Rows that share an id are treated as
    one document: any of their texts can produce an edge, and they all get the same result. Long texts are compared
    in full, and the similarity threshold is inclusive. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with temporary_checkpoints() as retain:
        sketched = texts.select("doc_id", minhash.sketch(col("text")).alias("sketch"))
        sketches = checkpoint(sketched.select("doc_id", "sketch.*"))
        comparable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        node_aggs = aliased_exprs(
            doc_id="min(doc_id)",
            copies="count(*)",
            n_shingles="min(n_shingles)",
            buckets="first(buckets)",
        )
        nodes = checkpoint(comparable.groupBy("digest").agg(*node_aggs))
        canonical_ids = nodes.where("copies > 1").selectExpr("digest", "doc_id AS root")
        exact_edges = join_lookup(
            comparable.selectExpr("digest", "doc_id AS node"), canonical_ids, "digest"
        ).drop("digest")
        components = connected_components(
            exact_edges.unionByName(
                _find_similarity_edges(nodes, texts, minhash, block_shingles)
            )
        )
        clustered = _with_component(sketches.select("doc_id", "n_shingles"), components)
        return retain(
            clustered.selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all its columns.

    Ties on that id are broken by ascending text. All rows with a null id are kept.
    """
    rows = wrap_rows(docs, doc_id=col("doc_id").cast("long"))
    with temporary_checkpoints() as retain:
        id_counts = (
            cluster_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
        )
        duplicates = retain(
            id_counts.where("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
        )
    deduplicated = join_lookup(rows, duplicates.select("doc_id"), "doc_id", "left_anti")
    if not (repeated_ids := duplicates.where("kept").select("doc_id")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
        )
        ranked = join_lookup(rows, repeated_ids, "doc_id", "left_semi").withColumn(
            "place", row_number
        )
        deduplicated = deduplicated.unionByName(ranked.where("place = 1").drop("place"))
    return unwrap_rows(deduplicated)


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return enough edges to connect all similar nodes that share a bucket."""
    members = checkpoint(_find_bucket_collisions(nodes))
    sets = checkpoint(_compute_shingle_sets(members, texts, minhash))
    components = connected_components(_find_star_edges(members, sets, minhash))
    # Buckets with two nodes are already fully covered by the hub comparison.
    clustered = checkpoint(
        _with_component(
            members.where("size > 2").withColumn("doc_id", col("node.doc_id")),
            components,
        )
    )
    return components.unionByName(
        _find_remaining_edges(
            checkpoint(_find_unresolved_nodes(clustered)), sets, minhash, block_shingles
        )
    )


def _node_key() -> Column:
    """Build the node key from its first document id and a `variant` that distinguishes texts sharing that id."""
    return struct("doc_id", xxhash64("digest").alias("variant")).alias("node")


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with the bucket `size` and each node's total bucket size (`pull`)."""
    members = nodes.select(
        _node_key(), "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    return join_lookup(members, shared_buckets, "bucket").withColumn(
        "pull", F.sum("size").over(Window.partitionBy("node"))
    )


def _compute_shingle_sets(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute full `shingles` for candidate nodes only. Storing them for every node would exceed the corpus size."""
    candidates = join_lookup(
        texts, members.select("node.doc_id").distinct(), "doc_id", "left_semi"
    )
    shingled = candidates.select(
        "doc_id", minhash.shingles(col("text")).alias("set")
    ).select("doc_id", "set.*")
    return shingled.select(_node_key(), "shingles").dropDuplicates(["node"])


def _find_star_edges(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    hubs = members.groupBy("bucket").agg(
        F.max(struct("pull", "node", "n_shingles")).alias("best")
    )
    hubs = hubs.selectExpr("bucket", "best.node AS hub", "best.n_shingles AS hub_size")
    sizes = col("n_shingles"), col("hub_size")
    spokes = (
        join_lookup(members, hubs, "bucket")
        .where("node != hub")
        .where(minhash.alike(least(*sizes), *sizes))
    )
    candidate_edges = checkpoint(spokes.select("node", "hub", *sizes).distinct())
    pairs = salted_join(
        candidate_edges, [sets.toDF("hub", "hub_shingles")], ["hub"]
    ).join(sets, "node")
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    return pairs.where(minhash.alike(overlap, *sizes)).selectExpr(
        "node.doc_id AS node", "hub.doc_id AS root"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        rows, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return with_columns(joined, component_id="coalesce(root, doc_id)").drop("root")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components, each with a list of those `buckets`.

    Buckets are grouped by their hub's component (the `anchor`), so a shingle set is shuffled once per
    anchor rather than once per band.
    """
    bucket_aggs = aliased_exprs(
        anchor="max_by(component_id, struct(pull, node))",
        open="min(component_id) < max(component_id)",
    )
    anchors = members.groupBy("bucket").agg(*bucket_aggs).where("open").drop("open")
    nodes = join_lookup(members, anchors, "bucket").groupBy(
        "anchor", "node", "component_id", "n_shingles"
    )
    return with_columns(
        nodes.agg(collect_list("bucket").alias("buckets")),
        inside="component_id = anchor",
    )


def _find_remaining_edges(
    nodes: DataFrame, sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Find edges in each anchor's block pairs (tiles), skipping pairs that lie entirely within the anchor component."""
    large_anchors = (
        _block_counts(nodes, block_shingles)
        .where("outer > 1")
        .select("anchor", "smallest")
    )
    if not large_anchors.isEmpty():
        unmatchable = _hopeless(
            checkpoint(join_lookup(nodes, large_anchors, "anchor")), sets, minhash
        )
        nodes = checkpoint(nodes.join(unmatchable, ["anchor", "node"], "left_anti"))
    block_assignments = with_columns(
        join_lookup(
            nodes, _block_counts(nodes, block_shingles).where("outer > 0"), "anchor"
        ),
        block="IF(inside, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))",
    )
    partner_expr = "explode(array_remove(sequence(0L, IF(inside, outer, outer + inner) - 1), block))"
    tiles = with_columns(block_assignments.join(sets, "node"), partner=partner_expr)
    tiles = with_columns(
        tiles, low="least(block, partner)", high="greatest(block, partner)"
    )
    tiles = tiles.select(
        "anchor", "low", "high", "component_id", "inside", "buckets", "shingles"
    )
    return tiles.groupBy("anchor", "low", "high").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, minhash), EDGE_SCHEMA
    )


def _block_counts(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Return each anchor's `smallest` set size and block counts inside (`inner`) and outside (`outer`) its component."""
    count_sql = (
        f"ceil(sum(IF({{}}, n_shingles + {_NODE_WEIGHT}, 0)) / {block_shingles})"
    )
    anchor_aggs = aliased_exprs(
        smallest="min(n_shingles)",
        inner=count_sql.format("inside"),
        outer=count_sql.format("NOT inside"),
    )
    return nodes.groupBy("anchor").agg(*anchor_aggs)


def _hopeless(nodes: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes outside the anchor component that share too few shingles with all other components to match any node.

    Boilerplate can put millions of unrelated texts in one bucket, and a frequently copied text has many variants
    just below the similarity threshold. This prunes both cases in linear time.
    """
    shingles = (
        nodes.drop("buckets")
        .join(sets, "node")
        .withColumn("shingle", explode("shingles"))
        .drop("shingles")
    )
    shingles = checkpoint(shingles)
    join_keys = ["anchor", "shingle"]
    shared_flags = shingles.groupBy(*join_keys).agg(
        expr("min(component_id) < max(component_id) AS elsewhere")
    )
    overlaps = salted_join(shingles.where("NOT inside"), [shared_flags], join_keys)
    overlaps = overlaps.groupBy("anchor", "node", "n_shingles", "smallest").agg(
        *aliased_exprs(common="count_if(elsewhere)")
    )
    can_match = minhash.alike(
        col("common"), col("n_shingles"), greatest("common", "smallest")
    )
    return overlaps.where(~can_match).select("anchor", "node")


def _find_edges_in_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare each node outside the anchor component with the nodes in its buckets that are not yet connected to it."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    encoded = shingles.flatten().dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    buckets = tile["buckets"].to_pylist()
    members = _members_by_bucket(buckets)
    component_ids = tile["component_id"].to_numpy().copy()
    edges = []
    shared_counts = _count_shared_shingles(encoded, sizes, component_ids)
    unvisited = np.ones(len(sets), bool)
    in_hub = np.zeros(len(encoded.dictionary), bool)
    for hub in np.flatnonzero(~tile["inside"].to_numpy()):
        unvisited[hub] = False
        shares_bucket = (
            np.bincount(
                np.concatenate([members[bucket] for bucket in buckets[hub]]),
                minlength=len(sets),
            )
            > 0
        )
        can_match = minhash.alike(
            np.minimum(shared_counts, shared_counts[hub]), sizes, sizes[hub]
        )
        spokes = np.flatnonzero(
            shares_bucket
            & can_match
            & unvisited
            & (component_ids != component_ids[hub])
        )
        if not len(spokes):
            continue
        in_hub[sets[hub]] = True
        hits = in_hub.take(np.concatenate([sets[spoke] for spoke in spokes.tolist()]))
        in_hub[sets[hub]] = False
        overlaps = np.add.reduceat(
            hits, np.cumsum(sizes[spokes]) - sizes[spokes], dtype=np.int64
        )
        matched_components = np.unique(
            component_ids[spokes[minhash.alike(overlaps, sizes[spokes], sizes[hub])]]
        )
        edges += [(other, component_ids[hub]) for other in matched_components]
        component_ids[np.isin(component_ids, matched_components)] = component_ids[hub]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _count_shared_shingles(
    shingles: pa.DictionaryArray, sizes: np.ndarray, component_ids: np.ndarray
) -> np.ndarray:
    """Count each node's shingles that also occur in another component, an upper bound on the overlap of any new edge."""
    codes = shingles.indices.to_numpy()
    shingle_components = np.repeat(component_ids, sizes)
    component_by_code = np.zeros(len(shingles.dictionary), np.int64)
    is_shared = np.zeros(len(shingles.dictionary), bool)
    component_by_code[codes] = shingle_components
    is_shared[codes[shingle_components != component_by_code[codes]]] = True
    return np.add.reduceat(is_shared[codes], np.cumsum(sizes) - sizes, dtype=np.int64)


def _members_by_bucket(buckets: list[list[int]]) -> dict[int, np.ndarray]:
    members = defaultdict(list)
    for node, node_buckets in enumerate(buckets):
        for bucket in node_buckets:
            members[bucket].append(node)
    return {bucket: np.array(nodes) for bucket, nodes in members.items()}
