"""Connected components of one sparse graph per group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf
from shelfpulse.operators.groups import Groups
from shelfpulse.session import checkpoint

# Number of adjacent blocks merged at each level.
_FAN_IN = 64


def find_connected_components(
    links: DataFrame, graphs: Groups, locality_key: str
) -> DataFrame:
    """Return `(node, root)` for the integer edge list `(a, b)`, where `root` is the lowest node ID in the component.

    Nodes must have low degree. Each graph is partitioned into blocks by `locality_key`; each block is
    contracted in one task, and only the edges between local components are passed to the next level.
    """
    indexed_links = graphs.with_position(links, "_place", [locality_key, "a", "b"])
    return _contract_blocks(
        with_columns(indexed_links, _block=graphs.block_of("_place")), graphs
    )


def _contract_blocks(links: DataFrame, graphs: Groups) -> DataFrame:
    packed_df = graphs.by("_block").aggregate(links, links="collect_list(struct(a, b))")
    local_roots = apply_numpy_udf(
        _roots, "array<struct<node: bigint, root: bigint>>", "links"
    )
    local_components = packed_df.select(*graphs.keys, "_block", inline(local_roots))
    local_components = checkpoint(
        with_columns(local_components, piece=f"min(root) {graphs.by('node').over()}")
    )
    nodes = local_components.selectExpr(*graphs.keys, "node", "piece").distinct()
    cross_block_links = local_components.where("root != piece")
    if cross_block_links.isEmpty():
        return nodes.withColumnRenamed("piece", "root")
    cross_block_links = cross_block_links.selectExpr(
        *graphs.keys, f"_block div {_FAN_IN} AS _block", "root AS a", "piece AS b"
    ).distinct()
    roots = _contract_blocks(cross_block_links, graphs).withColumnRenamed(
        "node", "piece"
    )
    joined_df = graphs.by("piece").attach(nodes, roots, "left")
    return joined_df.selectExpr(*graphs.keys, "node", "coalesce(root, piece) AS root")


def _roots(links):
    nodes, endpoints = np.unique([links.a, links.b], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(parent, parent[endpoints].max(0), parent[endpoints].min(0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return list(zip(nodes.tolist(), nodes[parent].tolist()))
