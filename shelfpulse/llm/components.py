"""Connected components of a graph of any size, shape and degree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from shelfpulse.operators.skew import max_group_rows, salted_join
from shelfpulse.session import checkpoint, temporary_checkpoints

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the `(node, root)` edges to the smallest node in its component. Roots have no row.

    Edges are repartitioned evenly, with at most `max_group_rows` per partition, and each task compresses the
    paths within its partition. Components that span partitions are merged by large-star and small-star steps
    (Kiveris et al., 2014), which never increase the edge count and need a logarithmic number of iterations.
    """
    spark = edges.sparkSession
    with temporary_checkpoints() as retain:
        while True:
            edges = checkpoint(_orient_edges(edges))
            num_partitions = edges.count() // max_group_rows(spark) + 1
            edges = checkpoint(
                edges.repartition(num_partitions).mapInArrow(
                    _contract_partition, EDGE_SCHEMA
                )
            )
            if _is_star_forest(edges):
                return retain(edges)
            edges = _small_star(checkpoint(_large_star(edges)))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.where("node != root").select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(points) AND count(*) > 1 AS astray"))
        .where("astray")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the minimum of that root and its neighbours."""
    joined = salted_join(
        edges,
        [_min_neighbours(edges).withColumnRenamed("node", "root")],
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    joined = salted_join(edges, [_min_neighbours(edges)], ["node"])
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parents = np.arange(len(nodes))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(parents, parents[endpoints].max(0), parents[endpoints].min(0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    roots = nodes[parents]
    yield pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
