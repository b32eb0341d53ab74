"""Connected components of a graph of any size and diameter.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star steps
alternate until every component is a star rooted at its minimum node. Each partition first runs a local union-find,
which removes most of the edges of a dense graph before any shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tickloom.operators.reuse import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each non-root node of a two-column edge list; leader is its component's minimum."""
    edge_list = edge_list.toDF("node", "leader")
    edges = materialize(edge_list.mapInPandas(_local_union_find, edge_list.schema))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _local_union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find over a partition's edges batch by batch. State is one row per node, regardless of edge count."""
    star_edges = None
    for batch in batches:
        endpoints, nodes = pd.factorize(
            pd.concat([star_edges, batch]).to_numpy().ravel(), sort=True
        )
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoints])[:, 0] != roots[:, 1]).any():
            np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
        star_edges = pd.DataFrame(
            {"node": nodes[non_roots], "leader": nodes[parent[non_roots]]}
        )
    if star_edges is not None:
        yield star_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "leader")).alias("role", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.min("role") == 0) & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("leader").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = edges.join(
        _min_parents(edges).withColumnRenamed("node", "leader"), "leader", "left"
    )
    return joined.select("node", coalesce("least", "leader").alias("leader"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    child = when(col("leader") == col("least"), col("node")).otherwise(col("leader"))
    return (
        edges.join(_min_parents(edges), "node")
        .select(child, "least")
        .toDF("node", "leader")
        .distinct()
    )
