"""Connected components of a graph whose nodes are long integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rackrank.operators.partitioning import join_dimension
from rackrank.session import Setting
from rackrank.sources.scratch import IterationCheckpointer, materialize

# A graph with at most this many edges (16 bytes each) is processed in a single task.
EDGES_PER_TASK = Setting("spark.rackrank.edgesPerTask", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in the two-column ``edges``.

    The root is the smallest node in its component. Alternating the large-star and small-star steps
    of Kiveris et al. (2014) turns each component into a star, in a number of iterations that is
    polylogarithmic in its size. Each step is a per-node minimum and a join, so even a node with a
    third of all edges is pre-aggregated and split like any hot key. Only the latest iteration is
    kept in scratch storage.
    """
    checkpointer = IterationCheckpointer()
    max_local_edges = EDGES_PER_TASK.get(edges.sparkSession)
    with checkpointer.next_version():
        edges = materialize(_orient_edges(edges, *edges.columns))
    while edges.count() > max_local_edges:
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        with checkpointer.next_version():
            edges = materialize(_small_star(materialize(_large_star(edges))))
    return materialize(
        edges.coalesce(1).mapInArrow(_find_local_components, "node long, root long")
    )


def with_root(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add or replace ``output_col`` with the root of ``node_col``, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _orient_edges(edges: DataFrame, left: str, right: str) -> DataFrame:
    endpoints = greatest(left, right).alias("high"), least(left, right).alias("low")
    return edges.select(*endpoints).filter("high > low")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_dimension(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_dimension(edges, _find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()


def _find_local_components(batches):
    if not (batches := list(batches)):
        return
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
