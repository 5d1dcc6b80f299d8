"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from msgflow.llm.tasks import Batches, map_partitions
from msgflow.operators.joins import join_spread, with_group_aggregates
from msgflow.sources.paths import stored

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one ``EDGE_SCHEMA`` edge from each non-root node to its component's smallest node."""
    nodes, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = codes.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def connected_components(
    edges: DataFrame, checkpoint_dir: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with ``root < node``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every component is a star, which takes a
    polylogarithmic number of iterations. Between iterations each task contracts its local edges.
    Every iteration is materialized under ``checkpoint_dir``, which must not be deleted until the
    result has been consumed.
    """
    edges = stored(edges, checkpoint_dir)
    while True:
        edges = stored(_contract_edges(edges, edges_per_task), checkpoint_dir)
        if _is_star_forest(edges):
            return edges
        edges = stored(
            _small_star(stored(_large_star(edges), checkpoint_dir)), checkpoint_dir
        )


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= edges_per_task:
                yield _star_edges_from_batches(buffered)
                buffered = []
        if buffered:
            yield _star_edges_from_batches(buffered)

    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    return map_partitions(
        edges.coalesce(num_partitions), contract_partition, EDGE_SCHEMA
    )


def _star_edges_from_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return build_star_edges(
        *(column.to_numpy() for column in pa.concat_batches(batches).columns)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.where((col("is_leaf") == 1) & (col("n") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
    joined = join_spread(edges, min_neighbours, ["root"], spread=["node"], how="left")
    return joined.select("node", coalesce("above", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], [F.min("root").alias("smallest")], spread=["root"]
    )
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return edges_with_min.select(
        node.alias("node"), col("smallest").alias("root")
    ).distinct()
