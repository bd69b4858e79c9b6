"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step uses a partial aggregation and a join instead of collecting adjacency lists, so high-degree nodes stay
distributed. Before each pair of steps, every task contracts a bounded number of edges in memory, which eliminates most
iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import stored

_EDGE_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with a star forest that has the same connected components."""
    edges = pa.Table.from_batches(batches, _EDGE_SCHEMA)
    nodes, endpoints = np.unique(
        [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch([nodes[is_leaf], nodes[roots][is_leaf]], _EDGE_SCHEMA)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if that is smaller."""
    joined = edges.join(
        stored(_find_min_neighbours(edges)).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(stored(_find_min_neighbours(edges)), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    edges = stored(edge_list.toDF(*_EDGE_SCHEMA.names))
    while True:
        num_partitions = edges.count() // edges_per_task + 1
        edges = stored(
            edges.repartition(num_partitions).mapInArrow(
                _contract_edges, "high long, low long"
            )
        )
        if num_partitions > 1:
            edges = stored(_large_star(stored(_small_star(edges))).distinct())
        if num_partitions == 1 or _is_star_forest(edges):
            return edges.toDF("node", "root")
