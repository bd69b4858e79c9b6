"""Subtree aggregation for trees of arbitrary depth, computed in fixed-height bands.

Exploding each node to all its ancestors is quadratic in path length, and aggregating level by level takes one round
per level. Instead, the tree is split at every ``height``-th level, whose nodes are the *band roots*, and each node is
exploded only to its ancestors within its band. The band roots, each carrying its band's sum, form a tree that is
``height`` times shallower and is aggregated recursively. Each band root then contributes its full subtree total to
the band above. This bounds the fan-out per node by ``height`` and makes the number of rounds logarithmic in the depth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import CheckpointFn


def _sum_by_receiver(
    nodes: DataFrame, target_node: Column, measures: list[str]
) -> DataFrame:
    """Sum ``measures`` by ``target_node``. Map-side aggregation keeps common ancestors from skewing the shuffle."""
    contributions = nodes.select(target_node.alias("node"), *measures)
    return contributions.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def subtree_totals(
    paths: DataFrame, own: DataFrame, deepest: int, height: int, store: CheckpointFn
) -> DataFrame:
    """Sum every measure column of ``own``, which has one row per ``node``, over each node's subtree.

    ``paths`` describes the tree as paths from the root, with columns ``path``, ``depth`` (0 to ``deepest``), ``node``
    and ``parent`` (null for the root). A node may appear in any number of paths.
    """
    measures = own.drop("node").columns
    band_window = Window.partitionBy("path", F.ceil(F.col("depth") / height)).orderBy(
        "depth"
    )
    # Ancestors are ordered from the nearest band root above the node down to its parent.
    paths = paths.withColumn("ancestors", F.collect_list("parent").over(band_window))
    nodes = own.join(paths.select("node", "depth", "ancestors").distinct(), "node")
    if deepest < height:
        return _sum_by_receiver(
            nodes, F.explode(F.array_append("ancestors", F.col("node"))), measures
        )

    nodes = store(nodes)
    is_band_root = F.col("depth") % height == 0
    ancestor_root = F.get("ancestors", 0)
    band_sums = _sum_by_receiver(
        nodes, F.when(is_band_root, F.col("node")).otherwise(ancestor_root), measures
    )
    root_paths = paths.filter(is_band_root).select(
        "path",
        F.expr(f"depth DIV {height}").alias("depth"),
        "node",
        ancestor_root.alias("parent"),
    )
    root_totals = subtree_totals(
        root_paths, band_sums, deepest // height, height, store
    )
    source_nodes = nodes.filter(~is_band_root).unionByName(
        nodes.filter(is_band_root).drop(*measures).join(root_totals, "node")
    )
    return _sum_by_receiver(
        source_nodes,
        F.explode(F.array_append(F.slice("ancestors", 2, height), F.col("node"))),
        measures,
    )
