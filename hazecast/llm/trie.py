"""Prefix trie of conversations, used to find shared prefixes and the savings from training on each only once.

A node id is derived from the turns in its prefix. Each turn is hashed together with its depth, and the hashes are
accumulated as a running sum over the conversation. Unlike a hash chain, a running sum can be combined across slices
when a conversation is too large for a single task.
"""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import CheckpointFn, map_rows, stored, temporary_store
from hazecast.llm.rollup import subtree_totals
from hazecast.llm.turns import conversation_keys, apply_in_turn_order
from hazecast.operators.slices import Slices, row_count

# Turn hashes are summed in 32-bit lanes so that the sums cannot overflow a long.
_HASH_LANE_COLUMNS = ("lane_0", "lane_1", "lane_2", "lane_3")
# Ids that differ only in this many low bits are concatenated into one row.
_ID_RANGE_BITS = 12


class Trie(NamedTuple):
    """A conversation trie. ``nodes`` has one row per distinct prefix; ``ends`` maps each ``conv_id`` to its final ``node``.

    Each node has a 128-bit id ``node``, a ``parent`` and a ``depth`` in turns. ``n_convs`` counts the conversations
    that start with its prefix. ``conv_id`` is the smallest of their ids, so the first ``depth`` turns of that
    conversation reconstruct the prefix; ``parent_conv_id`` is the parent's ``conv_id``. ``size`` is the size of the
    prefix's last turn, and ``n_children`` is the number of child nodes. Two columns aggregate over the subtree,
    including the node itself: ``n_leaves`` counts the leaves and ``saved_tokens`` sums ``size * (n_convs - 1)``.
    """

    nodes: DataFrame
    ends: DataFrame


def _node_id(depth: Column, lanes: list[Column]) -> Column:
    return F.unhex(F.left(F.sha2(F.concat_ws(",", depth, *lanes), 256), F.lit(32)))


def _assign_turn_nodes(turns: DataFrame, slices: Slices) -> DataFrame:
    """Assign each turn the ``node`` for the conversation prefix that ends with that turn."""
    indexed_turns = slices.preceding(slices.assign(turns), above=row_count())
    digest = F.sha2(
        F.concat(F.col("digest"), F.col("above").cast("string").cast("binary")), 256
    )
    lane_columns = {
        lane: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i, lane in enumerate(_HASH_LANE_COLUMNS)
    }
    running_sums = {
        f"{lane}_above": row_count()._replace(value=F.col(lane))
        for lane in _HASH_LANE_COLUMNS
    }
    return slices.preceding(
        indexed_turns.withColumns(lane_columns), is_distributed=True, **running_sums
    ).select(
        "conv_id",
        "conversation",
        (F.col("above") + 1).alias("depth"),
        _node_id(
            F.col("above") + 1,
            [F.col(f"{lane}_above") + F.col(lane) for lane in _HASH_LANE_COLUMNS],
        ).alias("node"),
        _node_id(F.col("above"), list(map(F.col, running_sums))).alias("parent"),
        "size",
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Return each conversation's path through the trie, one row per node, including the root."""
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    )
    turn_nodes = apply_in_turn_order(
        turns,
        [digest.alias("digest"), size.cast("long").alias("size")],
        _assign_turn_nodes,
        nulls_first=True,
    )
    conv_keys = turns.select(*conversation_keys())
    if conversations is not None:
        conv_keys = conv_keys.union(conversations.select(*conversation_keys()))
    root_columns = {
        "depth": F.lit(0).cast("long"),
        "node": _node_id(F.lit(0), [F.lit(0)] * len(_HASH_LANE_COLUMNS)),
    }
    paths = turn_nodes.unionByName(
        conv_keys.distinct().withColumns(root_columns), allowMissingColumns=True
    )
    return paths.withColumnRenamed("conversation", "path")


def _build_nodes(
    paths: DataFrame, band_height: int, checkpoint: CheckpointFn
) -> DataFrame:
    aggregations = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    nodes = paths.groupBy(
        "node", "parent", "depth", F.zeroifnull("size").alias("size")
    ).agg(*aggregations)
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = checkpoint(
        nodes.join(child_counts, "node", "left").fillna({"n_children": 0})
    )
    node_metrics = nodes.select(
        "node",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    max_depth = nodes.select(F.zeroifnull(F.max("depth"))).first()[0]
    totals = subtree_totals(
        paths.select("path", "depth", "node", "parent"),
        node_metrics,
        max_depth,
        band_height,
        checkpoint,
    )
    parents = (
        nodes.filter("n_children > 0")
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    return nodes.join(parents, "parent", "left").join(totals, "node")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    band_height: int = 8,
) -> Trie:
    """Build a trie from turns (``conv_id``, ``turn``, ``role``, ``text``), merging prefixes with equal roles and texts.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root, which has depth 0
    and size 0. ``size`` is an expression over ``role`` and ``text`` that measures a turn, and defaults to the text
    length in code points. ``band_height`` (see ``rollup``) does not affect the result.

    A null role or text is treated as empty. Very long texts are hashed in full by the task that reads them. A null
    ``turn`` sorts first. Rows that tie on ``turn``, including duplicates, are all kept and ordered by role and text.
    Rows with a null ``conv_id`` form one conversation, and a node's ``conv_id`` is null only if no other conversation
    shares that node. Other columns are ignored. With no conversations the trie is empty and has no root.
    """
    if band_height < 2:
        raise ValueError("A band is at least two levels high.")
    with temporary_store(turns.sparkSession) as checkpoint:
        paths = checkpoint(
            _build_paths(
                turns, conversations, F.char_length("text") if size is None else size
            )
        )
        end_nodes = paths.groupBy("conv_id").agg(
            F.max_by("node", "depth").alias("node")
        )
        return Trie(
            stored(_build_nodes(paths, band_height, checkpoint)), stored(end_nodes)
        )


def _hash_id_lists(chunked: Iterator[list[dict]]) -> Iterator[dict]:
    for node, rows in groupby(chain.from_iterable(chunked), itemgetter("node")):
        digest = hashlib.sha256(next(rows)["text"].encode())
        for row in rows:
            digest.update(f",{row['text']}".encode())
        yield {"node": node, "ends_sha256": digest.hexdigest()}


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids that end at each node.

    Null ids are excluded. A node's ids are bucketed by range, so they can be sorted and concatenated in parallel.
    SHA-256 is sequential, so the resulting strings are then streamed through a single digest in small batches.
    """
    non_null_ends = trie.ends.filter(F.col("conv_id").isNotNull())
    id_list = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("text")
    id_ranges = non_null_ends.groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    ).agg(id_list)
    sorted_ranges = id_ranges.repartition("node").sortWithinPartitions("node", "range")
    digests = map_rows(sorted_ranges, _hash_id_lists, "node binary, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
