"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hazecast.llm import rollup
from hazecast.llm.queries import trie_report
from hazecast.llm.trie import build_trie, with_end_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_null_safe
from tests.support import make_df

TURN_SCHEMA = (
    "conv_id long, turn long, role string, text string, depth string, node string"
)
OUTPUT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def brute_force(conversations: dict[int | None, list[tuple]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            conv_ids_by_node[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    non_null_ids = {
        node: sorted(set(conv_ids) - {None})
        for node, conv_ids in conv_ids_by_node.items()
    }
    child_totals, result = defaultdict(list), []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        n_leaves = sum(child[0] for child in child_totals[node]) or 1
        saved_tokens = sum(child[1] for child in child_totals[node]) + (
            len(conv_ids_by_node[node]) - 1
        ) * len(node[-1][1] if node else "")
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in non_null_ids[node]
            if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = min(non_null_ids[node[:-1]], default=None) if node else None
        counts = (
            len(conv_ids_by_node[node]),
            len(child_totals[node]),
            n_leaves,
            saved_tokens,
        )
        result.append(
            (
                min(non_null_ids[node], default=None),
                len(node),
                parent_conv_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()),
            )
        )
        child_totals[node[:-1]].append((n_leaves, saved_tokens))
    return sort_null_safe((*row[:-1], row[-1].hexdigest()) for row in result)


def make_turns_df(spark, conversations: dict[int | None, list[tuple]]):
    rows = [
        {"conv_id": conv_id, "turn": 10 * turn - 25, "role": role, "text": text}
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    return documents(spark, rows, TURN_SCHEMA)


def generate_branching_conversations(
    count: int, max_branch_length: int
) -> dict[int, list[tuple]]:
    """Generate conversations that each extend a random prefix of an earlier conversation."""
    rng, conversations = random.Random(0), [[]]
    for _ in range(count):
        parent = rng.choice(conversations)
        new_turns = [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "🙂é"]))
            for _ in range(max_branch_length)
        ]
        conversations.append(
            parent[: rng.randint(len(parent) // 2, len(parent))]
            + new_turns[: rng.randint(0, len(new_turns))]
        )
    return dict(zip(rng.sample(range(-9000, 90_000), count + 1), conversations))


@pytest.mark.parametrize("band_height", [3, 1000])
def test_matches_brute_force_for_any_band_height(spark, band_height):
    conversations = generate_branching_conversations(80, 7)
    conv_ids_df = make_df(
        spark, "conv_id long", [{"conv_id": conv_id} for conv_id in conversations]
    )

    trie = build_trie(
        make_turns_df(spark, conversations), conv_ids_df, band_height=band_height
    )

    assert sort_null_safe(
        with_end_digests(trie).select(*OUTPUT_COLUMNS)
    ) == brute_force(conversations)
    depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert dict(depths_df.collect()) == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_handles_long_conversation_duplicates_and_edge_cases_in_few_iterations(
    spark, in_many_parts
):
    long_conv = [("user", f"turn {turn % 3}") for turn in range(500)]
    conversations = {
        5: long_conv,
        3: long_conv[:448] + [("user", "other")],
        4: long_conv[:64],
        None: long_conv[:2] + [(None, None)],
    }
    conversations |= {conv_id: long_conv[:2] for conv_id in range(-20_000, 20_000, 97)}
    conversations |= {
        6: [("a", text) for text in EDGE_CASE_TEXTS],
        7: [("a", text or "") for text in EDGE_CASE_TEXTS],
    }
    conversations |= {
        8: [("a:b", "c")],
        9: [("a", "b:c")],
        10: [long_conv[1], long_conv[0]],
        11: [("a", "x" * 2_000_000)],
    }

    with mock.patch.object(
        rollup, "subtree_totals", wraps=rollup.subtree_totals
    ) as subtree_totals_spy:
        report_df = trie_report(make_turns_df(spark, conversations))

    assert (
        sort_null_safe(report_df) == brute_force(conversations)
        and subtree_totals_spy.call_count == 2
    )
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 7 + ["string"]


def test_sorts_null_turn_numbers_first_and_keeps_ties(spark):
    shared_prefix = "the same long opening " * 9
    turns = [
        (None, "z", "first"),
        (-1, "assistant", "c"),
        *[(-1, "user", shared_prefix + suffix) for suffix in "aab"],
    ]
    tied_rows = [
        {"conv_id": 1, "turn": turn, "role": role, "text": text}
        for turn, role, text in reversed(turns)
    ]
    sequential_rows = [
        {"conv_id": 2, "turn": turn, "role": role, "text": text}
        for turn, (_, role, text) in enumerate(turns)
    ]

    trie = build_trie(
        documents(spark, tied_rows + sequential_rows, TURN_SCHEMA), size=F.lit(1)
    )

    assert sort_null_safe(trie.nodes.select("depth", "n_convs", "saved_tokens")) == [
        (depth, 2, min(6 - depth, 5)) for depth in range(6)
    ]


@pytest.mark.parametrize("conversations", [{}, {4: [], 12: []}])
def test_handles_empty_turns_table(spark, conversations):
    conv_ids_df = make_df(
        spark, "conv_id long", [{"conv_id": conv_id} for conv_id in conversations]
    )

    assert sort_null_safe(
        trie_report(make_turns_df(spark, {}), conv_ids_df)
    ) == brute_force(conversations)
