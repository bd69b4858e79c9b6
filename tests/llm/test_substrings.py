import random
from os.path import commonprefix
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazecast.llm import substrings
from hazecast.llm.blocks import BLOCK_BYTES_SETTING
from hazecast.llm.substrings import remove_repeated_passages
from hazecast.llm.suffix_tree import SuffixTree
from hazecast.session import session_settings
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    get_ids_and_texts,
    null_last,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
    words_of,
)


def brute_force(rows: list[dict], width: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, words_of(text)) for doc_id, text in get_ids_and_texts(rows)
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: null_last(doc[0])):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + width]), null_last(doc_id)
            )
    result = []
    for doc_id, words in tokenized_docs:
        windows = (
            range(start, start + width) for start in range(len(words) - width + 1)
        )
        duplicate_windows = (
            window
            for window in windows
            if first_doc_by_ngram[tuple(words[pos] for pos in window)]
            < null_last(doc_id)
        )
        removed_positions = {pos for window in duplicate_windows for pos in window}
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                deduplicated_text,
                sorted(removed_positions),
            )
        )
    return sort_null_safe(result)


def run(spark, rows: list[dict], **options) -> list[tuple]:
    result_rows = remove_repeated_passages(documents(spark, rows), **options).collect()
    return sort_null_safe(
        (*row[:4], [pos for span in row.removed for pos in range(*span)])
        for row in result_rows
    )


def test_removes_13_word_repeat_from_later_document_and_keeps_12_word_repeat(spark):
    passage = [f"w{i}" for i in range(13)]
    words_by_id = {
        7: ["a", *passage, "b"],
        3: passage,
        9: passage[:12],
        1: ["again"] * 40,
    }
    rows = [
        {"doc_id": doc_id, "text": "\n ".join(words)}
        for doc_id, words in words_by_id.items()
    ]

    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }

    assert (
        results_by_id[7].text,
        [tuple(span) for span in results_by_id[7].removed],
    ) == ("a b", [(1, 14)])
    assert [results_by_id[doc_id].n_removed for doc_id in (1, 3, 9)] == [0, 0, 0]


def test_matches_brute_force_on_duplicates_near_duplicates_and_shared_passage(
    spark, in_many_parts
):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 150)
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, 40)}"
        for _ in range(30)
    ]
    texts += [
        *texts[:20],
        *(make_near_duplicate(rng, original, 3) for _ in range(30)),
        "la " * 50,
        generate_text(rng, 20_000),
    ]
    rows = make_rows_with_edge_cases([*texts, make_near_duplicate(rng, texts[-1], 50)])

    assert run(spark, rows, group_bytes=3000) == brute_force(rows, 13)


@pytest.mark.parametrize(
    "block_bytes", [1, 10_000], ids=["in four blocks", "in one block"]
)
def test_detects_repeat_after_words_with_partial_hash_collision(spark, block_bytes):
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [
        {"doc_id": doc_id, "text": f"{('w18676', 'w34583')[doc_id // 2]} {passage}"}
        for doc_id in range(4)
    ]

    with session_settings(spark, {BLOCK_BYTES_SETTING: str(block_bytes)}):
        result_df = remove_repeated_passages(documents(spark, rows).coalesce(1))

    assert sort_null_safe(result_df.select("doc_id", "n_removed")) == [
        (0, 0),
        (1, 14),
        (2, 13),
        (3, 14),
    ]


def test_checkpoint_count_is_bounded_for_nested_prefixes(spark):
    words = words_of(generate_text(random.Random(0), 6000))
    rows = [
        {"doc_id": doc_id, "text": " ".join(words[: 100 * doc_id])}
        for doc_id in range(1, 61)
    ]

    with mock.patch.object(
        substrings, "stored", wraps=substrings.stored
    ) as checkpoint_spy:
        actual = run(spark, rows, group_bytes=40_000)

    assert actual == brute_force(rows, 13) and checkpoint_spy.call_count <= 10


@pytest.mark.parametrize("width", [1, 7])
def test_matches_brute_force_with_two_word_vocabulary_and_small_groups(spark, width):
    rng = random.Random(width)
    rows = make_rows_with_edge_cases(
        [" ".join(rng.choices(["a", "ab"], k=rng.randrange(25))) for _ in range(25)]
    )

    assert run(spark, rows, min_words=width, group_bytes=1500) == brute_force(
        rows, width
    )


@pytest.mark.parametrize("rows", [[], [{}], [{"doc_id": 1, "text": "too short"}]])
def test_handles_empty_null_and_short_input(spark, rows):
    assert run(spark, rows) == brute_force(rows, 13)


SUFFIXES = st.lists(st.sampled_from(["a", "ab", "é"]), min_size=1).map(tuple)


@given(st.dictionaries(SUFFIXES, st.integers(0, 5), min_size=1))
def test_suffix_tree_finds_longest_match_in_earlier_document(doc_id_by_suffix):
    words_by_encoded_suffix = {
        "".join(f"{word} " for word in words).encode(): words
        for words in doc_id_by_suffix
    }
    sorted_suffixes = [
        words_by_encoded_suffix[suffix] for suffix in sorted(words_by_encoded_suffix)
    ]

    match_lengths = SuffixTree(sorted(words_by_encoded_suffix)).longest_earlier_repeats(
        [doc_id_by_suffix[words] for words in sorted_suffixes]
    )

    assert match_lengths == [
        max(
            (
                len(commonprefix([words, other]))
                for other in doc_id_by_suffix
                if doc_id_by_suffix[other] < doc_id_by_suffix[words]
            ),
            default=0,
        )
        for words in sorted_suffixes
    ]
