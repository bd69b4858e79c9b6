import hashlib
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazecast.llm import byte_repeats
from hazecast.llm.byte_repeats import remove_repeated_bytes
from hazecast.llm.minimizers import MinimizerScanner
from hazecast.llm.queries import suffix_array_dedup
from hazecast.llm.suffix_array import SuffixArray
from hazecast.llm.words import counts_to_offsets
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    get_ids_and_texts,
    numbered,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
)

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"ab", b"\0", b"\0" * 9, b"\xff", b"abaababa" * 3]
)
REPETITIVE_BYTES = st.lists(BYTE_FRAGMENTS, max_size=40).map(b"".join)


def brute_force(rows: list[dict], length: int) -> list[tuple]:
    texts = [(doc_id, text.encode()) for doc_id, text in get_ids_and_texts(rows)]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        result.append(
            (doc_id, len(text), len(text) - len(retained_bytes), spans, retained_bytes)
        )
    return sort_null_safe(result)


def run(spark, rows: list[dict], **options) -> list[tuple]:
    result = remove_repeated_bytes(documents(spark, rows), **options).collect()
    assert all(row.text == row.kept.decode(errors="replace") for row in result)
    return sort_null_safe(
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )


@given(REPETITIVE_BYTES, st.integers(1, 60), st.sampled_from([1, 7, 1000]))
def test_suffix_array_sorts_to_depth_and_finds_repeats(text, depth, batch_size):
    suffix_array = SuffixArray(np.frombuffer(text, np.uint8), depth, batch_size)

    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array.order
    ]
    assert sorted(suffix_array.order) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    repeats = suffix_array.repeats(
        np.arange(len(text)) < len(windows), np.ones(len(text))
    )
    assert repeats.tolist() == [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]


def test_sorted_buckets_reduce_refinement_steps_for_later_buckets():
    data = np.tile(np.random.default_rng(0).integers(0, 256, 20_000, np.uint8), 2)

    with mock.patch.object(
        SuffixArray, "_refine", autospec=True, side_effect=SuffixArray._refine
    ) as refine_spy:
        SuffixArray(data, 400, suffixes_at_once=500)

    # Without bucket pointer updates, every suffix would need 49 refinement steps of 8 bytes each.
    assert sum(len(call.args[1]) for call in refine_spy.call_args_list) < 6 * len(data)


@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(1, 12), st.integers(0, 12))
def test_segments_cover_each_window_once_and_equal_windows_share_bucket(
    texts, gram_size, extra_bytes
):
    length = gram_size + extra_bytes
    data = np.frombuffer(b"".join(texts), np.uint8)

    batches = MinimizerScanner(length, gram_size).stretches(
        data, counts_to_offsets(np.array(list(map(len, texts)), int))
    )

    hits_by_bucket = Counter()
    positions = []
    buckets_by_window = {}
    for text_idx, start, num_windows, bucket, segment_hits in (
        segment for batch in batches for segment in zip(*batch)
    ):
        assert num_windows <= 2 * (extra_bytes + 1)
        hits_by_bucket[bucket] += segment_hits
        for offset in range(start, start + num_windows):
            positions.append((text_idx, offset))
            buckets_by_window.setdefault(
                texts[text_idx][offset : offset + length], []
            ).append(bucket)
    assert positions == [
        (text_idx, offset)
        for text_idx in range(len(texts))
        for offset in range(len(texts[text_idx]) - length + 1)
    ]
    assert all(
        len(set(buckets)) == 1 and hits_by_bucket[buckets[0]] >= min(len(buckets), 2)
        for buckets in buckets_by_window.values()
    )


def test_removes_all_400_byte_repeats_and_keeps_399_byte_repeats(spark):
    passage, short_passage, split_passage = (
        random.Random(seed).randbytes(200).hex() for seed in range(3)
    )
    texts = [
        f"<{passage}>",
        f"é{passage}{passage}",
        f"({short_passage[1:]})",
        short_passage[1:],
        split_passage,
        split_passage[:200],
        split_passage[200:],
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]

    result = (
        remove_repeated_bytes(documents(spark, rows).orderBy("doc_id").coalesce(1))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in result] == ["<>", "é", *texts[2:]]
    assert [list(map(tuple, row.removed)) for row in result[:3]] == [
        [(1, 401)],
        [(2, 802)],
        [],
    ]


def test_duplicates_near_duplicates_overlaps_and_long_texts_match_brute_force(
    spark, in_many_parts
):
    rng = random.Random(0)
    passage = generate_text(rng, 90)
    original = " ".join(generate_text(rng, 400).split())
    long_text = generate_text(rng, 25_000)
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, 40)}"
        for _ in range(20)
    ]
    texts += [
        *texts[:5],
        *(make_near_duplicate(rng, original, 3) for _ in range(20)),
        f"é{passage}ü",
        f"©{passage}é",
    ]
    texts += [
        long_text,
        long_text[70_000:71_000],
        "z" * 400,
        "y" * 401,
        "w" * 100_000,
        generate_text(rng, 30) * 4,
    ]
    rows = make_rows_with_edge_cases(texts)

    assert run(spark, rows) == brute_force(rows, 400)


def test_frequent_passages_are_split_into_single_windows(spark):
    rng = random.Random(1)
    passages = [generate_text(rng, 100)] * 150 + [
        "tick tock " * rng.randrange(30, 300) for _ in range(50)
    ]
    rows = numbered(
        [
            rng.randbytes(30).hex() + passage + rng.randbytes(30).hex()
            for passage in passages
        ]
    )

    with mock.patch.object(
        byte_repeats, "_shared_stretches", wraps=byte_repeats._shared_stretches
    ) as spy:
        result = run(spark, rows, group_bytes=3000)

    assert result == brute_force(rows, 400)
    assert [call.args[2] for call in spy.call_args_list] == [100, 385, 400]


@pytest.mark.parametrize("length", [1, 11])
def test_short_strings_over_two_letter_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = make_rows_with_edge_cases(
        ["".join(rng.choices("aé", k=rng.randrange(25))) for _ in range(25)]
    )

    assert run(spark, rows, min_bytes=length) == brute_force(rows, length)


@pytest.mark.parametrize("rows", [[], [{}, {"doc_id": 1, "text": "too short"}]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert run(spark, rows) == brute_force(rows, 400)


def test_suffix_array_dedup_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"

    result_df = suffix_array_dedup(spark, data_dir)

    expected = brute_force(
        pq.read_table(f"{data_dir}/documents.parquet").to_pylist(), 400
    )
    expected_report = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert sort_null_safe(result_df) == sort_null_safe(expected_report) and any(
        row[2] for row in expected
    )
