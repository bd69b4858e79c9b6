import random
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from hazecast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from hazecast.llm.tokenization import ByteLevelEncoder
from tests.llm.corpus import (
    documents,
    get_ids_and_texts,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
)


def compute_min_bins(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    candidates = {
        tuple(sorted([*loads[:i], load + sizes[0], *loads[i + 1 :]]))
        for i, load in enumerate([*loads, 0])
    }
    return min(
        compute_min_bins(sizes[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=9),
    st.sampled_from([0, 20, 60, 10**6]),
)
def test_packing_is_valid_no_worse_than_best_fit_and_optimal_with_enough_steps(
    sizes, max_steps
):
    bins = pack(sizes, 30, max_steps)
    optimum = compute_min_bins(sorted(sizes, reverse=True), 30)

    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert (
        lower_bound(sizes, 30)
        <= optimum
        <= len(bins)
        <= len(best_fit_decreasing(sizes, 30))
    )
    assert max_steps < 10**6 or len(bins) == optimum


def test_bin_completion_beats_best_fit_decreasing_on_its_worst_case():
    sizes = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200

    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(pack(sizes, 100, 200 * len(sizes))),
    ) == (1100, 900)


def test_per_word_encoding_matches_full_text_encoding(byte_tokenizer):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u2003\u3000\u1680",
        "  ",
        "a",
        "é",
        "文",
        "1",
        ".",
        "'s",
        "'",
        "<|endoftext|>",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]

    token_ids, offsets = ByteLevelEncoder(byte_tokenizer).encode(pa.array(texts))

    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        byte_tokenizer.encode(text).ids for text in texts
    ]


def test_sequences_contain_each_piece_once_and_packing_is_deterministic(
    spark, byte_tokenizer
):
    rows = make_rows_with_edge_cases(
        [generate_text(random.Random(length), length) for length in range(60)]
        + [" a" * 63, " a" * 64]
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), byte_tokenizer, capacity=64, end_id=0
    )

    packed_df = pack_pieces(pieces_df, capacity=64, lot_size=100)

    expected = []
    for doc_id, text in get_ids_and_texts(rows):
        token_ids = np.array([*byte_tokenizer.encode(text).ids, 0], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            start = max(end - 64, 0)
            expected.append(
                (doc_id, piece, start, end - start, token_ids[start:end].tobytes())
            )
    assert sort_null_safe(packed_df.select(*pieces_df.columns)) == sort_null_safe(
        expected
    )
    pieces_by_sequence = defaultdict(list)
    for piece in packed_df.orderBy("offset").collect():
        pieces_by_sequence[piece.sequence_id].append(piece)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        assert (
            sequence.ids == b"".join(piece.ids for piece in sequence_pieces)
            and len(sequence.ids) <= 4 * 64
        )
        assert sequence.offsets == [
            0,
            *accumulate(piece.length for piece in sequence_pieces[:-1]),
        ]
    assert len(pieces_by_sequence) <= 1.05 * sum(piece[3] for piece in expected) / 64
    assert sort_null_safe(
        pack_pieces(pieces_df.repartition(5), capacity=64, lot_size=100)
    ) == sort_null_safe(packed_df)


def test_duplicate_rows_are_distributed_evenly_across_packing_groups(spark):
    pieces_df = spark.range(1003).selectExpr(
        "CAST(NULL AS long) AS doc_id", "2L AS length"
    )

    packed_rows = pack_pieces(pieces_df, capacity=6, lot_size=100).collect()

    assert (
        len({(piece.sequence_id, piece.offset) for piece in packed_rows})
        == len(packed_rows)
        == 1003
    )
    assert (
        sorted(Counter(piece.sequence_id >> 32 for piece in packed_rows).values())
        == [91] * 9 + [92] * 2
    )


def test_preserves_columns_with_conflicting_names(spark):
    pieces_df = documents(spark, [{"length": 3}] * 4, "length long")

    packed_df = pack_pieces(pieces_df, capacity=6)

    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert sorted(row.offset for row in packed_df.collect()) == [0, 0, 3, 3]


def test_handles_empty_input_and_null_row(spark, byte_tokenizer):
    def tokenize_and_pack(rows: list[dict]) -> list[tuple]:
        return sort_null_safe(
            pack_pieces(
                tokenize_into_pieces(documents(spark, rows), byte_tokenizer, 8, 0), 8
            )
        )

    assert tokenize_and_pack([]) == []
    assert tokenize_and_pack([{}]) == [(None, 0, 0, 1, bytes(4), 0, 0)]
