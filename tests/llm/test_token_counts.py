import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from hazecast.llm import tokenization
from hazecast.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from hazecast.llm.token_counts import PieceCounter, count_tokens
from hazecast.llm.tokenization import MemoizedFunction, load_tokenizer, tokenizer_path
from tests.llm.corpus import (
    documents,
    get_ids_and_texts,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
)

ROWS = make_rows_with_edge_cases(
    [
        generate_text(random.Random(length), length)
        for length in (*range(0, 400, 13), 20_000)
    ]
)
FRAGMENTS = (
    *"aB7.'é文 \n\t\r\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
)


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def tokenizer(request):
    return load_tokenizer(tokenizer_path(request.param))


@pytest.mark.parametrize("rows", [ROWS, [], [{}]], ids=["odd", "empty", "null"])
def test_counts_match_tokenizer(spark, in_many_parts, tokenizer, rows):
    counts_df = count_tokens(documents(spark, rows), tokenizer)

    assert sort_null_safe(counts_df) == sort_null_safe(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in get_ids_and_texts(rows)
    )


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_pre_token_counts_sum_to_total_for_mixed_whitespace_and_punctuation(
    tokenizer, texts
):
    counter = PieceCounter(tokenizer)

    pre_tokens = counter.split(pa.array(texts, pa.string()))

    totals = pre_tokens.total_per_text(
        counter.pieces(pre_tokens.vocabulary)[pre_tokens.ids]
    )
    assert totals.tolist() == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    tokenizer = load_tokenizer(tokenizer_path(COUNTING_TOKENIZER))
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")

    assert sort_null_safe(count_tokens(docs_df, tokenizer)) == [
        (1, 5, len(tokenizer.encode("a\ufffdb")))
    ]


@pytest.mark.parametrize(
    "splitter",
    [None, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)],
)
def test_rejects_tokenizer_whose_tokens_can_cross_word_boundaries(spark, splitter):
    unsupported_tokenizer = load_tokenizer(tokenizer_path(TRAINING_TOKENIZER))
    unsupported_tokenizer.pre_tokenizer = splitter

    with pytest.raises(ValueError, match="white space"):
        count_tokens(documents(spark, []), unsupported_tokenizer)


@pytest.mark.parametrize(
    ("memo_bytes", "computed"), [(1000, ["a", "b", "c"]), (0, ["a", "b", "c", "b"])]
)
def test_memoization_caches_within_size_limit_and_returns_correct_results(
    monkeypatch, memo_bytes, computed
):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", memo_bytes)
    cache = MemoizedFunction(pa.string())
    cache_misses = []

    def to_upper(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    assert cache.results(pa.array(["a", "b"]), to_upper).to_pylist() == ["A", "B"]
    assert cache.results(pa.array(["c", "b"]), to_upper).to_pylist() == ["C", "B"]
    assert cache_misses == computed
