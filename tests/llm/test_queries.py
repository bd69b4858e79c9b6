"""Test the built-in report queries against the sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazecast.llm import queries, queries_sql
from hazecast.llm.tokenization import load_tokenizer, tokenizer_path
from tests.llm import test_pii
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.REMOVE_REPEATED_PASSAGES,
    queries.exact_dedup: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.jaccard_join: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_sql(folder, REFERENCE_SQL[query]))


def test_quality_filter_agrees_with_labels(spark, folder):
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")

    labelled_rows = (
        queries.quality_rules(spark, folder)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
        .collect()
    )

    assert np.mean([row.kept for row in labelled_rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in labelled_rows if not row.quality]) < 0.05


def test_held_out_log_likelihood_is_higher_for_high_quality_text(spark, folder):
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")

    scored_rows = (
        queries.lattice_likelihood(spark, folder)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )

    low_quality_score, high_quality_score = (
        np.mean(
            [row.score / row.n_tokens for row in scored_rows if row.quality == label]
        )
        for label in (0, 1)
    )
    assert low_quality_score < high_quality_score < 0


def test_certain_spans_match_brute_force_and_all_spans_contain_digit_or_at_sign(
    spark, folder, texts
):
    rows = queries.personal_data(spark, folder).collect()

    for row in rows:
        spans = test_pii.brute_force(texts[row.doc_id])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        assert row[1:6] == (
            *(
                sum(span[0] == pii_type for span in spans)
                for pii_type in test_pii.REFERENCE_PATTERNS
            ),
            digest,
        )
    rows_with_pii = [row for row in rows if row.spans]
    assert {row.doc_id for row in rows_with_pii if row.n_email} == {
        doc_id for doc_id, text in texts.items() if "@" in text
    }
    for row in rows_with_pii:
        for pii_type, start, end in (span.split(":") for span in row.spans.split(",")):
            assert any(
                char in "0123456789@"
                for char in texts[row.doc_id][int(start) : int(end)]
            ), pii_type


def test_token_counts_match_tokenizer(spark, folder, texts):
    tokenizer = load_tokenizer(tokenizer_path(queries.COUNTING_TOKENIZER))
    expected_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }

    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, folder).collect()
    }

    assert actual == {
        doc_id: (count, count > 2048) for doc_id, count in expected_counts.items()
    }


def test_sequence_packing_preserves_token_ids_with_minimal_padding(
    spark, folder, texts, byte_tokenizer
):
    token_ids = {
        doc_id: np.array([*byte_tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    total_tokens = sum(map(len, token_ids.values()))

    pieces = queries.sequence_packing(spark, folder).collect()

    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        == row.ids_crc32
        for row in pieces
    )
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) <= total_tokens // 2048 + 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_source_mixing_meets_targets_within_tolerance(spark, data_root, scale):
    plan_df = queries.source_mixing(spark, f"{data_root}/{scale}")

    sources = plan_df.groupBy("source_size", "target").sum("taken").collect()
    assert [sampled_size for _, _, sampled_size in sources] == pytest.approx(
        [source.target for source in sources], rel=0.1
    )
    assert sum(source.target for source in sources) == pytest.approx(
        sum(source.source_size for source in sources)
    )
