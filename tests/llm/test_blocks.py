"""Tests for the shared utilities: size-bounded blocks, balanced buckets and temporary storage."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hazecast.llm.blocks import DocumentBlocks, ShuffledRequests, make_sum_combiner
from hazecast.llm.frames import (
    frees_its_steps,
    select_ids_and_texts,
    stored,
    temporary_folder,
)
from hazecast.llm.words import ROW_OVERHEAD_BYTES, split_batches, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    words_of,
)


def test_split_batches_preserves_rows_and_exceeds_limit_by_at_most_one_row():
    texts = [
        "x" * random.Random(seed).choice([0, 10, 700, 9000]) for seed in range(300)
    ]

    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 5000)
    ]

    assert sum(batches, []) == texts
    assert all(
        sum(len(text) + ROW_OVERHEAD_BYTES for text in batch[:-1]) <= 5000
        for batch in batches
    )


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]

    words = split_words(pa.array(texts))

    rejoined = words.joined(np.arange(len(words.ids)), words.counts).to_pylist()
    assert rejoined == [" ".join(words_of(text)) for text in texts]


def request_word_counts(
    spark, num_docs: int
) -> tuple[DocumentBlocks, ShuffledRequests]:
    docs = documents(
        spark,
        numbered(
            [
                generate_text(random.Random(seed), 100) + " hot" * 100
                for seed in range(num_docs)
            ]
        ),
    )

    def count_words(block) -> tuple:
        hashes, counts = np.unique(
            split_words(block["text"]).hashes(), return_counts=True
        )
        return hashes, {"word": hashes.view(np.int64), "uses": counts.astype(np.int16)}

    blocks = DocumentBlocks(select_ids_and_texts(docs), "text string")
    return blocks, blocks.ask(
        ["text"], count_words, "word long, uses short", make_sum_combiner("uses")
    )


def test_hot_key_does_not_skew_buckets(spark, in_many_parts):
    final_stage_df = request_word_counts(spark, 100)[1].hops[-1]

    bucket_sizes = [
        size
        for _, size in final_stage_df.selectExpr("bucket", "size(word) AS n")
        .groupBy("bucket")
        .sum("n")
        .collect()
    ]
    assert len(bucket_sizes) >= 8 and max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


def test_shuffle_rows_scale_linearly_and_rows_per_bucket_stay_bounded(
    spark, in_many_parts
):
    def get_max_stage_and_bucket_rows(requests: ShuffledRequests) -> np.ndarray:
        row_counts = [
            [count for _, count in stage_df.groupBy("bucket").count().collect()]
            for stage_df in requests.hops
        ]
        return np.array([max(map(sum, row_counts)), max(map(max, row_counts))])

    (_, small_requests), (blocks, large_requests) = request_word_counts(
        spark, 80
    ), request_word_counts(spark, 720)
    totals_df = large_requests.answer(
        lambda batch: {"uses": pa.repeat(batch["uses"].sum(), len(batch["word"]))},
        "uses long",
    )

    stage_growth, bucket_growth = get_max_stage_and_bucket_rows(
        large_requests
    ) / get_max_stage_and_bucket_rows(small_requests)
    assert (
        (len(small_requests.hops), len(large_requests.hops)) == (2, 4)
        and stage_growth <= 9
        and bucket_growth < 1.5
    )
    hot_key_df = (
        totals_df.groupBy("block")
        .agg(F.max(F.array_max("uses")).alias("uses"))
        .filter("uses >= 72000")
    )
    assert hot_key_df.count() == blocks.rows.count()


def test_materializing_preserves_session_config_and_temp_dir_is_deleted(spark):
    original_conf = spark.conf.getAll

    with temporary_folder(spark) as temp_dir:
        assert stored(spark.range(5), temp_dir).count() == 5

    assert spark.conf.getAll == original_conf
    assert (
        temp_dir.startswith(spark.sparkContext.getCheckpointDir())
        and not Path(urlparse(temp_dir).path).exists()
    )


def test_operator_deletes_intermediates_but_keeps_input_and_result(spark):
    intermediate_dfs = []

    @frees_its_steps
    def double_ids(df, times: int):
        intermediate_dfs.append(stored(df.selectExpr("2 * id AS id")))
        return (
            double_ids(intermediate_dfs[-1], times - 1)
            if times > 1
            else intermediate_dfs[-1]
        )

    input_df = stored(spark.range(3))
    result_df = double_ids(input_df, times=2)

    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
    on_disk = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (input_df, *intermediate_dfs, result_df)
    ]
    assert on_disk == [True, False, False, True]
