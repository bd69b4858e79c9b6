import hashlib
import random
import re
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from hazecast.llm.exact_dedup import (
    DedupStream,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from hazecast.session import get_shared_dir
from hazecast.sources import folders
from tests.llm.corpus import (
    documents,
    get_ids_and_texts,
    null_last,
    numbered,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        get_ids_and_texts(rows), key=lambda row: null_last(row[0])
    ):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return sort_null_safe(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def write_documents(spark, rows: list[dict], path) -> str:
    documents(spark, rows).write.mode("append").parquet(str(path))
    return str(path)


def test_groups_match_brute_force_with_special_characters_in_path(
    spark, tmp_path, in_many_parts
):
    long_text = generate_text(random.Random(0), 30_000)
    texts = [
        "a b",
        "a\t\n b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        long_text,
        long_text + "!",
        long_text,
        *["hot"] * 40,
    ]
    rows = make_rows_with_edge_cases(texts)

    result_df = find_exact_duplicates(
        spark, write_documents(spark, rows, tmp_path / "new 100% + é")
    )

    assert sort_null_safe(result_df.drop("text_hash")) == brute_force(rows)


@pytest.mark.parametrize(
    "options",
    [{}, {"digest": lambda text: F.length(text).cast("string")}],
    ids=["sha", "weak"],
)
def test_state_survives_restarts_and_hash_collisions_lose_no_rows(
    spark, tmp_path, options
):
    rng = random.Random(0)
    rows = numbered(
        [rng.choice(["ab", "cd", "ef", "a b", "a  b", "xyz", "q"]) for _ in range(30)]
    )

    for batch in (rows[:2], rows[2:9], rows[9:]):
        stream = DedupStream(
            spark,
            write_documents(spark, batch, tmp_path / "landing"),
            str(tmp_path / "dedup"),
            **options,
        )
        query = stream.start()
        query.awaitTermination()

    assert sort_null_safe(stream.groups().select(*COLUMNS)) == sort_null_safe(
        row[:4] for row in brute_force(rows)
    )
    state_metrics = query.lastProgress.stateOperators[0]
    assert (
        state_metrics.numRowsRemoved == 0
        and "rocksdbGetCount" in state_metrics.customMetrics
    )


def test_retry_after_failed_commit_is_idempotent(spark, tmp_path):
    rows = numbered(["a", "b", "a"])
    stream = DedupStream(
        spark,
        write_documents(spark, rows, tmp_path / "landing"),
        str(tmp_path / "dedup"),
    )
    failing_commit = patch.object(
        folders, "publish_text", side_effect=OSError("stopped")
    )
    with failing_commit, pytest.raises(Exception, match="stopped"):
        stream.start().awaitTermination()

    stream.start().awaitTermination()

    assert sort_null_safe(stream.groups().drop("text_hash")) == brute_force(rows)


def test_each_text_is_hashed_once(spark, tmp_path):
    rows = numbered(["a", "b", "a", "c", "b"])
    hash_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counting_digest(text):
        hash_calls.add(1)
        return hashlib.sha256(text.encode()).hexdigest()

    stream = DedupStream(
        spark,
        write_documents(spark, rows, tmp_path / "landing"),
        str(tmp_path / "dedup"),
        counting_digest,
    )
    stream.start().awaitTermination()

    assert sort_null_safe(stream.groups().drop("text_hash")) == brute_force(rows)
    assert hash_calls.value == len(rows)


def test_batch_leaves_no_temp_files_in_shared_dir(spark, tmp_path):
    stream = DedupStream(
        spark,
        write_documents(spark, numbered(["a", "b", "a"]), tmp_path / "landing"),
        str(tmp_path / "dedup"),
    )
    entries_before = folders.list_names(spark, get_shared_dir(spark))

    stream.start().awaitTermination()

    assert set(folders.list_names(spark, get_shared_dir(spark))) <= set(entries_before)
    assert stream.decisions().count() == 3


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = make_rows_with_edge_cases(["a", "b", "c", "d", "a"])
    docs = documents(spark, rows)

    deduplicated_df = drop_exact_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert sort_null_safe(deduplicated_df.select("doc_id")) == sort_null_safe(
        row[:1] for row in brute_force(rows) if row[3]
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
