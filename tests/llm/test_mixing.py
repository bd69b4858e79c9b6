import random
from collections import Counter
from itertools import accumulate
from operator import eq, lt

import pytest
from pyspark.sql import functions as F

from hazecast.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    documents,
    get_ids_and_texts,
    sort_null_safe,
    make_rows_with_edge_cases,
    words_of,
)


def make_sized_documents(sizes_by_source: dict[str | None, list[int]]) -> list[dict]:
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        {"doc_id": doc_id, "source": source, "text": "w " * size}
        for doc_id, (source, size) in enumerate(pairs)
    ]


def test_weights_cycle_in_code_point_order_and_capped_sources_redistribute_excess(
    spark,
):
    # Weights are 5, 2, 1, 5, 2. The first source hits its cap immediately; the second only after redistribution.
    rows = make_sized_documents(
        {"Z": [10], "a": [50], "b": [10] * 44, "é": [10] * 30, None: [10] * 20}
    )
    source_by_id = {row["doc_id"]: row["source"] for row in rows}

    plan = plan_mix(documents(spark, rows), MixConfig((5, 2, 1))).collect()

    assert {source_by_id[row.doc_id]: row.target for row in plan} == {
        "Z": 30,
        "a": 150,
        "b": 102.5,
        "é": 512.5,
        None: 205,
    }
    sampled_words = Counter(
        source_by_id[row.doc_id] for row in plan for _ in range(row.taken)
    )
    assert sampled_words == pytest.approx(
        {"Z": 30, "a": 150, "b": 102.5, "é": 512.5, None: 205}, abs=5
    )


def compute_inclusion_probabilities(
    sizes: list[int], target_words: float
) -> list[float]:
    """Return size-proportional inclusion probabilities, capped at 1, that sample ``target_words`` words in expectation."""
    low, high = 0.0, 1.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if sum(min(1, mid * size) * size for size in sizes) < target_words
            else (low, mid)
        )
    return [min(1, high * size) for size in sizes]


def compute_uniform_hashes(df, *columns: str) -> dict:
    return {
        key: hash_value % 2**64 / 2**64
        for key, hash_value in df.select(
            df[0], F.xxhash64(F.lit(0), *columns)
        ).collect()
    }


def test_each_size_class_matches_reference_pareto_sampling(spark, in_many_parts):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(3, 1.2)) + 1 for _ in range(400)]
    docs = documents(spark, make_sized_documents({"web": sizes, "unwanted": [7]}))
    uniform = compute_uniform_hashes(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("identity")),
        "identity",
    )
    rounding_offsets = compute_uniform_hashes(
        spark.range(20).selectExpr("int(id) AS bits", "'0web' AS source"),
        "source",
        "bits",
    )

    copies_by_id = dict(
        plan_mix(docs, MixConfig({"web": 1}, budget=1.6))
        .select("doc_id", "copies")
        .collect()
    )

    inclusion_probs = compute_inclusion_probabilities(
        sizes, 1.6 * (sum(sizes) + 7) - sum(sizes)
    )
    probs = {doc_id: prob for doc_id, prob in enumerate(inclusion_probs) if prob < 1}
    ranked_ids = sorted(
        probs, key=lambda i: uniform[i] / (1 - uniform[i]) / (probs[i] / (1 - probs[i]))
    )
    remaining_words, unsampled_ids = sum(probs[i] * sizes[i] for i in probs), set()
    for size_class in sorted({sizes[i].bit_length() for i in probs}, reverse=True):
        class_ids, smaller_ids = (
            [i for i in ranked_ids if compare(sizes[i].bit_length(), size_class)]
            for compare in (eq, lt)
        )
        scale = remaining_words / sum(
            probs[i] * sizes[i] for i in class_ids + smaller_ids
        )
        target_count, smaller_words = int(
            scale * sum(map(probs.get, class_ids)) + rounding_offsets[size_class]
        ), sum(sizes[i] for i in smaller_ids)
        residuals = [
            remaining_words - words
            for words in accumulate((sizes[i] for i in class_ids), initial=0)
        ]
        sample_size = min(
            range(len(residuals)),
            key=lambda n: (
                max(-residuals[n], residuals[n] - smaller_words, 0),
                abs(n - target_count),
            ),
        )
        remaining_words, unsampled_ids = residuals[sample_size], unsampled_ids | set(
            class_ids[sample_size:]
        )
    assert len(probs) < len(sizes) and abs(remaining_words) < 1
    assert copies_by_id == {
        doc_id: 1 if doc_id in unsampled_ids else 2 for doc_id in range(400)
    } | {400: 0}


def test_sampling_frequencies_match_inclusion_probabilities(spark):
    sizes = [4, 5, 7, 8, 11, 15, 16, 22, 31, 32, 45, 63] * 8
    num_sources = 400
    rows = make_sized_documents({f"source {i}": sizes for i in range(num_sources)})

    plan = plan_mix(documents(spark, rows), MixConfig((1,), budget=0.4)).toPandas()

    frequencies = plan.groupby("size").copies.mean().tolist()
    assert frequencies == pytest.approx(
        compute_inclusion_probabilities(sizes, 0.4 * sum(sizes))[:12], abs=0.025
    )
    abs_errors = (
        plan.groupby(plan.doc_id // len(sizes)).taken.sum() - plan.target[0]
    ).abs()
    assert abs_errors.max() < max(sizes) / 2 and abs_errors.mean() < min(sizes) / 2


def test_small_source_skips_document_that_would_exceed_target(spark):
    sizes = [2065, 665, 400, 250, 122, 60, 30]
    num_sources = 50
    rows = make_sized_documents({f"source {i}": sizes for i in range(num_sources)})

    plan = plan_mix(
        documents(spark, rows), MixConfig((1,), budget=1437 / sum(sizes))
    ).toPandas()

    assert (
        plan.groupby(plan.doc_id // len(sizes)).taken.sum().tolist()
        == [1437] * num_sources
    )


def test_skewed_mix_with_edge_cases_approximates_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    rows = make_rows_with_edge_cases(
        ["w " * int(rng.lognormvariate(3, 1)) for _ in range(1500)]
    )
    rows = [
        row | {"source": rng.choice(["hot", "hot", "hot", "b", "c", "", None])}
        for row in rows
    ]
    docs = documents(spark, rows)

    plan = plan_mix(docs, MixConfig((5, 2, 1))).collect()
    mixed_df = mix_documents(docs.repartition(7), MixConfig((5, 2, 1)))

    sizes = [(doc_id, len(words_of(text))) for doc_id, text in get_ids_and_texts(rows)]
    assert sort_null_safe(row[:2] for row in plan) == sort_null_safe(sizes)
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)
    for source_key in {(row.source_size, row.target) for row in plan}:
        sampled_words = sum(
            row.taken for row in plan if (row.source_size, row.target) == source_key
        )
        assert sampled_words == pytest.approx(source_key[1], 0.01)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([{}], [(None, 0, 0, 0.0, 0, 0)])]
)
def test_handles_input_without_words(spark, rows, expected):
    assert (
        sort_null_safe(plan_mix(documents(spark, rows), MixConfig((5, 2, 1))))
        == expected
    )
