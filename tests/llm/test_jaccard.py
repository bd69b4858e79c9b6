import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazecast.llm.components import connected_components
from hazecast.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    similar_pairs,
)
from hazecast.llm.signatures import parity_sketch, prefix_signatures
from hazecast.session import create_small_df
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    get_ids_and_texts,
    lower_ascii,
    null_last,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
    words_of,
)


def brute_force(rows: list[dict], similarity: SimilarityConfig) -> list[tuple]:
    ids = []
    shingle_sets = []
    shingle_size = similarity.shingle_words
    for doc_id, text in get_ids_and_texts(rows):
        words = words_of(lower_ascii(text))
        ids.append(doc_id)
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    clusters = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= similarity.percent * len(shingle_sets[left] | shingle_sets[right]):
            clusters = [
                clusters[left] if cluster == clusters[right] else cluster
                for cluster in clusters
            ]
    min_id_by_cluster = {
        cluster: min(
            (i for i, doc_cluster in zip(ids, clusters) if doc_cluster == cluster),
            key=null_last,
        )
        for cluster in clusters
    }
    return sort_null_safe(
        zip(ids, map(len, shingle_sets), map(min_id_by_cluster.get, clusters))
    )


def run(spark, rows: list[dict], similarity: SimilarityConfig) -> list[tuple]:
    return sort_null_safe(
        row[:3]
        for row in find_near_duplicates(documents(spark, rows), similarity).collect()
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90, (2, 16), tile_rows=8), SimilarityConfig(5, 80)],
)
def test_near_duplicate_clusters_and_chains_match_brute_force(
    spark, in_many_parts, similarity
):
    rng = random.Random(similarity.percent)
    base_text = generate_text(rng, 130)
    texts = [generate_text(rng, 90)]
    for _ in range(12):
        texts.append(make_near_duplicate(rng, texts[-1], 1))
    texts += [make_near_duplicate(rng, base_text, rng.randint(1, 5)) for _ in range(70)]
    texts += [
        texts[20],
        texts[20].upper(),
        generate_text(rng, 6000),
        "ONE TWO",
        "la la la la la la",
    ]
    rows = make_rows_with_edge_cases([*texts, make_near_duplicate(rng, texts[-3], 40)])

    assert run(spark, rows, similarity) == brute_force(rows, similarity)


def test_sets_of_only_frequent_tokens_match_brute_force(spark):
    rng = random.Random(0)
    rows = make_rows_with_edge_cases(
        [
            " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 12)))
            for _ in range(150)
        ]
    )
    similarity = SimilarityConfig(1, 75, (4, 32), tile_rows=16)

    assert run(spark, rows, similarity) == brute_force(rows, similarity)


def test_similarity_join_returns_all_distinct_set_pairs_and_each_duplicate_once(spark):
    rng = random.Random(1)
    token_sets = [
        frozenset(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(120)
    ]
    docs = documents(
        spark,
        [
            {"doc_id": doc_id, "text": " ".join(words)}
            for doc_id, words in enumerate(token_sets)
        ],
    )

    pairs_df = similar_pairs(docs, SimilarityConfig(1, 70, (4, 64), tile_rows=8))

    canonical_ids = sorted(map(token_sets.index, set(token_sets)))
    distinct_pairs = [
        (b, a, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in combinations(canonical_ids, 2)
    ]
    duplicate_pairs = [
        (doc_id, token_sets.index(words), 1.0)
        for doc_id, words in enumerate(token_sets)
        if doc_id not in canonical_ids
    ]
    assert sort_null_safe(pairs_df) == sort_null_safe(
        pair for pair in distinct_pairs + duplicate_pairs if pair[2] >= 0.7
    )


def test_threshold_is_inclusive_and_one_row_is_kept_per_cluster(spark):
    words = [f"w{i}" for i in range(12)]
    texts = {5: words, 2: words[:11], 8: words[2:], 9: []}
    rows = [
        {"doc_id": doc_id, "text": " ".join(text)} for doc_id, text in texts.items()
    ]
    docs = documents(spark, [*rows, rows[1], {"doc_id": 10}])

    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(3, 90))

    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 8, 9, 10]


@pytest.mark.parametrize("rows", [[], [{}]])
def test_handles_input_without_shingles(spark, rows):
    assert run(spark, rows, SimilarityConfig()) == brute_force(rows, SimilarityConfig())


@given(
    st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_signature_and_pass_filters(
    overlap, threshold_percent, split_fraction, seed
):
    rng = np.random.default_rng(seed)
    num_differing = overlap * 100 // threshold_percent - overlap
    tokens = rng.integers(-(2**63), 2**63, overlap + num_differing)
    levels = np.sort(rng.integers(1, 5, len(tokens)))[:: rng.choice([1, -1])]
    split_idx = overlap + round(split_fraction * num_differing)
    set_indices = [np.arange(split_idx), np.r_[:overlap, split_idx : len(tokens)]]
    set_indices = [
        indices[np.lexsort((tokens[indices], levels[indices]))]
        for indices in set_indices
    ]

    left, right = (
        prefix_signatures(tokens[indices], levels[indices], threshold_percent, (2, 4))
        for indices in set_indices
    )

    assert (
        max(
            min(left[signature], right[signature])
            for signature in left.keys() & right.keys()
        )
        >= overlap
    )
    sketch_xor = parity_sketch(tokens[set_indices[0]]) ^ parity_sketch(
        tokens[set_indices[1]]
    )
    assert np.bitwise_count(sketch_xor.view(np.uint64)).sum() <= num_differing


def test_frequent_tokens_are_indexed_only_in_combinations_with_linear_signature_count():
    tokens = np.sort(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))

    rare_signatures = prefix_signatures(tokens, np.full(len(tokens), 1), 90, (64, 4096))
    frequent_signatures = prefix_signatures(
        tokens, np.full(len(tokens), 20), 90, (64, 4096)
    )

    assert list(rare_signatures) == tokens[:2001].tolist()
    assert frequent_signatures.keys().isdisjoint(tokens.tolist()) and len(
        frequent_signatures
    ) < 6 * len(rare_signatures)


@pytest.mark.parametrize("edges_per_task", [40, 1000])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_task):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]

    component_by_node = dict(
        connected_components(
            create_small_df(spark, edges, "one long, other long"), edges_per_task
        ).collect()
    )

    assert component_by_node == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
