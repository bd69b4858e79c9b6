import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.llm.lattice import Lattice, PieceTrie, build_lattices
from hazecast.llm.likelihood import END_TOKEN, load_vocabulary, score_documents
from hazecast.llm.queries import SCORING_VOCABULARY, lattice_likelihood
from hazecast.llm.tokenization import tokenizer_path
from tests.llm.corpus import (
    documents,
    get_ids_and_texts,
    lower_ascii,
    numbered,
    generate_text,
    sort_null_safe,
    make_rows_with_edge_cases,
    words_of,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_path(SCORING_VOCABULARY))


def enumerate_segmentations(word: bytes, pieces) -> list[list[bytes]]:
    prefixes = [piece for piece in pieces if word.startswith(piece)]
    return (
        [
            [piece, *rest]
            for piece in prefixes
            for rest in enumerate_segmentations(word[len(piece) :], pieces)
        ]
        if word
        else [[]]
    )


def compute_log_marginal(text: bytes, log_probs: dict[bytes, float]) -> float:
    """Compute the log10 marginal likelihood of the full text with a byte-level forward pass."""
    forward = [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - 48, 0), end)
            if text[start:end] in log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[text[start:end]] for start in starts]
            )
        )
    return forward[-1] / math.log(10)


def test_marginals_and_expected_counts_match_exhaustive_enumeration():
    piece_probs = {
        b"a": 0.3,
        b"b": 0.2,
        b"ab": 0.25,
        b"aba": 0.1,
        b"bb": 0.1,
        b"aaaa": 0.05,
    }
    words = ["a", "ab", "abab", "abba", "aaaaa", "babaabba", "abababbab", "aaaabbabab"]
    word_counts = np.arange(1, len(words) + 1)
    marginals = np.zeros(len(words))
    piece_counts = np.zeros(len(piece_probs))

    for word_indices, lattice in build_lattices(
        PieceTrie(list(piece_probs)),
        pa.array(words),
        np.log(list(piece_probs.values())),
    ):
        marginals[word_indices] = np.exp(lattice.log_marginals())
        piece_counts += lattice.expected_uses(word_counts[word_indices])

    expected_counts = Counter()
    for word, count, marginal in zip(words, word_counts, marginals):
        segmentations = [
            (segmentation, math.prod(map(piece_probs.get, segmentation)))
            for segmentation in enumerate_segmentations(word.encode(), piece_probs)
        ]
        assert marginal == pytest.approx(sum(prob for _, prob in segmentations))
        for segmentation, prob in segmentations:
            for piece in segmentation:
                expected_counts[piece] += count * prob / marginal
    assert piece_counts == pytest.approx(
        [expected_counts[piece] for piece in piece_probs]
    )


def test_chunked_scoring_of_long_word_matches_full_lattice(vocabulary):
    word = "".join(
        random.Random(0).choices(
            ["the", "ing", "tion", "x", "7", "+", "文", "é", "=" * 90], k=600
        )
    )
    trie = PieceTrie(vocabulary.spellings)
    log_probs = np.log(vocabulary.probabilities)
    symbols = np.array(list(word.encode()))
    full_lattice = Lattice(
        trie.arcs(symbols[:, None]), np.array([len(symbols)]), log_probs
    )

    batches = list(build_lattices(trie, pa.array([word]), log_probs))

    assert sum(len(word_indices) for word_indices, _ in batches) > 20
    assert sum(
        lattice.log_marginals().sum() for _, lattice in batches
    ) == pytest.approx(full_lattice.log_marginals()[0], 1e-12)
    piece_counts = sum(
        lattice.expected_uses(np.ones(len(word_indices)))
        for word_indices, lattice in batches
    )
    assert np.allclose(piece_counts, full_lattice.expected_uses(np.ones(1)))


def test_baseline_and_lattice_scores_match_brute_force(
    spark, in_many_parts, vocabulary
):
    rows = make_rows_with_edge_cases(
        [generate_text(random.Random(length), length) for length in range(5, 200, 9)]
    )
    tokenized_docs = [
        (i, [f" {word}" for word in words_of(lower_ascii(text))] + [END_TOKEN])
        for i, text in get_ids_and_texts(rows)
    ]
    train_counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is None or doc_id < 60
        for token in tokens
    )
    log_probs = dict(zip(vocabulary.spellings, np.log(vocabulary.probabilities)))

    result_df = score_documents(
        documents(spark, rows), vocabulary, F.col("doc_id") >= 60, corpus_weight=0
    )

    expected = [
        (
            doc_id,
            doc_id is not None and doc_id >= 60,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
            sum(
                math.log10(
                    (train_counts[token] + 1)
                    / (train_counts.total() + len(train_counts) + 1)
                )
                for token in tokens
            ),
            float(compute_log_marginal("".join(tokens).encode(), log_probs)),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert [(row[:5], row[5:]) for row in sort_null_safe(result_df)] == [
        (row[:5], pytest.approx(row[5:], rel=1e-9)) for row in sort_null_safe(expected)
    ]


def test_lattice_likelihood_holds_out_by_crc32_and_interpolates_expected_counts(
    spark, vocabulary, tmp_path
):
    rng = random.Random(0)
    words = ["the", "Then", "of", "often", "né", "a", "train", "rain", "42"]
    rows = numbered(
        [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(40)]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    prior = dict(zip(vocabulary.spellings, vocabulary.probabilities))
    piece_counts = Counter()
    tokens_by_doc = {
        i: [f" {word}" for word in words_of(lower_ascii(text))] + [END_TOKEN]
        for i, text in get_ids_and_texts(rows)
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    for token, count in Counter(
        token.encode()
        for i in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[i]
    ).items():
        segmentations = enumerate_segmentations(
            token, [piece for piece in prior if piece in token]
        )
        probs = [
            math.prod(map(prior.get, segmentation)) for segmentation in segmentations
        ]
        for segmentation, prob in zip(segmentations, probs):
            piece_counts.update(
                {
                    piece: segmentation.count(piece) * count * prob / sum(probs)
                    for piece in segmentation
                }
            )
    total = piece_counts.total()
    log_probs = {
        piece: math.log((prior[piece] + piece_counts[piece] / total) / 2)
        for piece in prior
    }

    result = lattice_likelihood(spark, str(tmp_path)).collect()

    assert {row.doc_id for row in result if row.held_out} == held_out_ids != set()
    expected = {
        doc_id: compute_log_marginal("".join(tokens).encode(), log_probs)
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert {row.doc_id: row.score for row in result} == pytest.approx(
        expected, rel=1e-9
    )


def test_corpus_adaptation_improves_held_out_likelihood(spark, vocabulary):
    docs = documents(
        spark, numbered([generate_text(random.Random(seed), 100) for seed in range(30)])
    )

    prior_score, adapted_score = (
        score_documents(docs, vocabulary, F.col("doc_id") < 20, weight)
        .filter("held_out")
        .agg(F.sum("score"))
        .first()[0]
        for weight in (0, 0.5)
    )

    assert 0.8 * prior_score < adapted_score < 0


def test_handles_empty_training_set_and_empty_input(spark, vocabulary):
    (row,) = score_documents(
        documents(spark, [{"text": "a b"}]), vocabulary, F.lit(True)
    ).collect()

    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    ) and -30 < row.score < 0
    assert score_documents(documents(spark, []), vocabulary).collect() == []
