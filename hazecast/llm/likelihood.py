"""Document likelihood scoring under a subword unigram model, marginalized over all segmentations."""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.blocks import Arrays
from hazecast.llm.frames import WorkerCache, frees_its_steps, select_ids_and_texts
from hazecast.llm.frequencies import TermFrequencies
from hazecast.llm.lattice import PieceTrie, build_lattices
from hazecast.llm.words import EncodedTexts, split_words

# End-of-text token and piece. Words never contain whitespace, so it cannot collide with one.
END_TOKEN = "\n"
_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Flattens the head of the Zipf distribution used to convert ranks to probabilities.
_RANK_OFFSET = 10


class Vocabulary(NamedTuple):
    """Distinct UTF-8 pieces, including every single byte, and their probabilities. A space marks a word start."""

    spellings: list[bytes]
    probabilities: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load the pieces and their probabilities from a SentencePiece model.

    Unigram model scores are treated as log-probabilities. BPE model scores are negated ranks, which are converted to
    probabilities using Zipf's law. Every byte is also added as a piece with the minimum probability, so no input is
    out of vocabulary.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    scores_are_ranks = np.array_equal(scores, np.round(scores))
    weights = (
        1 / (np.minimum(-scores, len(scores)) + _RANK_OFFSET)
        if scores_are_ranks
        else np.exp(scores)
    )
    weight_by_piece = defaultdict(
        float, {bytes([byte]): weights.min() for byte in range(256)}
    )
    for piece_id, weight in zip(piece_ids, weights, strict=True):
        weight_by_piece[
            model.id_to_piece(piece_id).replace(_WORD_START_MARKER, " ").encode()
        ] += weight
    probabilities = np.array(list(weight_by_piece.values()))
    return Vocabulary(list(weight_by_piece), probabilities / probabilities.sum())


def _tokenize(texts: pa.Array) -> EncodedTexts:
    """Split each text into space-prefixed words with A-Z lowercased, and append ``END_TOKEN``."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [pc.binary_join_element_wise(" ", words.vocabulary, ""), pa.array([END_TOKEN])]
    )
    token_ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    return EncodedTexts(
        vocabulary, token_ids, words.offsets + np.arange(len(words.offsets))
    )


def _compute_training_totals(
    frequencies: TermFrequencies, trie: WorkerCache, scores: np.ndarray
) -> tuple[int, int, np.ndarray]:
    """Return the total and distinct training token counts, and each piece's expected count in the training data."""
    num_pieces = len(scores)

    def compute_bucket_totals(tokens: pa.Array, counts: np.ndarray) -> pa.Table:
        tokens = tokens.filter(counts > 0)
        counts = counts[counts > 0]
        totals = np.append(np.zeros(num_pieces), [counts.sum(), len(counts)])
        for token_indices, lattice in build_lattices(trie.value, tokens, scores):
            totals[:num_pieces] += lattice.expected_uses(counts[token_indices])
        return pa.table({"slot": np.flatnonzero(totals), "total": totals[totals > 0]})

    totals = np.zeros(num_pieces + 2)
    bucket_totals_df = frequencies.over_vocabulary(
        compute_bucket_totals, "slot long, total double"
    )
    for slot, total in bucket_totals_df.groupBy("slot").sum("total").collect():
        totals[slot] = total
    return int(totals[-2]), int(totals[-1]), totals[:num_pieces]


@frees_its_steps
def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    corpus_weight: float = 0.5,
) -> DataFrame:
    """Return one row per input row with the log10 probability of its text under two models.

    Each text is tokenized into words, with A-Z lowercased, plus one end token. ``score`` is the marginal over all
    segmentations into vocabulary pieces, computed with the forward algorithm in log space. Pieces never span words, so
    the algorithm runs once per distinct token in the corpus. The set of pieces is fixed. Their probabilities
    interpolate the vocabulary's probabilities with their expected relative frequencies in the documents that are not
    ``held_out``, giving the latter a weight of ``corpus_weight`` in [0, 1).

    ``base_score`` is the baseline: a unigram model of those documents' tokens with add-one smoothing. The other columns
    are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

    A null text is treated as empty and therefore has one token. Rows where ``held_out`` is null are used for training.
    Duplicate rows are each counted, other columns are ignored, and empty input returns no rows. Without training rows,
    only the vocabulary's probabilities are used. Very long texts and words are scored without truncation, and log
    space prevents underflow.
    """
    if not 0 <= corpus_weight < 1:
        raise ValueError("corpus_weight must be at least 0 and below 1.")
    is_training = (
        F.lit(True) if held_out is None else ~F.coalesce(held_out, F.lit(False))
    )
    frequencies = TermFrequencies(
        select_ids_and_texts(docs, is_training.alias("trains")),
        _tokenize,
        counted="trains",
    )
    trie = WorkerCache(docs.sparkSession, PieceTrie(vocabulary.spellings))
    train_tokens, distinct_tokens, expected_counts = _compute_training_totals(
        frequencies, trie, np.log(vocabulary.probabilities)
    )
    corpus_probabilities = (
        expected_counts / expected_counts.sum()
        if train_tokens
        else vocabulary.probabilities
    )
    scores = np.log(
        (1 - corpus_weight) * vocabulary.probabilities
        + corpus_weight * corpus_probabilities
    )

    def score_tokens(tokens: pa.Array, counts: np.ndarray) -> Arrays:
        log_marginals = np.zeros(len(tokens))
        for token_indices, lattice in build_lattices(trie.value, tokens, scores):
            np.add.at(log_marginals, token_indices, lattice.log_marginals())
        return {
            "n_tokens": np.ones(len(tokens), np.int64),
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10((counts + 1) / (train_tokens + distinct_tokens + 1)),
            "score": log_marginals / math.log(10),
        }

    scored_df = frequencies.sums(
        score_tokens, "n_tokens long, n_known long, base_score double, score double"
    )
    return scored_df.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
