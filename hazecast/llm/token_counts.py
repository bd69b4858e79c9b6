"""Exact token counts computed from pre-token frequencies, without materialising each document's token ids."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazecast.llm.frames import WorkerCache, frees_its_steps, select_ids_and_texts
from hazecast.llm.frequencies import TermFrequencies
from hazecast.llm.tokenization import (
    MemoizedFunction,
    is_plain_byte_level,
    spaced_words,
)
from hazecast.llm.words import EncodedTexts, numbered, split_words

# Placeholder for any special token. It cannot collide, because real pre-tokens are never empty.
_SPECIAL_TOKEN_MARKER = ""


class PieceCounter:
    """Runs a tokenizer's two stages separately: splitting text into pre-tokens, and counting their subword tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._memo = MemoizedFunction(pa.list_(pa.string()))
        has_normalized_tokens = self._normalizer is not None and any(
            token.normalized for token in added_tokens
        )
        if has_normalized_tokens or any(
            token.single_word or len(token.content.split()) != 1
            for token in added_tokens
        ):
            raise ValueError("Added tokens must be plain strings without white space.")
        if is_plain_byte_level(tokenizer):
            self._words = spaced_words
        elif self._splitter and self._pre_tokens("a  b\n") == self._pre_tokens(
            "a"
        ) + self._pre_tokens("b"):
            self._words = split_words
        else:
            raise ValueError(
                "Expected a plain byte-level tokenizer, or one that splits at white space and drops it."
            )

    def _pre_tokens(self, word: str) -> list[str]:
        segments = self._special.split(word)
        pre_tokens = [_SPECIAL_TOKEN_MARKER] * (len(segments) - 1)
        for segment in segments:
            normalized = (
                self._normalizer.normalize_str(segment)
                if self._normalizer is not None
                else segment
            )
            pre_tokens += [
                pre_token
                for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
            ]
        return pre_tokens

    def _split_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._pre_tokens, words.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )

    def split(self, texts: pa.Array) -> EncodedTexts:
        """Split each text into pre-tokens."""
        words = self._words(texts)
        pre_tokens = numbered(self._memo.results(words.vocabulary, self._split_words))
        return EncodedTexts(
            pre_tokens.vocabulary, *words.expanded(pre_tokens.offsets, pre_tokens.ids)
        )

    def pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of subword tokens in each pre-token."""
        strings = pre_tokens.to_numpy(zero_copy_only=False)
        return np.fromiter(
            (
                (
                    1
                    if pre_token == _SPECIAL_TOKEN_MARKER
                    else len(self._model.tokenize(pre_token))
                )
                for pre_token in strings
            ),
            np.int64,
        )


@frees_its_steps
def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each input row.

    Counts match ``tokenizer.encode(text, add_special_tokens=False)``, so a special token inside a text counts as one
    token. Each distinct pre-token in the corpus is tokenized once; its subword count is then joined to the
    per-document pre-token frequencies and summed. The tokenizer must either drop whitespace or be a plain byte-level
    tokenizer, such as those used for packing.

    A null or empty text has zero bytes and zero tokens. A null ``doc_id`` is passed through, duplicate rows are
    counted separately, other columns are ignored, and empty input returns no rows. Long texts are never truncated.
    """
    counter = WorkerCache(docs.sparkSession, PieceCounter(tokenizer))
    docs_with_size = select_ids_and_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    frequencies = TermFrequencies(
        docs_with_size, lambda texts: counter.value.split(texts)
    )
    return frequencies.sums(
        lambda pre_tokens, _: {"n_tokens": counter.value.pieces(pre_tokens)},
        "n_tokens long",
    )
