"""Document quality filters based on length, repetition, and distance to per-language character and word distributions."""

import string
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.crowds import with_weights
from hazecast.llm.frames import (
    broadcast_if_small,
    stored,
    temporary_store,
    text_or_empty,
)
from hazecast.llm.words import EncodedTexts, split_batches, numbered, split_words

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "pause",
    "exclamation",
    "symbol",
    "other",
)
# Classes are looked up by character first, falling back to the Unicode general category.
_CLASS_OF_CHARACTER = {
    **dict.fromkeys(" \t\n\v\f\r", "space"),
    **dict.fromkeys(".,;:", "pause"),
    **dict.fromkeys("!?", "exclamation"),
    **dict.fromkeys(SYMBOLS, "symbol"),
}
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lo": "uncased",
    "Mn": "uncased",
    "Mc": "uncased",
    "Nd": "digit",
}
# Placeholder for punctuation-only words. Every word histogram has a bin for it, regardless of its frequency.
MARKS = ""
_OUTER_PUNCTUATION = ".,;:!?\"'()"
_REPEAT_WINDOW = 3
# Fixed-point scale for square roots. Summing whole numbers makes the result independent of summation order.
_SQRT_SCALE = 10_000
# A fallback language's distance limits shrink to zero as its share of the corpus drops to this value.
_MIN_LANGUAGE_SHARE = 0.002
_CHUNK_BYTES = 2 * 1024 * 1024
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference_lang string, character_distance double, word_distance double"
)


class QualityRules(NamedTuple):
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them are repeated. Otherwise its character and word Jensen-Shannon distances (0 to 1) to a single language's
    reference must both be within their limits. Small samples are noisy, so each limit is widened by
    ``noise_allowance`` times the divergence expected from sampling noise, and the word test only applies to documents
    with at least ``min_words_for_word_test`` words.

    A reference built from ``n`` documents gets weight ``n / (n + prior_documents)``, and the corpus-wide prior gets
    the rest. This stops a reference with few documents from rejecting valid text or accepting junk as a language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0
    min_words_for_word_test: int = 50
    prior_documents: float = 50


class _References(NamedTuple):
    """Rows of ``learn_references`` as matrices, with ``common_words`` flattened into a single array."""

    lang: pa.Array
    documents: np.ndarray
    characters: np.ndarray
    common_words: pa.Array
    words: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> "_References":
        lang, documents, characters, common_words, words = rows.flatten()
        characters, words = (
            _normalise_histograms(col.flatten().to_numpy().reshape(len(rows), -1))
            for col in (characters, words)
        )
        return cls(
            lang, documents.to_numpy(), characters, common_words.flatten(), words
        )


class _CorpusStats(NamedTuple):
    """Corpus-wide mean histograms (words binned by rank) and the fallback language references (``vouchers``)."""

    documents: float
    characters: np.ndarray
    words: np.ndarray
    vouchers: list[_References]


def _normalise_histograms(histograms: np.ndarray) -> np.ndarray:
    totals = histograms.sum(axis=1, keepdims=True)
    return histograms / np.where(totals > 0, totals, 1)


def jensen_shannon_distance(
    histograms: np.ndarray, reference: Sequence[float] | np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of counts to a shared or per-row reference."""
    p = _normalise_histograms(histograms)
    q = np.asarray(reference) / np.sum(reference, axis=-1, keepdims=True)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _character_class_index(character: str) -> int:
    name = _CLASS_OF_CHARACTER.get(character) or _CLASS_OF_CATEGORY.get(
        unicodedata.category(character), "other"
    )
    return CHARACTER_CLASSES.index(name)


def _character_histograms(texts: pa.Array) -> np.ndarray:
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _character_class_index(chr(code_point)) for code_point in distinct_code_points
    ]
    classes_per_text = np.split(
        class_lookup[code_points], np.cumsum([len(text) for text in strings])[:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_per_text
        ]
    )


def _count_repeated_words(words: EncodedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    keys = words.owners[starts]
    for offset in range(_REPEAT_WINDOW):
        keys = pd.factorize(keys * len(words.vocabulary) + words.ids[starts + offset])[
            0
        ]
        is_repeated = np.bincount(keys)[keys] > 1
        starts = starts[is_repeated]
        keys = keys[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.total_per_text(is_covered)


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = numbered(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    is_duplicate = (
        pd.Series(lines.owners * len(lines.vocabulary) + lines.ids)
        .duplicated()
        .to_numpy()
    )
    return lines.total_per_text(is_duplicate & has_word[lines.ids])


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _normalise_words(words: EncodedTexts) -> EncodedTexts:
    """Lowercase words, strip surrounding punctuation, and map punctuation-only words to ``MARKS``."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _OUTER_PUNCTUATION)
    encoded = pc.if_else(
        pc.equal(pc.ascii_trim(trimmed, string.punctuation), ""), MARKS, trimmed
    ).dictionary_encode()
    return EncodedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.ids], words.offsets
    )


def _compute_reference_counts(
    batch: pa.RecordBatch, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield weighted per-language sums over the rows that pass the base rules.

    The sums cover document counts, word counts, and the square roots of character class frequencies.
    """
    words = split_words(batch["text"])
    passes = ~_fails_base_rules(words.counts, _count_repeated_words(words), rules)
    weights = batch["weight"].to_numpy()
    characters = _character_histograms(batch["text"])
    words = _normalise_words(words)
    sqrt_freqs = (
        np.rint(_SQRT_SCALE * np.sqrt(_normalise_histograms(characters)))
        * weights[:, None]
    )
    langs = batch["label"].dictionary_encode()
    for lang_index in np.unique(langs.indices.to_numpy()[passes]):
        lang_mask = passes & (langs.indices.to_numpy() == lang_index)
        word_weights = np.repeat(weights[lang_mask], words.counts[lang_mask])
        counts = np.bincount(
            words.ids[np.repeat(lang_mask, words.counts)],
            word_weights,
            len(words.vocabulary),
        )
        for kind, names, values in (
            (
                "total",
                ["documents", "words"],
                np.array([weights[lang_mask].sum(), counts.sum()]),
            ),
            ("character", CHARACTER_CLASSES, sqrt_freqs[lang_mask].sum(axis=0)),
            ("word", words.vocabulary.filter(counts > 0), counts[counts > 0]),
        ):
            labels = pa.repeat(langs.dictionary[lang_index], len(names))
            kinds = pa.repeat(kind, len(names))
            yield pa.record_batch(
                {
                    "label": labels,
                    "kind": kinds,
                    "name": names,
                    "count": values.astype(float),
                }
            )


def _language_key() -> Column:
    """Encode ``lang`` as a non-null join and grouping key."""
    return F.to_json(F.array(F.make_valid_utf8(F.col("lang").cast("string")))).alias(
        "label"
    )


def learn_references(
    docs: DataFrame, rules: QualityRules = QualityRules(), common_words: int = 20
) -> DataFrame:
    """Build and materialise one reference row per ``lang`` from the documents that pass the base rules.

    There is no limit on the number of languages, and a null ``lang`` is treated as a separate one.

    ``characters`` holds the squared mean of the square-root frequencies of each of the ``CHARACTER_CLASSES``, which is
    robust to junk documents. ``words`` holds the exact counts of the ``common_words`` (``MARKS``, then the most
    frequent words by rank), followed by the total count of all other words. Large groups of duplicates or
    near-duplicates are down-weighted to about one document (see ``crowds``), so spam cannot dominate a reference.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield from _compute_reference_counts(chunk, rules)

    def sum_counts(kind: str, condition: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when((F.col("kind") == kind) & condition, F.col("count")))
        )

    n_documents, n_words = (
        sum_counts("total", F.col("name") == name) for name in ("documents", "words")
    )
    sqrt_means = [
        sum_counts("character", F.col("name") == name) / (_SQRT_SCALE * n_documents)
        for name in CHARACTER_CLASSES
    ]
    rank_filters = [F.col("rank") == rank for rank in range(common_words + 1)]
    top_words = [
        F.max(F.when((F.col("kind") == "word") & has_rank, F.col("name")))
        for has_rank in rank_filters[1:]
    ]
    n_other_words = n_words - sum_counts("word", F.col("rank") <= common_words)
    rank_window = Window.partitionBy("label", "kind", "is_marks").orderBy(
        F.desc("count"), "name"
    )
    with temporary_store(docs.sparkSession) as store:
        weighted_docs = with_weights(
            docs.select(_language_key(), text_or_empty()), store
        )
        partial_counts = weighted_docs.mapInArrow(
            count_partition, "label string, kind string, name string, count double"
        )
        totals = partial_counts.groupBy("label", "kind", "name").agg(
            F.sum("count").alias("count")
        )
        ranked = totals.withColumn("is_marks", F.col("name") == MARKS).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_ranked = ranked.where(
            F.col("rank") <= max(common_words, len(CHARACTER_CLASSES))
        )
        by_language = top_ranked.withColumn(
            "rank", F.when(F.col("is_marks"), 0).otherwise(F.col("rank"))
        ).groupBy("label")
        references = by_language.agg(
            F.from_json("label", "array<string>")[0].alias("lang"),
            n_documents.alias("documents"),
            F.array(*[sqrt_mean**2 for sqrt_mean in sqrt_means]).alias("characters"),
            F.array(F.lit(MARKS), *top_words).alias("common_words"),
            F.array(
                *[sum_counts("word", has_rank) for has_rank in rank_filters],
                n_other_words,
            ).alias("words"),
        )
        return stored(references.where(F.array_max("words") > 0).drop("label"))


def _collect_corpus_stats(references: DataFrame) -> _CorpusStats:
    """Collect the two mean histograms and the few references above ``_MIN_LANGUAGE_SHARE`` to the driver."""

    def explode_bins(name: str) -> DataFrame:
        weight = F.col("documents") / F.aggregate(
            name, F.lit(0.0), lambda acc, count: acc + count
        )
        return references.select(F.lit(name), "documents", weight, F.posexplode(name))

    bins = (
        explode_bins("characters")
        .union(explode_bins("words"))
        .toDF("name", "documents", "weight", "bin", "count")
    )
    bin_sums = sorted(
        bins.groupBy("name", "bin")
        .agg(F.expr("sum(weight * count)"), F.sum("documents"))
        .collect()
    )
    n_documents = bin_sums[0][3] if bin_sums else 0.0
    means = np.array([total / n_documents for _, _, total, _ in bin_sums])
    major_langs = (
        references.where(F.col("documents") > _MIN_LANGUAGE_SHARE * n_documents)
        .select(*_References._fields)
        .toArrow()
    )
    rows = major_langs.sort_by("lang").combine_chunks().to_batches(max_chunksize=1)
    fallbacks = [_References.of(row.to_struct_array()) for row in rows if row.num_rows]
    return _CorpusStats(
        n_documents, *np.split(means, [len(CHARACTER_CLASSES)]), fallbacks
    )


def _smooth_references(
    refs: _References, corpus: _CorpusStats, rules: QualityRules
) -> tuple[np.ndarray, _References]:
    """Return each reference's confidence weight and the references smoothed towards the corpus-wide prior.

    Each language keeps its own common-word list and share of uncased letters, since even a single document shows
    which words are common and whether the script is cased.
    """
    confidence = refs.documents / (refs.documents + rules.prior_documents)
    uncased_share, (lower, upper, uncased) = (
        _normalise_histograms(refs.characters[:, :3])[:, 2:],
        corpus.characters[:3],
    )
    prior = np.tile(corpus.characters, (len(confidence), 1))
    prior[:, :3] = (1 - uncased_share) * [lower + uncased, upper, 0] + uncased_share * [
        0,
        0,
        lower + upper + uncased,
    ]
    characters = (
        confidence[:, None] * refs.characters + (1 - confidence[:, None]) * prior
    )
    words = confidence[:, None] * refs.words + (1 - confidence[:, None]) * corpus.words
    return confidence, refs._replace(characters=characters, words=words)


def _limit(
    max_distance: float, histograms: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Widen ``max_distance`` by the chi-squared estimate of the sampling noise for each row's sample size."""
    expected_divergence = (histograms.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(histograms.sum(axis=1), 1)
    )
    return np.sqrt(max_distance**2 + rules.noise_allowance * expected_divergence)


class _Histograms:
    """Per-text counts of character classes and of the words that are common in any of the given references."""

    def __init__(
        self, characters: np.ndarray, words: EncodedTexts, references: list[_References]
    ):
        self._characters = characters
        self._counts = words.counts
        self._vocabulary = words.vocabulary
        common_words = pa.chunked_array(
            [ref.common_words for ref in references], pa.string()
        ).combine_chunks()
        is_common = pc.is_in(words.vocabulary, common_words).to_numpy(
            zero_copy_only=False
        )[words.ids]
        self._cells = np.sort(words.owners[is_common] << 32 | words.ids[is_common])

    def compare(
        self, rows: np.ndarray, references: _References, rules: QualityRules
    ) -> np.ndarray:
        """Compare the texts at indices ``rows`` with a shared reference or with one reference each.

        Return the larger of the two distance-to-limit ratios, the character distance, and the word distance.
        """
        word_ids = (
            pc.index_in(references.common_words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        lookup_keys = rows[:, None] << 32 | word_ids.reshape(len(references.lang), -1)
        counts = np.searchsorted(self._cells, lookup_keys, "right") - np.searchsorted(
            self._cells, lookup_keys
        )
        characters = self._characters[rows]
        words = np.column_stack([counts, self._counts[rows] - counts.sum(axis=1)])
        character_distance = jensen_shannon_distance(characters, references.characters)
        word_distance = jensen_shannon_distance(words, references.words)
        word_ratio = word_distance / _limit(rules.max_word_distance, words, rules)
        word_ratio[self._counts[rows] < rules.min_words_for_word_test] = 0
        max_ratio = np.maximum(
            character_distance
            / _limit(rules.max_character_distance, characters, rules),
            word_ratio,
        )
        return np.array([max_ratio, character_distance, word_distance])


def _assess_texts(
    texts: pa.Array,
    references: pa.StructArray,
    corpus: _CorpusStats,
    rules: QualityRules,
) -> pa.StructArray:
    words = split_words(texts)
    characters = _character_histograms(texts)
    n_repeated = _count_repeated_words(words)
    base_failed = _fails_base_rules(words.counts, n_repeated, rules)
    labelled_rows = np.flatnonzero(
        references.is_valid().to_numpy(zero_copy_only=False) & ~base_failed
    )
    label_refs = (
        [_References.of(references.take(labelled_rows))] if len(labelled_rows) else []
    )
    histograms = _Histograms(
        characters, _normalise_words(words), label_refs + corpus.vouchers
    )

    best_scores = np.full((3, len(texts)), np.inf)
    best_langs = np.full(len(texts), None)
    if label_refs:
        best_scores[:, labelled_rows] = histograms.compare(
            labelled_rows, _smooth_references(label_refs[0], corpus, rules)[1], rules
        )
        best_langs[labelled_rows] = label_refs[0].lang.to_pylist()
    for fallback in corpus.vouchers:
        [confidence], reference = _smooth_references(fallback, corpus, rules)
        unmatched = np.flatnonzero((best_scores[0] > 1) & ~base_failed)
        scores = histograms.compare(unmatched, reference, rules)
        scores[0] /= confidence * (
            1 - _MIN_LANGUAGE_SHARE * corpus.documents / fallback.documents[0]
        )
        is_closer = scores[0] < best_scores[0, unmatched]
        best_scores[:, unmatched[is_closer]], best_langs[unmatched[is_closer]] = (
            scores[:, is_closer],
            fallback.lang[0].as_py(),
        )

    is_unscored = np.isinf(best_scores[1])
    verdicts = {
        "n_words": words.counts,
        "word_chars": characters.sum(axis=1)
        - characters[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": characters[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (is_unscored | (best_scores[0] <= 1)),
        "reference_lang": pa.array(best_langs, pa.string()),
        "character_distance": pa.array(best_scores[1], mask=is_unscored),
        "word_distance": pa.array(best_scores[2], mask=is_unscored),
    }
    return pa.record_batch(verdicts).to_struct_array()


def _with_verdicts(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its quality ``verdict`` struct."""
    references = learn_references(docs, rules) if references is None else references
    corpus = _collect_corpus_stats(references)

    @F.arrow_udf(_VERDICT_SCHEMA)
    def assess_udf(texts: pa.Array, label_refs: pa.Array) -> pa.Array:
        chunks = split_batches(
            [pa.record_batch({"text": texts, "own": label_refs})], _CHUNK_BYTES
        )
        return pa.concat_arrays(
            [
                _assess_texts(chunk["text"], chunk["own"], corpus, rules)
                for chunk in chunks
            ]
        )

    refs_by_label = broadcast_if_small(
        references.select(_language_key(), F.struct(*_References._fields).alias("own"))
    )
    joined = docs.select(_language_key(), F.struct("*").alias("row")).join(
        refs_by_label, "label", "left"
    )
    return joined.withColumn("text", F.col("row.text")).select(
        "row", assess_udf(text_or_empty(), "own").alias("verdict")
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, the quality metrics, and the ``kept`` flag for each input row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``SYMBOLS``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in trigrams that occur
    more than once) and ``base_failed``. A document that passes the base rules is compared with the reference for its
    ``lang``. If it exceeds the limits it may be mislabelled, so other languages are tried as fallbacks, with stricter
    limits for those with lower confidence or a smaller share of the corpus. ``reference_lang`` is the language that
    matched or came closest, and ``character_distance`` and ``word_distance`` are measured against it.

    References are learnt from ``docs`` unless provided. If no reference applies, only the base rules are used. Null
    text is treated as empty and fails, and long text is never truncated. A null ``doc_id`` is passed through,
    duplicate rows are assessed independently, extra columns are ignored, and empty input produces no rows.
    """
    return _with_verdicts(
        docs.select("doc_id", "lang", "text"), references, rules
    ).select("row.doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return _with_verdicts(docs, references, rules).where("verdict.kept").select("row.*")
