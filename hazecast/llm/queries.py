"""Predefined reports, each applying one corpus operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.byte_repeats import remove_repeated_bytes
from hazecast.llm.chat import WindowBudget, format_conversations
from hazecast.llm.chat_audit import compute_conversation_digests
from hazecast.llm.exact_dedup import find_exact_duplicates
from hazecast.llm.jaccard import SimilarityConfig, find_near_duplicates
from hazecast.llm.likelihood import load_vocabulary, score_documents
from hazecast.llm.mixing import MixConfig, plan_mix
from hazecast.llm.packing import tokenize_into_pieces, pack_pieces
from hazecast.llm.pii import redact_personal_data, train_detector
from hazecast.llm.pii_examples import generate_synthetic_examples
from hazecast.llm.pii_spans import RULE_BASED_KINDS
from hazecast.llm.quality import assess_quality
from hazecast.llm.substrings import remove_repeated_passages
from hazecast.llm.token_counts import count_tokens
from hazecast.llm.tokenization import load_tokenizer, tokenizer_path
from hazecast.llm.trie import build_trie, with_end_digests
from hazecast.llm.whitening import (
    fit_whitening,
    identity_error,
    filter_valid_vectors,
    whiten,
)
from hazecast.session import repartition_if_small

SEQUENCE_TOKENS = 2048
END_TOKEN_ID = 0
TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
TRAINING_MIX = MixConfig(weights=(5, 2, 1))
WHITENED_COMPONENTS = 32


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{folder}/documents.parquet"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and report each document's word counts and cleaned-text SHA-256."""
    cleaned = remove_repeated_passages(read_documents(spark, folder), min_words=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the filter."""
    return assess_quality(read_documents(spark, folder))


def _format_spans(column_name: str) -> Column:
    return F.array_join(
        F.transform(
            column_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans(kind: str) -> Column:
    return (
        F.size(F.filter("certain_spans", lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the counts and SHA-256 of each document's rule-based PII spans, plus all spans as ``kind:start:end``."""
    docs = read_documents(spark, folder)
    return redact_personal_data(
        docs, train_detector(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *map(_count_spans, RULE_BASED_KINDS),
        F.sha2(_format_spans("certain_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def lattice_likelihood(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's log10 probability, holding out one in seven documents by the CRC-32 of ``doc_id``."""
    vocabulary = load_vocabulary(tokenizer_path(SCORING_VOCABULARY, tokenizer_dir))
    return score_documents(
        read_documents(spark, folder),
        vocabulary,
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2,
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with token ids replaced by their CRC-32."""
    tokenizer = load_tokenizer(tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    pieces = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_TOKEN_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed training sequences."""
    return packing_manifest(read_documents(spark, folder), tokenizer_dir)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether it is the retained copy."""
    groups = find_exact_duplicates(spark, f"{folder}/documents.parquet")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, using 90% or higher Jaccard similarity on three-word shingles."""
    groups = find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(shingle_words=3, percent=90)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def chat_report(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report digests of the turns and training targets recovered from each conversation's windows."""
    tokenizer = load_tokenizer(tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    return compute_conversation_digests(
        format_conversations(turns, tokenizer, WindowBudget(max_tokens=SEQUENCE_TOKENS))
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the sequence length."""
    tokenizer = load_tokenizer(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_documents(spark, folder), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, folder), TRAINING_MIX)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's byte counts and the SHA-256 of the remainder."""
    return remove_repeated_bytes(read_documents(spark, folder), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitening_report(vectors: DataFrame) -> DataFrame:
    """Whiten an integer ``embedding`` column and report the value and fit metrics per ``vec_id`` and component.

    ``deviation`` is the vector's squared distance from the mean, scaled by ``n`` squared. It is an integer, so
    centring can be verified exactly, and it is null if it overflows a long.
    """
    model = fit_whitening(vectors, components=WHITENED_COMPONENTS)
    elements = filter_valid_vectors(vectors, "embedding", len(model.origin)).select(
        F.posexplode("embedding")
    )
    sums = F.array(
        *[
            F.lit(total)
            for _, total in sorted(
                elements.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]
    )
    n = F.lit(model.count).cast("long")
    zero = F.lit(0).cast("long")
    scaled_diffs = F.zip_with(
        "embedding",
        sums.cast("array<long>"),
        lambda x, s: F.try_subtract(F.try_multiply(n, x), s),
    )
    deviation = F.aggregate(
        scaled_diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )
    whitened = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report the conversation count, branching, and tokens saved by sharing each distinct conversation prefix."""
    return with_end_digests(build_trie(turns, conversations)).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
