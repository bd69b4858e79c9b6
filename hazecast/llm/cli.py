"""Corpus processing CLI. Each command reads one Parquet table and writes its full result to a new folder."""

import argparse
import inspect
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.byte_repeats import remove_repeated_bytes
from hazecast.llm.chat import WindowBudget, format_conversations
from hazecast.llm.exact_dedup import DedupStream, drop_exact_duplicates
from hazecast.llm.frames import write_parquet
from hazecast.llm.jaccard import SimilarityConfig, drop_near_duplicates
from hazecast.llm.likelihood import load_vocabulary, score_documents
from hazecast.llm.mixing import MixConfig, mix_documents
from hazecast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from hazecast.llm.pii import redact_personal_data, train_detector
from hazecast.llm.pii_examples import generate_synthetic_examples
from hazecast.llm.quality import filter_by_quality
from hazecast.llm.queries import SEQUENCE_TOKENS, TRAINING_MIX
from hazecast.llm.substrings import remove_repeated_passages
from hazecast.llm.token_counts import count_tokens
from hazecast.llm.tokenization import load_tokenizer
from hazecast.llm.trie import build_trie
from hazecast.llm.whitening import Whitening, fit_whitening, whiten
from hazecast.session import build_session, repartition_if_small
from hazecast.sources import folders


def _read(spark: SparkSession, table: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(table))


def _filter(spark: SparkSession, table: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return filter_by_quality(_read(spark, table))


def _dedup(spark: SparkSession, table: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per group."""
    return drop_exact_duplicates(_read(spark, table))


def _incremental_dedup(spark: SparkSession, table: str, state: str) -> DataFrame:
    """Deduplicate files added since the last run against all earlier texts, and write each document's duplicate group."""
    stream = DedupStream(spark, table, state)
    stream.start().awaitTermination()
    return stream.groups()


def _near_dedup(
    spark: SparkSession, table: str, shingle_words: int, percent: int
) -> DataFrame:
    """Drop near duplicates, keeping one document per cluster."""
    return drop_near_duplicates(
        _read(spark, table), SimilarityConfig(shingle_words, percent)
    )


def _remove_repeated_passages(
    spark: SparkSession, table: str, min_words: int
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(_read(spark, table), min_words)


def _remove_repeated_bytes(
    spark: SparkSession, table: str, min_bytes: int
) -> DataFrame:
    """Remove long byte sequences that occur more than once in the corpus."""
    return remove_repeated_bytes(_read(spark, table), min_bytes).drop("kept")


def _redact(spark: SparkSession, table: str, examples: str | None) -> DataFrame:
    """Replace personal data (PII) in each text with placeholders."""
    docs = _read(spark, table)
    return redact_personal_data(
        docs,
        train_detector(
            _read(spark, examples) if examples else generate_synthetic_examples(docs)
        ),
    )


def _score(spark: SparkSession, table: str, vocabulary: str) -> DataFrame:
    """Compute each text's log10 probability under a unigram subword model."""
    return score_documents(_read(spark, table), load_vocabulary(vocabulary))


def _count(spark: SparkSession, table: str, tokenizer: str) -> DataFrame:
    """Count the bytes and tokens in each text."""
    return count_tokens(_read(spark, table), load_tokenizer(tokenizer))


def _mix(
    spark: SparkSession, table: str, weights: list[tuple[str, float]], max_copies: int
) -> DataFrame:
    """Upsample and downsample documents to match the given source weights."""
    return mix_documents(
        _read(spark, table), MixConfig(dict(weights), max_copies=max_copies)
    )


def _pack(
    spark: SparkSession, table: str, tokenizer: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = tokenize_into_pieces(
        _read(spark, table), load_tokenizer(tokenizer), max_tokens, end_id
    )
    return assemble_sequences(pack_pieces(pieces, max_tokens))


def _format_chat(
    spark: SparkSession, table: str, tokenizer: str, max_tokens: int
) -> DataFrame:
    """Format a table of conversation turns as training windows with loss masks."""
    return format_conversations(
        _read(spark, table), load_tokenizer(tokenizer), WindowBudget(max_tokens)
    )


def _build_trie(spark: SparkSession, table: str) -> DataFrame:
    """Build a prefix trie from a table of conversation turns and write its nodes."""
    return build_trie(_read(spark, table)).nodes


def _whiten(
    spark: SparkSession,
    table: str,
    column: str,
    components: int | None,
    fit: str | None,
) -> DataFrame:
    """Whiten the vectors in a table of embeddings."""
    df = _read(spark, table)
    if fit is None:
        return whiten(df, fit_whitening(df, column, components), column)
    if not folders.exists(spark, fit):
        fit_whitening(df, column).save(spark, fit)
    model = Whitening.load(spark, fit)
    truncated_model = model._replace(
        components=model.components[:components], variances=model.variances[:components]
    )
    return whiten(df, truncated_model, column)


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("expected 1 or more")
    return int(text)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, separator, weight = text.rpartition("=")
    if not separator or not 0 < float(weight) < math.inf:
        raise argparse.ArgumentTypeError("expected SOURCE=WEIGHT with a weight above 0")
    return source, float(weight)


_COMMANDS = {
    "filter": _filter,
    "dedup": _dedup,
    "track-copies": _incremental_dedup,
    "near-dedup": _near_dedup,
    "cut-repeats": _remove_repeated_passages,
    "cut-bytes": _remove_repeated_bytes,
    "redact": _redact,
    "score": _score,
    "count": _count,
    "mix": _mix,
    "pack": _pack,
    "chat": _format_chat,
    "trie": _build_trie,
    "whiten": _whiten,
}
# Each command accepts the options that match its function's parameter names.
_OPTIONS = {
    "state": {
        "required": True,
        "help": "a shared folder that remembers the texts seen; keep it between runs",
    },
    "shingle_words": {
        "type": _parse_positive_int,
        "default": SimilarityConfig().shingle_words,
        "help": "words per shingle",
    },
    "percent": {
        "type": _parse_positive_int,
        "default": SimilarityConfig().percent,
        "help": "least similarity of linked texts",
    },
    "min_words": {
        "type": _parse_positive_int,
        "default": 13,
        "help": "length of the shortest passage that is removed",
    },
    "min_bytes": {
        "type": _parse_positive_int,
        "default": 400,
        "help": "length of the shortest byte string that is removed",
    },
    "column": {"default": "embedding", "help": "the column of vectors"},
    "components": {
        "type": _parse_positive_int,
        "help": "how many of the strongest directions to keep; all by default",
    },
    "fit": {
        "help": "a folder whose saved fit is applied; if it does not exist, this table's fit is saved there"
    },
    "examples": {
        "help": "a Parquet table of text and true spans to learn from; made-up ones by default"
    },
    "vocabulary": {"required": True, "help": "a SentencePiece model file"},
    "tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "weights": {
        "type": _parse_source_weight,
        "nargs": "+",
        "required": True,
        "help": "SOURCE=WEIGHT; others are left out",
    },
    "max_copies": {
        "type": _parse_positive_int,
        "default": TRAINING_MIX.max_copies,
        "help": "most uses of one document",
    },
    "max_tokens": {
        "type": _parse_positive_int,
        "default": SEQUENCE_TOKENS,
        "help": "tokens per sequence or window",
    },
    "end_id": {
        "type": int,
        "required": True,
        "help": "the token id that ends a document",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m hazecast.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "table", help="a Parquet file or folder; it is only read"
        )
        subparser.add_argument("output", help="a new folder for the result as Parquet")
        for option in inspect.signature(job).parameters:
            if option in _OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing before any work is done if the output folder already exists."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = _COMMANDS[options.pop("command")]
    output = options.pop("output")
    spark = SparkSession.getActiveSession() or build_session()
    if folders.exists(spark, output):
        parser.error(f"{output} exists already")
    write_parquet(job(spark, **options), output)
