"""Helpers for building small synthetic corpora and the edge-case rows every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING
from tests.support import LARGE_INPUT_SETTINGS, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Force many blocks, shuffle stages and buckets, split large groups, and disable broadcast joins.
MULTI_PARTITION_SETTINGS = {
    **LARGE_INPUT_SETTINGS,
    BLOCK_BYTES_SETTING: "6000",
    FAN_OUT_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "block",
    "count",
    "kept",
    "identity",
    "digest",
    "text_hash",
    "copies",
    "position",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "One  two\n",
    " one\vtwo\f",
    "no\u00a0break \u00a0 \u2003 em\u0085 \n\nspace \u3000\n next\x1c \x00 nul",
    "Ünï 文字 🙂 e\u0301 \u0301 ΟΔΟΣ İ ▁ it's I'LL 12345",
    "<|endoftext|> a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "x" * 5000,
    "la " * 3000,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(
    rng: random.Random,
    length: int,
    stopwords: tuple[str, ...] = ("the", "of", "and", "to", "in"),
) -> str:
    """Generate synthetic text of ``length`` words, about a third of which are stopwords."""
    syllables = ("ba", "ne", "ri", "sto", "lum", "ka", "vé", "dor", "mi", "tan")
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(length)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    ).strip()


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with random words deleted, replaced or inserted."""
    words = words_of(text)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def numbered(texts) -> list[dict]:
    """Build one row per text, with unique IDs that do not follow row order."""
    ids = random.Random(1).sample(range(-5, 3 * len(texts)), len(texts))
    return [
        {"doc_id": doc_id, "text": text, "lang": "xx", "source": "web"}
        for doc_id, text in zip(ids, texts)
    ]


def make_rows_with_edge_cases(texts) -> list[dict]:
    """Build rows for the given and edge-case texts, plus a duplicate row, an ID with two texts, and rows with nulls."""
    rows = numbered([*texts, *EDGE_CASE_TEXTS])
    return [
        *rows,
        rows[0],
        rows[1] | {"text": rows[2]["text"]},
        {"text": rows[3]["text"]},
        {},
        {},
    ]


def documents(spark, rows: list[dict], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with internal ones."""
    return (
        make_df(spark, schema, rows)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def get_ids_and_texts(rows: list[dict]) -> list[tuple]:
    return [(row.get("doc_id"), row.get("text") or "") for row in rows]


def sort_null_safe(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def null_last(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
