"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the table directory. All but the last preserve the input
schema. Edge cases are handled as documented by each stage's operator: the first stage drops null, empty and short
texts, the second deduplicates repeated rows, null ids sort last, a null source is treated as a separate source, and an
empty table passes through every stage. Very long texts are not split until the last stage, which cuts them into
sequence-length chunks.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.exact_dedup import drop_exact_duplicates
from hazecast.llm.frames import apply_checkpointed_steps
from hazecast.llm.jaccard import SimilarityConfig, drop_near_duplicates
from hazecast.llm.mixing import mix_documents
from hazecast.llm.quality import filter_by_quality
from hazecast.llm.queries import TRAINING_MIX, packing_manifest, read_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or do not resemble prose in any of the corpus languages."""
    return filter_by_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Repeated rows keep their id."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including repeated rows, a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    The shared directory holds the output of at most two stages at a time.
    """
    return apply_checkpointed_steps(
        read_documents(spark, sf_dir),
        [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES],
    )
