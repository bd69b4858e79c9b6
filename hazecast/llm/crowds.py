"""Downweight very large clusters of duplicates or near duplicates so that they do not bias training on a corpus.

Each text gets a few MinHash keys computed from its shingles (Broder, 1997). Near duplicates almost always share at
least one key, so a key shared by many documents identifies a cluster. Documents are only downweighted, never dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import CheckpointFn, broadcast_if_small
from hazecast.llm.words import (
    HASH_FACTOR,
    EncodedTexts,
    split_batches,
    counts_to_offsets,
    sequence_hashes,
    split_words,
)

_SHINGLE_WORDS = 5
_KEYS_PER_TEXT = 4
_NO_KEY = 0
# A cluster's total weight is capped at this fraction of its label's document count.
_MAX_CLUSTER_SHARE = 0.01
# Weights are quantized to multiples of this, so summation order adds no rounding error to weighted counts.
_WEIGHT_UNIT = 2.0**-20


def _keys(words: EncodedTexts) -> np.ndarray:
    """Return a key matrix with one column per text. Each row rehashes the shingles and sums the min and max hash."""
    hashes = sequence_hashes(
        words.hashes(), words.window_starts(_SHINGLE_WORDS), _SHINGLE_WORDS
    )
    shingle_counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
    offsets = counts_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    keys = np.full((_KEYS_PER_TEXT, len(shingle_counts)), _NO_KEY, np.uint64)
    for row in keys:
        row[shingle_counts > 0] = np.minimum.reduceat(
            hashes, offsets
        ) + np.maximum.reduceat(hashes, offsets)
        hashes *= HASH_FACTOR
    return keys.view(np.int64)


def _emit_cluster_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        for keys in _keys(split_words(chunk["text"])):
            yield pa.record_batch(
                {"label": chunk["label"], "identity": chunk["identity"], "key": keys}
            )


def with_weights(df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Add a ``weight`` column to a DataFrame with non-null ``label`` and ``text`` columns.

    Members of small clusters have weight 1, like all other texts. Once a cluster exceeds 1% of its label's documents,
    its total weight decreases continuously as it grows, down to the weight of a single text.
    """
    df = df.withColumn("identity", F.xxhash64("label", "text"))
    keys = checkpoint(
        df.mapInArrow(_emit_cluster_keys, "label string, identity long, key long")
    )
    weight_caps = keys.groupBy("label").agg(
        (F.count("*") / _KEYS_PER_TEXT * _MAX_CLUSTER_SHARE).alias("heaviest")
    )
    cluster_sizes = (
        keys.filter(F.col("key") != _NO_KEY)
        .groupBy("label", "key")
        .count()
        .filter("count > 1")
    )
    weight_units = F.ceil(
        F.greatest((F.col("heaviest") / F.col("count")) ** 2, 1 / F.col("count"))
        / _WEIGHT_UNIT
    )
    large_clusters = checkpoint(
        cluster_sizes.join(weight_caps, "label")
        .withColumn("weight", weight_units * _WEIGHT_UNIT)
        .filter("weight < 1")
    )
    if large_clusters.isEmpty():
        return df.select("label", "text", F.lit(1.0).alias("weight"))
    members = keys.join(broadcast_if_small(large_clusters), ["label", "key"]).groupBy(
        "identity"
    )
    weighted = df.join(
        broadcast_if_small(checkpoint(members.agg(F.min("weight").alias("weight")))),
        "identity",
        "left",
    )
    return weighted.select(
        "label", "text", F.coalesce("weight", F.lit(1.0)).alias("weight")
    )
