"""Exact substring deduplication with suffix arrays (Lee et al., 2022): remove every long repeated byte string.

A *window* is a prefix of a suffix, with the minimum length that counts as a repeat.

1. Suffixes are bucketed by their minimizer, a q-gram of their window. Adjacent suffixes usually share a minimizer, so
   they are grouped into one *segment* of text. Only hashes are shuffled to count the buckets, and buckets whose q-gram
   occurs once are dropped.
2. The segments of the remaining buckets are extracted and deduplicated, keeping a count of copies.
3. Each task takes a group of whole buckets, sorts their suffixes by bucket-pointer refinement (see ``suffix_array``),
   and finds repeats by comparing adjacent suffixes.
4. The segments of a bucket that is too large for one task are processed recursively with a longer q-gram. The last
   q-gram is the whole window, which leaves one distinct string per bucket no matter how common a passage is.

Hash collisions between q-grams only send more suffixes to the same task. They never change which bytes are removed.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.frames import (
    CheckpointFn,
    broadcast_if_small,
    select_ids_and_texts,
    stored,
    temporary_store,
)
from hazecast.llm.minimizers import MinimizerScanner, MinimizerSegments
from hazecast.llm.suffix_array import SuffixArray
from hazecast.llm.words import split_batches, to_list_array, counts_to_offsets

# The difference between the window length and the q-gram length shrinks by this factor at each recursion level.
_NARROWING_FACTOR = 20
_CHUNK_BYTES = 1024 * 1024


def _gram_lengths(length: int) -> list[int]:
    """Return q-gram lengths from a quarter of the window, which rarely repeats by chance in prose, to all of it."""
    gaps = [3 * length // 4]
    while gaps[-1]:
        gaps.append(gaps[-1] // _NARROWING_FACTOR)
    return [length - gap for gap in gaps]


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset of the last text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            for chunk in split_batches(batches, _CHUNK_BYTES)
        )

    return rows.mapInArrow(process_batches, schema)


def _find_segments(rows: pa.RecordBatch, length: int, gram: int) -> dict:
    empty = np.zeros((len(MinimizerSegments._fields), 0), np.int64)
    segments = MinimizerSegments(
        *np.hstack(
            [
                empty,
                *MinimizerScanner(length, gram).stretches(
                    *_concat_text_bytes(rows["text"])
                ),
            ]
        )
    )
    return {
        "id": rows["id"].take(segments.text),
        "start": segments.start,
        "end": segments.start + segments.windows + length - 1,
        "bucket": segments.bucket,
        "hits": segments.hits * rows["copies"].to_numpy()[segments.text],
    }


def _extract_segments(rows: pa.RecordBatch) -> dict:
    row_indices = rows["wanted"].value_parent_indices()
    segments = rows["wanted"].flatten()
    full_texts = rows["text"].to_pylist()
    locations = zip(
        row_indices.to_pylist(),
        segments.field("start").to_pylist(),
        segments.field("end").to_pylist(),
        strict=True,
    )
    texts = [full_texts[row_index][start:end] for row_index, start, end in locations]
    return {
        "id": rows["id"].take(row_indices),
        "copies": rows["copies"].take(row_indices),
        "origin": segments.field("start"),
        "bucket": segments.field("bucket"),
        "digest": [hashlib.sha256(text).digest() for text in texts],
        "text": texts,
    }


def _shared_stretches(
    texts: DataFrame, length: int, gram: int, store: CheckpointFn
) -> DataFrame:
    """Return the segments of buckets with multiple hits, each with its source text's ``id`` and ``origin`` offset."""
    with temporary_store(texts.sparkSession) as checkpoint:
        find_segments = partial(_find_segments, length=length, gram=gram)
        segments = checkpoint(
            _map_chunks(
                texts,
                find_segments,
                "id long, start long, end long, bucket long, hits long",
            )
        )
        shared_buckets = checkpoint(
            segments.groupBy("bucket")
            .agg(F.sum("hits").alias("hits"))
            .where("hits > 1")
            .select("bucket")
        )
        candidates = segments.join(shared_buckets, "bucket", "left_semi")
        per_text = checkpoint(
            candidates.groupBy("id").agg(
                F.collect_list(F.struct("start", "end", "bucket")).alias("wanted")
            )
        )
        schema = (
            "id long, copies long, origin long, bucket long, digest binary, text binary"
        )
        return store(_map_chunks(texts.join(per_text, "id"), _extract_segments, schema))


def _merge_span_arrays(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. Spans must be sorted by row index and start."""
    max_ends = np.maximum.accumulate((row_indices << 32) + ends)
    is_first = (row_indices << 32) + starts > np.append(-1, max_ends)[:-1]
    return (
        row_indices[is_first],
        starts[is_first],
        max_ends[np.roll(is_first, -1)] & 0xFFFFFFFF,
    )


def _search_buckets(segments: pa.Table, length: int) -> pa.Table:
    data, offsets = _concat_text_bytes(segments["text"].combine_chunks())
    sizes = np.diff(offsets)
    is_window = np.arange(len(data)) <= np.repeat(offsets[1:] - length, sizes)
    repeats = SuffixArray(data, length).repeats(
        is_window, np.repeat(segments["copies"].to_numpy(), sizes)
    )
    row_indices = np.searchsorted(offsets, repeats, "right") - 1
    row_indices, starts, ends = _merge_span_arrays(
        row_indices,
        repeats - offsets[row_indices],
        repeats - offsets[row_indices] + length,
    )
    return pa.table(
        {"digest": segments["digest"].take(row_indices), "start": starts, "end": ends}
    )


def _coalesce_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per segment, so that its many copies do not each get a span per window."""
    window_spec = Window.partitionBy("id").orderBy("start")
    flagged_df = spans.withColumn(
        "opens", F.col("start") > F.lag("end").over(window_spec)
    )
    span_groups = flagged_df.withColumn(
        "chain", F.count_if("opens").over(window_spec)
    ).groupBy("id", "chain")
    return span_groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("chain")


def _total_bytes() -> Column:
    return F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes")


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    gram_lengths: list[int],
    group_bytes: int,
    store: CheckpointFn,
) -> DataFrame:
    """Return spans that exactly cover the repeated windows in ``texts`` (columns ``id``, ``text`` and ``copies``)."""
    segments = _shared_stretches(texts, length, gram_lengths[0], store)
    counts_df = segments.groupBy("bucket", "digest", "text").agg(
        F.sum("copies").alias("copies")
    )
    distinct_df = store(counts_df.withColumn("id", F.monotonically_increasing_id()))
    is_oversized = (F.col("bytes") > group_bytes) & F.lit(len(gram_lengths) > 1)
    oversized_buckets = broadcast_if_small(
        store(distinct_df.groupBy("bucket").agg(_total_bytes()).where(is_oversized))
    )

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        distinct_df.select(_total_bytes()).first()[0] // group_bytes + 1, parallelism
    )
    unskewed_df = distinct_df.join(oversized_buckets, "bucket", "left_anti")
    grouped = unskewed_df.withColumn(
        "group", F.pmod(F.xxhash64("bucket"), F.lit(num_groups))
    ).groupBy("group")
    repeats_df = grouped.applyInArrow(
        lambda rows: _search_buckets(rows, length),
        "digest binary, start long, end long",
    )
    if not oversized_buckets.isEmpty():
        skewed_df = store(
            distinct_df.join(oversized_buckets, "bucket", "left_semi").hint("rebalance")
        )
        skewed_spans = _find_repeated_spans(
            skewed_df.select("id", "text", "copies"),
            length,
            gram_lengths[1:],
            group_bytes,
            store,
        )
        repeats_df = repeats_df.unionByName(
            _coalesce_spans(skewed_spans)
            .join(skewed_df.select("id", "digest"), "id")
            .drop("id")
        )
    absolute_bounds = [
        (F.col("origin") + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return segments.join(store(repeats_df), "digest").select("id", *absolute_bounds)


def _remove_spans(rows: pa.RecordBatch) -> dict:
    data, offsets = _concat_text_bytes(rows["text"])
    spans = rows["spans"].flatten()
    row_indices = np.repeat(
        np.arange(rows.num_rows), rows["spans"].value_lengths().fill_null(0).to_numpy()
    )
    row_indices, starts, ends = _merge_span_arrays(
        row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    boundaries = np.column_stack([starts, ends]) + offsets[row_indices, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    removed_before = counts_to_offsets(ends - starts)[span_offsets]
    buffers = [
        None,
        pa.py_buffer((offsets - removed_before).astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(removed_before),
        "removed": to_list_array(
            span_offsets,
            pa.record_batch({"start": starts, "end": ends}).to_struct_array(),
        ),
        "kept": pa.Array.from_buffers(pa.binary(), rows.num_rows, buffers),
    }


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, group_bytes: int = 1024 * 1024
) -> DataFrame:
    """Remove every UTF-8 byte that is part of a ``min_bytes``-long substring occurring more than once in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in the same text. Matches never cross
    text boundaries and are found in the original input, not in what remains after removal. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte spans (end exclusive) and the ``kept``
    bytes. A span may split a character, so ``text`` holds the kept bytes with invalid UTF-8 replaced by U+FFFD.
    ``group_bytes`` is the approximate size of one suffix array and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. A very long text is searched
    in full across many tasks, and only has to fit in memory for its spans to be removed. Each row is a separate text,
    even if its ``doc_id`` is null or duplicated, so duplicate rows count as repeats of each other. Other columns are
    ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    encoded_df = select_ids_and_texts(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    rows = stored(encoded_df.withColumn("id", F.monotonically_increasing_id()))
    with temporary_store(docs.sparkSession) as store:
        texts = rows.select("id", "text", F.lit(1).cast("long").alias("copies"))
        repeats_df = _find_repeated_spans(
            texts, min_bytes, _gram_lengths(min_bytes), group_bytes, store
        )
        spans = stored(
            repeats_df.groupBy("id").agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
            )
        )
    schema = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    deduplicated_df = _map_chunks(rows.join(spans, "id", "left"), _remove_spans, schema)
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
