"""Substring deduplication across documents, using prefix-partitioned suffix trees (Mansour et al., 2011).

1. A prefilter selects the candidate suffixes where a long maximal repeat can start: their first words may occur in
   another row, and not always after the same word. All other suffixes lie in subtrees with no such repeat. Each
   candidate is truncated where the next candidate covers it or it becomes unique, so total leaf size stays linear in
   the corpus size. The prefilter also selects *anchors* by the hash of their first words, so every copy of a passage
   gets the same ones. Anchors keep leaves short and trees shallow: a very long repeat is found as a chain of
   overlapping repeats.
2. Prefixes are extended until the suffixes under each prefix fit in a task's memory.
3. Each task builds the subtrees for a group of prefixes from the actual words. Deep internal nodes are the repeats,
   and the documents below a node identify its first occurrence.

The prefilter compares fingerprints, but hash collisions cannot affect the result. There are no false positives,
because a word is removed only when a suffix tree confirms the repeat. There are no false negatives, because a
collision only makes a window more likely to pass the filter, and preceding words are compared exactly.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.blocks import Arrays, DocumentBlocks, align_responses
from hazecast.llm.frames import broadcast_if_small, select_ids_and_texts, stored
from hazecast.llm.suffix_tree import SuffixTree
from hazecast.llm.words import (
    EncodedTexts,
    to_list_array,
    counts_to_offsets,
    ranges,
    run_starts,
    sequence_hashes,
    split_words,
)

# Window bit flags: occurs in multiple rows; is preceded by different words (left-diverse).
_SHARED, _DIVERSE = 1, 2
# On average, one in this many windows is an anchor, which is always flagged as left-diverse.
_ANCHOR_SPACING = 128
_NULL_DOC_ID_SORT_KEY = np.iinfo(np.int64).max
_SUFFIX_BATCH_SIZE = 50_000
# Estimated memory for a leaf and its share of the internal nodes, excluding its text.
_LEAF_OVERHEAD_BYTES = 100


class _Windows(NamedTuple):
    """A block's window ``starts`` sorted by hash, with the first index (``firsts``) of each of the distinct ``hashes``."""

    starts: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray


def _sorted_windows(
    words: EncodedTexts, word_hashes: np.ndarray, width: int
) -> _Windows:
    starts = words.window_starts(width)
    hashes = sequence_hashes(word_hashes, starts, width)
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    return _Windows(starts[order], group_starts, hashes[order[group_starts]])


def _varies_within_runs(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Return whether each run, given by its start index in ``firsts``, contains more than one distinct value."""
    cumulative_changes = counts_to_offsets(values[1:] != values[:-1])
    return (
        cumulative_changes[np.append(firsts, len(values))[1:] - 1]
        > cumulative_changes[firsts]
    )


def _summarize_windows(block: Arrays, width: int) -> tuple[np.ndarray, Arrays]:
    words = split_words(block["text"])
    word_hashes = words.hashes()
    starts, group_starts, hashes = _sorted_windows(words, word_hashes, width)
    row_indices = words.owners[starts]
    # Use the empty string as the predecessor of each text's first word.
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
    prev_word_ids = np.where(
        starts > words.offsets[row_indices],
        words.ids[starts - 1],
        len(words.vocabulary),
    )
    flags = _SHARED * _varies_within_runs(row_indices, group_starts) | _DIVERSE * (
        _varies_within_runs(prev_word_ids, group_starts)
        | (hashes % _ANCHOR_SPACING == 0)
    )
    return hashes, {
        "fingerprint": hashes.astype(np.int32),
        "flags": flags.astype(np.int8),
        "before": vocabulary.take(prev_word_ids[group_starts]),
    }


def _merge_window_summaries(
    asked: Arrays, order: np.ndarray, firsts: np.ndarray
) -> Arrays:
    group_sizes = np.diff(firsts, append=len(order))
    flags = np.bitwise_or.reduceat(
        asked["flags"].to_numpy()[order], firsts
    ) | _SHARED * (group_sizes > 1)
    prev_word_ids = (
        asked["before"]
        .take(order[np.repeat(group_sizes > 1, group_sizes)])
        .dictionary_encode()
        .indices.to_numpy()
    )
    flags[group_sizes > 1] |= _DIVERSE * _varies_within_runs(
        prev_word_ids, counts_to_offsets(group_sizes[group_sizes > 1])[:-1]
    )
    return {
        "flags": flags,
        "before": asked["before"].take(order[firsts]).view(pa.string()),
    }


def _compute_corpus_flags(asked: Arrays) -> Arrays:
    fingerprints = asked["fingerprint"].to_numpy()
    order = np.argsort(fingerprints)
    group_starts = run_starts(fingerprints[order])
    flags = np.empty(len(order), np.int8)
    flags[order] = np.repeat(
        _merge_window_summaries(asked, order, group_starts)["flags"],
        np.diff(group_starts, append=len(order)),
    )
    return {"flags": flags}


def _document_sort_keys(block: Arrays) -> np.ndarray:
    return block["doc_id"].fill_null(_NULL_DOC_ID_SORT_KEY).to_numpy()


def _deduplicate_suffixes(
    words: EncodedTexts, starts: np.ndarray, lengths: np.ndarray, documents: np.ndarray
) -> pa.Table:
    suffix_texts = pc.binary_join_element_wise(
        words.joined(ranges(starts, lengths), lengths), "", " "
    )
    suffixes = pa.table(
        {
            "suffix": suffix_texts,
            "length": lengths,
            "document": documents,
            "start": starts,
        }
    )
    deduplicated = suffixes.group_by(["suffix", "length"], use_threads=False).aggregate(
        [("document", "min"), ("start", "list")]
    )
    return deduplicated.rename_columns(
        {"document_min": "document", "start_list": "starts"}
    )


def _select_candidate_suffixes(block: Arrays, replies: pa.Table, width: int) -> Arrays:
    """Return a block's suffixes that pass the prefilter, deduplicated per batch and keeping the earliest document."""
    words = split_words(block["text"])
    windows = _sorted_windows(words, words.hashes(), width)
    flags = np.zeros(len(words.ids) + 1, np.int8)
    occurrence_counts = np.diff(windows.firsts, append=len(windows.starts))
    flags[windows.starts] = np.repeat(
        align_responses(replies)["flags"], occurrence_counts
    )
    flags[words.offsets] |= _DIVERSE
    is_shared = flags & _SHARED > 0
    is_continuation = is_shared & np.roll(is_shared, 1) & (flags & _DIVERSE == 0)
    starts = np.flatnonzero(is_shared & ~is_continuation)
    lengths = np.flatnonzero(is_shared & ~np.roll(is_continuation, -1)) - starts + width
    doc_keys = _document_sort_keys(block)[words.owners[starts]]
    batches = [
        slice(offset, offset + _SUFFIX_BATCH_SIZE)
        for offset in range(0, len(starts) + 1, _SUFFIX_BATCH_SIZE)
    ]
    candidates = pa.concat_tables(
        _deduplicate_suffixes(words, starts[batch], lengths[batch], doc_keys[batch])
        for batch in batches
    )
    block_ids = replies["block"].take(np.zeros(candidates.num_rows, np.int64))
    return {
        "block": block_ids,
        **dict(zip(candidates.column_names, candidates.columns, strict=True)),
    }


def _common_prefix_words(left: str, right: str) -> Column:
    word_matches = F.zip_with(
        F.split(left, " "), F.split(right, " "), lambda x, y: x.eqNullSafe(y)
    )
    return (F.array_position(word_matches, False) - 1).cast("int")


def _estimate_leaf_bytes() -> Column:
    return F.octet_length("suffix").cast("long") + _LEAF_OVERHEAD_BYTES


def _partition_by_prefix(leaves: DataFrame, group_bytes: int) -> Iterator[DataFrame]:
    """Yield disjoint subsets of the leaves, with each leaf assigned a partitioning ``prefix``.

    This is the shortest prefix whose subtree fits in ``group_bytes`` or is a single leaf. Nodes above these prefixes
    span multiple tasks, so they are resolved here by aggregation: ``repeat`` is the depth of a leaf's deepest such
    ancestor that also has a leaf from an earlier document.
    """
    pending = leaves.withColumns(
        {"prefix": F.substring_index("suffix", " ", 1), "repeat": F.lit(0)}
    )
    while True:
        subtree_stats = pending.groupBy("prefix").agg(
            F.sum(_estimate_leaf_bytes()).alias("bytes"),
            F.min("suffix").alias("lowest"),
            F.max("suffix").alias("highest"),
            F.min("document").alias("earliest"),
        )
        oversized = subtree_stats.filter(
            (F.col("bytes") > group_bytes) & (F.col("lowest") != F.col("highest"))
        )
        oversized_roots = stored(
            oversized.select(
                "prefix",
                "earliest",
                _common_prefix_words("lowest", "highest").alias("depth"),
            )
        )
        if oversized_roots.isEmpty():
            yield pending
            return
        oversized_roots = broadcast_if_small(oversized_roots)
        yield pending.join(oversized_roots, "prefix", "left_anti")
        next_level_columns = {
            "prefix": F.expr("substring_index(suffix, ' ', depth + 1)"),
            "repeat": F.when(
                F.col("earliest") < F.col("document"), F.col("depth")
            ).otherwise(F.col("repeat")),
        }
        pending = stored(
            pending.join(oversized_roots, "prefix")
            .withColumns(next_level_columns)
            .select(*pending.columns)
        )


def _search_subtrees(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("suffix")
    tree = SuffixTree(leaves["suffix"].cast(pa.binary()).to_pylist())
    repeat_lengths = np.maximum(
        tree.longest_earlier_repeats(leaves["document"].to_pylist()),
        leaves["repeat"].to_numpy(),
    )
    return pa.table(
        {
            "leaf": leaves["leaf"],
            "earliest": leaves["document"],
            "repeat": repeat_lengths,
        }
    )


def _find_longest_repeats(suffixes: DataFrame, group_bytes: int) -> DataFrame:
    """Return the ``earliest`` document and the ``repeat`` length of each distinct suffix.

    ``repeat`` is the number of the suffix's leading words that also occur in a document before ``earliest``.
    """
    leaves = stored(
        suffixes.groupBy("leaf", "suffix").agg(F.min("document").alias("document"))
    )
    total_bytes = leaves.select(F.zeroifnull(F.sum(_estimate_leaf_bytes()))).first()[0]
    num_groups = max(
        total_bytes // group_bytes + 1,
        leaves.sparkSession.sparkContext.defaultParallelism,
    )
    prefixed = reduce(DataFrame.unionByName, _partition_by_prefix(leaves, group_bytes))
    grouped = (
        prefixed.withColumn("group", F.pmod(F.xxhash64("prefix"), F.lit(num_groups)))
        .drop("prefix")
        .groupBy("group")
    )
    return stored(
        grouped.applyInArrow(
            _search_subtrees, "leaf binary, earliest long, repeat long"
        )
    )


def _remove_repeats(block: Arrays, found: pa.Table, width: int) -> Arrays:
    words = split_words(block["text"])
    row_indices = words.owners
    occurrences = found["starts"].combine_chunks()
    starts = occurrences.flatten().to_numpy()
    leaf_indices = occurrences.value_parent_indices().to_numpy()
    suffix_lengths, earliest_docs, repeat_lengths = (
        found[name].to_numpy()[leaf_indices]
        for name in ("length", "earliest", "repeat")
    )
    match_lengths = np.where(
        _document_sort_keys(block)[row_indices[starts]] > earliest_docs,
        suffix_lengths,
        repeat_lengths,
    )
    match_ends = np.zeros(len(row_indices), np.int64)
    match_ends[starts] = np.where(match_lengths >= width, starts + match_lengths, 0)
    keep_mask = np.maximum.accumulate(match_ends) <= np.arange(len(row_indices))
    kept_counts = words.total_per_text(keep_mask)

    removed_positions = np.flatnonzero(~keep_mask)
    # Gaps and islands: (position - rank) and the row index are constant within a span, and at least one increases between spans.
    group_starts = run_starts(
        removed_positions
        - np.arange(len(removed_positions))
        + row_indices[removed_positions]
    )
    span_rows = row_indices[removed_positions[group_starts]]
    span_starts = removed_positions[group_starts] - words.offsets[span_rows]
    spans = pa.record_batch(
        {
            "start": span_starts,
            "end": span_starts + np.diff(group_starts, append=len(removed_positions)),
        }
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "text": words.joined(np.flatnonzero(keep_mask), kept_counts),
        "removed": to_list_array(
            np.searchsorted(span_rows, np.arange(len(words.offsets))),
            spans.to_struct_array(),
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, group_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller id.

    Passages are matched against the original input, not the deduplicated output. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by single spaces) and ``removed`` (the
    removed spans as word offsets, end exclusive). ``group_bytes`` is the target size of the suffixes from which one
    task builds trees; it does not affect the result.

    A null text has no words. A null ``doc_id`` sorts last. Rows with the same ``doc_id``, including duplicate rows,
    are not deduplicated against each other, nor is a text deduplicated against itself. Other columns are ignored, and
    empty input returns no rows. Very long texts are searched in full and must fit in memory.
    """
    blocks = DocumentBlocks(select_ids_and_texts(docs), "doc_id long, text string")
    summarize = partial(_summarize_windows, width=min_words)
    window_requests = blocks.ask(
        ["text"],
        summarize,
        "fingerprint int, flags byte, before binary",
        _merge_window_summaries,
    )
    candidates = blocks.unpack(
        ["doc_id", "text"],
        window_requests.answer(_compute_corpus_flags, "flags byte"),
        partial(_select_candidate_suffixes, width=min_words),
        "block long, suffix string, length long, document long, starts array<long>",
    )
    suffixes = stored(candidates.withColumn("leaf", F.unhex(F.sha2("suffix", 256))))
    matches = suffixes.join(_find_longest_repeats(suffixes, group_bytes), "leaf")
    return blocks.unpack(
        ["doc_id", "text"],
        matches.select("block", "starts", "length", "earliest", "repeat"),
        partial(_remove_repeats, width=min_words),
        "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>",
    )
