"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Count each shingle's document frequency, which defines the shingle ordering and the frequency classes.
2. Generate each set's signatures from the token combinations of its prefix (see ``signatures``). Identical sets are
   collapsed into one node.
3. Verify nodes that share a signature against their full sets. Each node is first compared with one pivot per
   signature, which links a large cluster of near duplicates in a linear number of comparisons. All remaining
   cross-component pairs are then filtered and verified in tiles of bounded size. No candidate is skipped.

Shingles are compared as 64-bit hashes.
"""

import hashlib
from functools import partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.blocks import (
    Arrays,
    DocumentBlocks,
    align_responses,
    make_sum_combiner,
)
from hazecast.llm.components import connected_components
from hazecast.llm.frames import (
    broadcast_if_small,
    frees_its_steps,
    select_ids_and_texts,
    filter_kept_rows,
    stored,
    temporary_folder,
    text_hash,
)
from hazecast.llm.signatures import (
    SKETCH_WORDS,
    UNIQUE_TOKEN_LEVEL,
    frequency_levels,
    min_overlap,
    parity_sketch,
    prefix_signatures,
)
from hazecast.llm.words import (
    counts_to_offsets,
    run_starts,
    sequence_hashes,
    split_words,
)

_SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, "
    "tokens array<long>, sketch array<long>, signatures array<long>, reaches array<long>"
)


class SimilarityConfig(NamedTuple):
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``percent``.

    The other fields affect only performance, never the result. Shingles whose document frequency exceeds the first of
    ``class_limits`` are indexed in pairs, those above the second in triples, and so on. Each task compares about
    ``tile_rows`` by ``tile_rows`` postings of one signature.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (64, 4096)
    tile_rows: int = 1024


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes, and the text index and hash index of each set member."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    starts_by_length = {
        length: words.offsets[:-1][words.counts == length] for length in range(1, width)
    }
    starts_by_length[width] = words.window_starts(width)
    hashes = np.concatenate(
        [
            sequence_hashes(word_hashes, starts, length)
            for length, starts in starts_by_length.items()
        ]
    )
    distinct_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    members = np.sort(
        words.owners[np.concatenate(list(starts_by_length.values()))] << 32
        | hash_indices
    )
    members = members[run_starts(members)]
    return distinct_hashes, members >> 32, members & 0xFFFFFFFF


def _count_block_shingles(block: Arrays, width: int) -> tuple[np.ndarray, Arrays]:
    hashes, _, hash_indices = _build_shingle_sets(block["text"], width)
    # Shingles with the same bucket and fingerprint share a count. Any ordering is correct as long as all sets use it.
    return hashes, {
        "fingerprint": hashes.astype(np.int32),
        "documents": np.bincount(hash_indices).astype(np.int16),
    }


def _count_corpus_shingles(asked: Arrays) -> Arrays:
    codes = pd.factorize(asked["fingerprint"].to_numpy())[0]
    return {
        "level": frequency_levels(np.bincount(codes, asked["documents"].to_numpy()))[
            codes
        ]
    }


def _compute_block_signatures(
    block: Arrays, replies: pa.Table, similarity: SimilarityConfig
) -> Arrays:
    """Return one row per document. Sets that could match get a digest; only the first per digest gets signature data."""
    hashes, doc_indices, hash_indices = _build_shingle_sets(
        block["text"], similarity.shingle_words
    )
    num_docs = len(block["text"])
    levels = align_responses(replies)["level"][hash_indices]
    sizes = np.bincount(doc_indices, minlength=num_docs)
    shared_counts = np.bincount(
        doc_indices[levels != UNIQUE_TOKEN_LEVEL], minlength=num_docs
    )
    offsets = counts_to_offsets(sizes)
    seen_digests = set()
    columns = {
        name: [None] * num_docs
        for name in ("digest", "tokens", "sketch", "signatures", "reaches")
    }
    for row in np.flatnonzero(
        (sizes > 0) & (shared_counts >= min_overlap(sizes, similarity.percent))
    ):
        doc_slice = slice(offsets[row], offsets[row + 1])
        tokens = hashes[hash_indices[doc_slice]].view(np.int64)
        columns["digest"][row] = digest = hashlib.sha256(tokens).digest()
        if digest not in seen_digests:
            seen_digests.add(digest)
            order = np.argsort(levels[doc_slice], kind="stable")
            signatures = prefix_signatures(
                tokens[order],
                levels[doc_slice][order],
                similarity.percent,
                similarity.class_limits,
            )
            columns["tokens"][row], columns["sketch"][row] = tokens, parity_sketch(
                tokens
            )
            columns["signatures"][row], columns["reaches"][row] = np.array(
                [list(signatures), list(signatures.values())], np.int64
            )
    return {
        "doc_id": block["doc_id"],
        "text_hash": block["text_hash"],
        "size": sizes,
        **columns,
    }


def _meets_threshold(overlap: Column, percent: int) -> Column:
    """Check whether sets ``one`` and ``other`` meet the Jaccard threshold given ``overlap`` common tokens."""
    return (100 + percent) * overlap >= percent * (
        F.col("one.size") + F.col("other.size")
    )


def _is_candidate_pair(percent: int) -> Column:
    """Check whether two postings are in different components and could match if this is their first shared signature."""
    is_cross_component = F.col("one.component") != F.col("other.component")
    return is_cross_component & _meets_threshold(
        F.least("one.reach", "other.reach"), percent
    )


def _ordered_pair_columns() -> list[Column]:
    endpoints = [
        F.struct(f"{side}.node", f"{side}.component") for side in ("one", "other")
    ]
    return [F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")]


def _posting_struct(*extra_cols: str) -> Column:
    return F.struct("node", "component", "size", "reach", *extra_cols)


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one row per set and signature, with each set initialized as its own component."""
    exploded_signatures = F.inline(F.arrays_zip("signatures", "reaches")).alias(
        "signature", "reach"
    )
    return sets.select(
        "node", "size", exploded_signatures, F.col("node").alias("component")
    )


def _find_unresolved_signatures(postings: DataFrame) -> DataFrame:
    """Return signatures spanning multiple components, with their posting count, largest component and next pivot.

    The pivot is chosen from the smallest component. It is the set with the fewest rare tokens before the signature,
    and therefore the closest to the original text of a near-duplicate cluster.
    """
    pivot_candidate = F.struct(
        (F.col("size") - F.col("reach")).alias("lacking"),
        _posting_struct().alias("holder"),
    )
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("count"), F.min(pivot_candidate).alias("best")
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.sum("count").alias("holders"),
        F.max(F.struct("count", "component")).alias("largest"),
        F.min(F.struct("count", "best"))["best"]["holder"].alias("pivot"),
    )
    return stored(signature_stats.where("holders > largest.count"))


def _generate_pivot_pairs(unresolved: DataFrame, percent: int) -> DataFrame:
    pairs = unresolved.select(
        _posting_struct().alias("one"), F.col("pivot").alias("other")
    )
    return pairs.where(_is_candidate_pair(percent)).select(*_ordered_pair_columns())


def _generate_remaining_pairs(
    unresolved: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component pairs that pass the filters. Each has a node outside the largest component."""
    num_tiles = F.ceil(F.col("holders") / similarity.tile_rows)
    tiled_postings = unresolved.join(
        broadcast_if_small(sets.select("node", "sketch")), "node"
    ).select(
        "signature",
        _posting_struct("sketch")
        .withField("is_minor", F.col("component") != F.col("largest.component"))
        .alias("holder"),
        F.pmod(F.xxhash64("node"), num_tiles).alias("own_tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1)).alias("any_tile"),
    )
    left_df = tiled_postings.where("holder.is_minor").toDF(
        "signature", "one", "tile_row", "tile_column"
    )
    right_df = tiled_postings.toDF("signature", "other", "tile_column", "tile_row")
    sketch_xor = [
        F.col("one.sketch")[word].bitwiseXOR(F.col("other.sketch")[word])
        for word in range(SKETCH_WORDS)
    ]
    max_overlap = (
        F.col("one.size")
        + F.col("other.size")
        - reduce(add, map(F.bit_count, sketch_xor))
    ) / 2
    is_canonical_order = ~F.col("other.is_minor") | (
        F.col("one.node") < F.col("other.node")
    )
    joined_df = left_df.join(
        right_df.hint("merge"), ["signature", "tile_row", "tile_column"]
    )
    candidates = joined_df.where(
        is_canonical_order
        & _is_candidate_pair(similarity.percent)
        & _meets_threshold(max_overlap, similarity.percent)
    )
    return candidates.select(*_ordered_pair_columns())


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the checkpointed pairs whose full sets meet the threshold, with their ``jaccard`` index."""
    candidate_nodes = broadcast_if_small(
        pairs.select(F.explode(F.array("low.node", "high.node")).alias("node"))
    )
    candidate_sets = sets.join(candidate_nodes, "node", "left_semi").select(
        "node", F.struct("size", "tokens")
    )
    joined_df = pairs.join(
        candidate_sets.toDF("one_node", "one"), F.col("high.node") == F.col("one_node")
    )
    joined_df = joined_df.join(
        candidate_sets.toDF("other_node", "other"),
        F.col("low.node") == F.col("other_node"),
    )
    overlap = F.size(F.array_intersect("one.tokens", "other.tokens")).cast("long")
    jaccard = overlap / (F.col("one.size") + F.col("other.size") - overlap)
    return joined_df.where(_meets_threshold(overlap, percent)).select(
        "low", "high", jaccard.alias("jaccard")
    )


def _merge_components(
    components: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify the candidate pairs and return each node's component after merging the matches."""
    pairs = stored(pairs.distinct())
    if pairs.isEmpty():
        return components
    edges = _verified(pairs, sets, percent).select("high.component", "low.component")
    roots = connected_components(edges).toDF("component", "root")
    joined_df = components.join(broadcast_if_small(roots), "component", "left")
    return stored(
        joined_df.select("node", F.coalesce("root", "component").alias("component"))
    )


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node``, given distinct sets and their signatures."""
    components = sets.select("node", F.col("node").alias("component"))
    postings = _build_postings(sets)
    previous_cost = None
    while True:
        signatures = _find_unresolved_signatures(postings)
        comparisons = (F.col("holders") - F.col("largest.count")) * F.col(
            "holders"
        ).cast("double")
        num_postings, cost = signatures.select(
            F.sum("holders"), F.sum(comparisons)
        ).first()
        if not num_postings:
            return components
        unresolved = postings.join(broadcast_if_small(signatures), "signature")
        # Repeat the pivot round while the remaining cost is far from linear and the last round at least halved it.
        if previous_cost and (
            cost <= num_postings * similarity.tile_rows or 2 * cost > previous_cost
        ):
            return _merge_components(
                components,
                _generate_remaining_pairs(unresolved, sets, similarity),
                sets,
                similarity.percent,
            )
        components = _merge_components(
            components,
            _generate_pivot_pairs(unresolved, similarity.percent),
            sets,
            similarity.percent,
        )
        remaining = unresolved.where("holders > 2 AND node != pivot.node").select(
            "signature", "node", "size", "reach"
        )
        postings = stored(remaining.join(broadcast_if_small(components), "node"))
        previous_cost = cost


def _build_signature_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, the ``node`` and first row for each ``digest`` that could match, and those nodes' sets."""
    if not 0 < similarity.percent <= 100:
        raise ValueError("The similarity must be 1 to 100 percent.")
    count_shingles = partial(_count_block_shingles, width=similarity.shingle_words)
    compute_signatures = partial(_compute_block_signatures, similarity=similarity)
    with temporary_folder(docs.sparkSession) as folder:
        blocks = DocumentBlocks(
            select_ids_and_texts(docs, text_hash()),
            "doc_id long, text string, text_hash long",
            folder=folder,
        )
        counts = blocks.ask(
            ["text"],
            count_shingles,
            "fingerprint int, documents short",
            make_sum_combiner("documents"),
        )
        levels = counts.answer(_count_corpus_shingles, "level byte")
        signatures_df = blocks.unpack(
            ["doc_id", "text", "text_hash"],
            levels,
            compute_signatures,
            _SIGNATURE_SCHEMA,
        )
        rows = stored(signatures_df.withColumn("node", F.monotonically_increasing_id()))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_hash", "node"
    )
    digest_groups = rows.where(F.col("digest").isNotNull()).groupBy("digest")
    node_with_signatures = F.min(F.when(F.col("sketch").isNotNull(), F.col("node")))
    nodes = stored(
        digest_groups.agg(
            node_with_signatures.alias("node"), F.min(sort_key).alias("keeper")
        )
    )
    return (
        rows,
        nodes,
        rows.join(broadcast_if_small(nodes.select("node")), "node", "left_semi"),
    )


@frees_its_steps
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the similarity self-join: ``doc_id``, a smaller or equal ``other_id``, and their ``jaccard`` index.

    Documents with identical sets are each paired with the first of them, which represents the group in all matches
    with other sets. A cluster of near duplicates has quadratically many pairs; ``find_near_duplicates`` groups it
    without enumerating them. Edge cases are handled as in ``find_near_duplicates``.
    """
    rows, nodes, sets = _build_signature_sets(docs, similarity)
    postings = _build_postings(sets)
    candidates = _generate_remaining_pairs(
        postings.join(_find_unresolved_signatures(postings), "signature"),
        sets,
        similarity,
    )
    matches = _verified(stored(candidates.distinct()), sets, similarity.percent)
    for side in ("low", "high"):
        representatives = nodes.select("node", "keeper").toDF(
            f"{side}_node", f"{side}_keeper"
        )
        matches = matches.join(
            representatives, F.col(f"{side}.node") == F.col(f"{side}_node")
        )
    id_cols = [
        func("low_keeper", "high_keeper")["doc_id"] for func in (F.greatest, F.least)
    ]
    exact_matches = rows.join(nodes.drop("node"), "digest").where("node != keeper.node")
    exact_matches = exact_matches.select(
        "doc_id", F.col("keeper.doc_id").alias("other_id"), F.lit(1.0).alias("jaccard")
    )
    return exact_matches.union(matches.select(*id_cols, "jaccard"))


@frees_its_steps
def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a cluster of documents that match directly or transitively.

    Each document is represented by its distinct word shingles, with A-Z lowercased; a text shorter than a shingle
    counts as one shingle. The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest
    ``doc_id``), ``kept`` (true for one row per cluster, which has that ID), and ``text_hash``, which distinguishes
    rows with the same ``doc_id``.

    A null text or a text without words has no shingles and matches nothing. A null ``doc_id`` sorts last. Each row is
    a separate document, so duplicate rows match each other. Other columns are ignored, and empty input returns no
    rows. Very long texts are compared on all their shingles, which must fit in memory.
    """
    rows, nodes, sets = _build_signature_sets(docs, similarity)
    members = nodes.join(broadcast_if_small(_find_components(sets, similarity)), "node")
    representatives = stored(
        members.groupBy("component").agg(F.min("keeper").alias("keeper"))
    )
    digest_lookup = stored(
        members.drop("keeper")
        .join(broadcast_if_small(representatives), "component")
        .select("digest", "keeper")
    )
    singletons = rows.where(F.col("digest").isNull())
    clustered_df = rows.join(broadcast_if_small(digest_lookup), "digest").unionByName(
        singletons, allowMissingColumns=True
    )
    return clustered_df.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("keeper.node") == F.col("node"), F.lit(True)).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns. A duplicate row is kept at most once."""
    return filter_kept_rows(docs, find_near_duplicates(docs, similarity))
