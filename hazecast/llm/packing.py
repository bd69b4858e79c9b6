"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hazecast.llm import bin_completion
from hazecast.llm.frames import WorkerCache, select_ids_and_texts, stored
from hazecast.llm.tokenization import ByteLevelEncoder
from hazecast.llm.words import split_batches, counts_to_offsets, ranges

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Once this limit is reached, each task packs several shards sequentially.
_MAX_TASKS = 50_000


def _split_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = ranges(np.zeros_like(token_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = (counts_to_offsets(ends - starts) * _ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype(_ID_TYPE)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text with a byte-level tokenizer, append ``end_id``, and split documents longer than ``capacity``.

    Each piece has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first piece may be shorter than ``capacity``.

    Null or empty text gives one piece containing ``end_id``. Every row is treated as a separate document, even if it
    is a duplicate or its ``doc_id`` is null. Other columns are ignored, and empty input gives no pieces.
    """
    encoder = WorkerCache(docs.sparkSession, ByteLevelEncoder(tokenizer))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            token_ids, offsets = encoder.value.encode(chunk["text"])
            yield _split_token_ids(
                chunk["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    return select_ids_and_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _assign_shards(rows: DataFrame, num_shards: int) -> DataFrame:
    """Assign each distinct ``row`` to shards (``lot``), spreading duplicates round-robin as a count of ``copies``."""
    salt = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(num_shards))))
    salted = (
        rows.groupBy("row")
        .count()
        .withColumn("identity", F.xxhash64("row"))
        .withColumn("share", salt)
    )
    return salted.select(
        "row",
        "row.length",
        "identity",
        ((F.pmod("identity", F.lit(num_shards)) + F.col("share")) % num_shards).alias(
            "lot"
        ),
        F.expr(f"(count - share) DIV {num_shards} + 1").alias("copies"),
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    shard = shard.sort_by([("length", "ascending"), ("identity", "ascending")])
    pieces = shard.take(
        np.repeat(np.arange(shard.num_rows), shard["copies"].to_numpy())
    )
    lengths = pieces["length"].to_numpy()
    if not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
    bins = bin_completion.pack(
        lengths.tolist(), capacity, steps_per_piece * len(lengths)
    )
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_counts = [len(items) for items in bins]
    bin_indices = np.repeat(np.arange(len(bins)), slot_counts)
    shard_offsets = counts_to_offsets(slot_lengths)
    offsets = (
        shard_offsets[:-1] - shard_offsets[counts_to_offsets(slot_counts)[bin_indices]]
    )
    # Assign the nth shortest piece to the nth shortest slot.
    order = np.argsort(slot_lengths, kind="stable")
    sequence_ids = (pieces["lot"][0].as_py() << 32) + bin_indices
    return pa.table(
        {
            "row": pieces["row"],
            "sequence_id": sequence_ids[order],
            "offset": offsets[order],
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, lot_size: int = 20_000, steps_per_piece: int = 200
) -> DataFrame:
    """Bin-pack rows with a ``length`` of 1 to ``capacity`` into sequences, adding ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into shards of about ``lot_size`` rows, so each shard has the corpus's length
    distribution. Each shard is packed by bin completion, which never does worse than best fit; ``steps_per_piece``
    only limits the search for a better packing. Offsets are contiguous from 0, and the result is deterministic.

    Duplicate rows are all packed, spread evenly across shards. Other columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input gives no rows.
    """
    rows = stored(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )
    num_shards = rows.count() // lot_size + 1
    schema = StructType(
        [*rows.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    # Shards are small but CPU-intensive, so adaptive query execution must not coalesce their partitions.
    by_shard = (
        _assign_shards(rows, num_shards)
        .repartition(min(2 * num_shards, _MAX_TASKS), "lot")
        .groupBy("lot")
    )
    packed = by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, steps_per_piece), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated binary ``ids``, their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
