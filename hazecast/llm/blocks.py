"""Look up corpus-wide values for keys that far outnumber the documents, such as words or shingles.

A join with one row per key and document would shuffle many times the corpus size. Instead, documents are stored in
*blocks* of a few megabytes, each a single row of array columns. A block sends each distinct key once, to the *bucket*
that owns the key's hash range. Responses come back in request order, so keys do not need to carry a sender ID.

Each sender writes to at most ``fan_out`` receivers. With more buckets than that, keys are shuffled in several hops: a
*relay* receives one hash range from a group of senders, combines equal keys, and forwards them in narrower ranges. The
rows per hop therefore grow only linearly with the corpus, and the rows per receiver stay bounded, even for a hot key
that occurs in every block.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from hazecast.llm.frames import stored
from hazecast.llm.words import (
    CHUNK_BYTES,
    HASH_FACTOR,
    split_batches,
    to_list_array,
    counts_to_offsets,
    run_starts,
)

# Lowers the text size per block, for memory-constrained executors.
BLOCK_BYTES_SETTING = "spark.hazecast.blockBytes"
BLOCKS_PER_BUCKET = 2
FAN_OUT_SETTING = "spark.hazecast.fanOut"
DEFAULT_FAN_OUT = 128
_ADDRESS_SCHEMA = "block long, bucket long"
# The leading bits of a key's hash, sent along with the key on every hop that ends at a relay.
_ROUTE, _ROUTE_BITS = "route", 32

Arrays = Mapping[str, pa.Array | np.ndarray]
# Takes the arrays, the sort indices that group equal keys, and the start of each group in that order. Returns one
# aggregated value per key for every array except the key array.
Combiner = Callable[[Arrays, np.ndarray, np.ndarray], Arrays]


def _array_schema(key_schema: str, element_schema: str) -> StructType:
    """Build a schema of the key fields followed by one array column per element field.

    Binary elements must not contain spaces. They are stored space-delimited, which takes a third of an array's bytes.
    """
    array_fields = [
        (
            field
            if field.dataType == BinaryType()
            else StructField(field.name, ArrayType(field.dataType))
        )
        for field in StructType.fromDDL(element_schema)
    ]
    return StructType([*StructType.fromDDL(key_schema), *array_fields])


def _pack_arrays(
    offsets: np.ndarray, arrays: Arrays, fields: list[pa.Field]
) -> Iterator[pa.Array]:
    for field in fields:
        list_array = to_list_array(offsets, arrays[field.name])
        yield (
            pc.binary_join(list_array, " ").cast(field.type)
            if field.type == pa.binary()
            else list_array
        )


def flatten_array_columns(table: pa.Table) -> dict[str, pa.Array]:
    """Flatten each array column into a single array, in row order."""
    columns = (
        pc.split_pattern(column, " ") if column.type == pa.binary() else column
        for column in table.columns
    )
    named_columns = zip(table.column_names, columns, strict=True)
    return {
        name: column.combine_chunks().flatten()
        for name, column in named_columns
        if pa.types.is_list(column.type)
    }


def align_responses(responses: pa.Table) -> dict[str, np.ndarray]:
    """Return a block's responses in the order of the keys it sent."""
    arrays = flatten_array_columns(responses.sort_by("bucket"))
    return {
        name: values.to_numpy(zero_copy_only=False) for name, values in arrays.items()
    }


def make_sum_combiner(name: str) -> Combiner:
    return lambda asked, order, starts: {
        name: np.add.reduceat(asked[name].to_numpy()[order], starts, dtype=np.int64)
    }


class _ShuffleStage(NamedTuple):
    """One shuffle hop, with a receiver for each pair of hash range (``ranges``) and sender group (``teams``)."""

    ranges: int
    teams: int
    schema: StructType

    def messages(
        self, sender: int, routes: np.ndarray, arrays: Arrays
    ) -> pa.RecordBatch:
        """Build one message row per receiver. Keys must be sorted by ascending ``routes``."""
        # The high bits of a block ID hold the partition ID of the task that created it.
        sender_group = ((sender >> 33) * int(HASH_FACTOR) + sender) % self.teams
        receivers = (routes * self.ranges >> _ROUTE_BITS) * self.teams + sender_group
        schema = to_arrow_schema(self.schema)
        starts = run_starts(receivers)
        payload = _pack_arrays(
            np.append(starts, len(routes)), {**arrays, _ROUTE: routes}, list(schema)[2:]
        )
        return pa.record_batch(
            [np.full(len(starts), sender), receivers[starts], *payload], schema
        )


def _group_by_key(
    asked: pa.Table,
) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Group a relay's requests into ``Combiner`` arguments. Key order is deterministic for a given row order."""
    arrays = flatten_array_columns(asked)
    keys = (
        arrays[_ROUTE].to_numpy() << 31
        | arrays[asked.column_names[2]].dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(keys)
    return arrays, order, run_starts(keys[order])


def _forward_requests(
    asked: pa.Table, hop: _ShuffleStage, combine: Combiner
) -> pa.Table:
    arrays, order, starts = _group_by_key(asked.sort_by("block"))
    key_col = asked.column_names[2]
    routes = arrays[_ROUTE].to_numpy()[order[starts]]
    combined = {
        key_col: arrays[key_col].take(order[starts]),
        **combine(arrays, order, starts),
    }
    return pa.table(hop.messages(asked["bucket"][0].as_py(), routes, combined))


def _build_responses(asked: pa.Table, arrays: Arrays, schema: pa.Schema) -> pa.Table:
    offsets = counts_to_offsets(pc.list_value_length(asked.columns[2]).to_numpy())
    return pa.table(
        [
            asked["block"],
            asked["bucket"],
            *_pack_arrays(offsets, arrays, list(schema)[2:]),
        ],
        schema,
    )


def _relay_responses(
    asked: pa.Table, responses: pa.Table, schema: pa.Schema
) -> pa.Table:
    asked = asked.sort_by("block")
    _, order, starts = _group_by_key(asked)
    key_ids = np.empty_like(order)
    key_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return _build_responses(
        asked,
        {name: values[key_ids] for name, values in align_responses(responses).items()},
        schema,
    )


def _apply_per_bucket(
    messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    return messages.groupBy("bucket").applyInArrow(lambda asked: func(asked), schema)


class ShuffledRequests(NamedTuple):
    """Request messages for all ``hops``, from a ``block`` or relay to a relay or, in the last hop, to a ``bucket``."""

    hops: list[DataFrame]

    def per_bucket(self, func: Callable[[Arrays], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the requests in each bucket and return the resulting rows."""
        return _apply_per_bucket(
            self.hops[-1], lambda asked: func(flatten_array_columns(asked)), schema
        )

    def answer(
        self, handler: Callable[[Arrays], Arrays], element_schema: str
    ) -> DataFrame:
        """Compute the responses, route them back to their blocks and return them materialized.

        ``handler`` receives all requests in one bucket and returns arrays of the same length.
        """
        schema = _array_schema(_ADDRESS_SCHEMA, element_schema)
        arrow_schema = to_arrow_schema(schema)
        responses = _apply_per_bucket(
            self.hops[-1],
            lambda asked: _build_responses(
                asked, handler(flatten_array_columns(asked)), arrow_schema
            ),
            schema,
        )
        for messages in reversed(self.hops[:-1]):
            relays = messages.groupBy("bucket").cogroup(
                stored(responses).groupBy("block")
            )
            responses = relays.applyInArrow(
                lambda asked, received: _relay_responses(asked, received, arrow_schema),
                schema,
            )
        return stored(responses)


class DocumentBlocks:
    """Documents stored in blocks. ``pack`` converts a chunk of document rows into arrays matching ``element_schema``."""

    def __init__(
        self,
        docs: DataFrame,
        element_schema: str,
        pack: Callable[[pa.RecordBatch], Arrays] = lambda batch: batch,
        folder: str | None = None,
    ):
        spark = docs.sparkSession
        block_bytes = min(
            int(spark.conf.get(BLOCK_BYTES_SETTING, str(CHUNK_BYTES))), CHUNK_BYTES
        )
        schema = _array_schema("text_bytes long", element_schema)
        arrow_schema = to_arrow_schema(schema)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, block_bytes):
                arrays = pack(chunk)
                columns = [
                    to_list_array(np.array([0, len(arrays[name])]), arrays[name])
                    for name in arrow_schema.names[1:]
                ]
                yield pa.record_batch(
                    [[pc.sum(pc.binary_length(chunk["text"])).as_py()], *columns],
                    arrow_schema,
                )

        packed_df = docs.mapInArrow(pack_batches, schema)
        self.rows = stored(
            packed_df.withColumn("block", F.monotonically_increasing_id()), folder
        )
        num_blocks, text_bytes = self.rows.select(
            F.count("*"), F.zeroifnull(F.sum("text_bytes"))
        ).first()
        self._fan_out = max(
            int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))), 2
        )
        min_buckets = min(
            num_blocks, spark.sparkContext.defaultParallelism, self._fan_out
        )
        self._buckets = max(
            text_bytes // (BLOCKS_PER_BUCKET * block_bytes) + 1,
            num_blocks // self._fan_out,
            min_buckets,
        )

    def _hops(self, element_schema: str) -> Iterator[_ShuffleStage]:
        num_hops = next(n for n in count(1) if self._fan_out**n >= self._buckets)
        radix = min(math.ceil(self._buckets ** (1 / num_hops)), self._fan_out)
        key_field, *value_fields = StructType.fromDDL(element_schema)
        # Widen integers to long, since values combined by relays may overflow the types that suffice for one block.
        widened = [
            (
                StructField(f.name, LongType())
                if isinstance(f.dataType, IntegralType)
                else f
            )
            for f in value_fields
        ]
        for hop in range(1, num_hops + 1):
            fields = [
                key_field,
                *(value_fields if hop == 1 else widened),
                *([StructField(_ROUTE, LongType())] if hop < num_hops else []),
            ]
            yield _ShuffleStage(
                radix**hop,
                radix ** (num_hops - hop),
                _array_schema(_ADDRESS_SCHEMA, StructType(fields).toDDL()),
            )

    def ask(
        self,
        columns: list[str],
        build_request: Callable[[Arrays], tuple],
        element_schema: str,
        combine: Combiner,
    ) -> ShuffledRequests:
        """Shuffle arrays matching ``element_schema``, whose first field is the key, to the buckets that own the keys.

        ``build_request`` receives a block's ``columns`` and returns the 64-bit hashes of its keys, in ascending order,
        and the arrays to send.
        """
        first_hop, *later_hops = self._hops(element_schema)

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[index : index + 1]
                for batch in batches
                for index in range(batch.num_rows)
            ):
                hashes, arrays = build_request(flatten_array_columns(pa.table(row)))
                routes = (hashes >> np.uint64(64 - _ROUTE_BITS)).astype(np.int64)
                yield first_hop.messages(row["block"][0].as_py(), routes, arrays)

        hop_dfs = []
        messages = self.rows.select("block", *columns).mapInArrow(
            build_messages, first_hop.schema
        )
        for hop in later_hops:
            hop_dfs.append(stored(messages))
            messages = _apply_per_bucket(
                hop_dfs[-1],
                partial(_forward_requests, hop=hop, combine=combine),
                hop.schema,
            )
        return ShuffledRequests([*hop_dfs, messages])

    def unpack(
        self,
        columns: list[str],
        messages: DataFrame,
        func: Callable[[Arrays, pa.Table], Arrays],
        schema: str,
    ) -> DataFrame:
        """Convert blocks back to regular rows. ``func`` receives a block's ``columns`` and its rows of ``messages``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def unpack_block(block: pa.Table, received: pa.Table) -> pa.Table:
            return pa.table(
                dict(func(flatten_array_columns(block), received)), arrow_schema
            )

        blocks = self.rows.select("block", *columns).groupBy("block")
        return blocks.cogroup(messages.groupBy("block")).applyInArrow(
            unpack_block, schema
        )
