"""Streaming exact deduplication with state that never expires.

Documents arrive as Parquet files, which must not be moved or deleted. The RocksDB state store has no watermark and maps
the digest of each normalised text to the ``doc_id`` and locator (file and row) of its first occurrence. It stores no
text. When digests match, both texts are fetched by locator and compared in full, so a hash collision cannot drop a
document. The state is a streaming aggregation, so duplicates are partially aggregated before the shuffle.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.llm.frames import (
    broadcast_if_small,
    select_ids_and_texts,
    filter_kept_rows,
    stored,
    temporary_folder,
    temporary_steps,
    text_hash,
    text_or_empty,
    write_parquet,
)
from hazecast.session import new_scratch_dir, session_settings, create_small_df
from hazecast.sources import folders

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_DECISION_SCHEMA = f"doc_id long, text_hash long, digest string, locator {_LOCATOR_TYPE}, first {_LOCATOR_TYPE}, collided boolean"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def normalised_text() -> Column:
    """Collapse each run of whitespace (space and U+0009 to U+000D) to one space. The pattern skips single spaces."""
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _locator() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


class DedupStream:
    """Deduplicates the Parquet file or folder at ``landing``, storing state and decisions in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._landing = landing.rstrip("/")
        self._folder = folder
        self._digest = digest

    def start(
        self, interval: str | None = None, bytes_per_batch: int = 1 << 40
    ) -> StreamingQuery:
        """Start a query that processes all new files and stops, or polls for more every ``interval`` if one is given."""
        # A file stream source accepts a single file only as a glob pattern, which also works for a folder.
        pattern = re.sub(r"([^/]+)$", r"{\1}", self._landing)
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        writer = (
            self._updates(reader.parquet(pattern))
            .writeStream.outputMode("update")
            .foreachBatch(self._decide)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            return writer.option("checkpointLocation", f"{self._folder}/state").start()

    def _updates(self, docs: DataFrame) -> DataFrame:
        """Return each incoming row as ``digest`` and ``holder``, plus each digest's first occurrence (``is_first``)."""
        # The batch timestamp is fixed and logged before the batch runs, so the first occurrence is stable, even on replay.
        occurrence = F.struct(
            F.current_timestamp().alias("arrived"),
            "doc_id",
            _locator().alias("locator"),
            text_hash(),
        )
        # Both sides of the union reuse this shuffle of narrow rows, so each text is read and hashed only once.
        rows = (
            docs.select(self._digest(normalised_text()), occurrence)
            .toDF("digest", "holder")
            .repartition("holder")
        )
        first_occurrences = rows.groupBy("digest").agg(F.min("holder").alias("holder"))
        return first_occurrences.withColumn("is_first", F.lit(True)).union(
            rows.withColumn("is_first", F.lit(False))
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the normalised ``content`` at each ``locator``. File paths are collected to the driver, as in any scan."""
        distinct_locators = stored(locators.distinct())
        files = distinct_locators.select(
            F.url_decode(F.replace("locator.file", F.lit("+"), F.lit("%2B")))
        ).distinct()
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for [file] in files.collect()
        ]
        rows = (
            self._spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(*paths)
            .withColumn("locator", _locator())
        )
        matched = rows.join(
            broadcast_if_small(distinct_locators), "locator", "left_semi"
        )
        return stored(matched.select("locator", normalised_text().alias("content")))

    def _decide(self, updates: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's decisions, free the fetched texts, and commit by publishing the attempt id."""
        commit_path = f"{self._folder}/commits/{batch_id:012d}"
        attempt_id = f"{batch_id:012d}-{uuid.uuid4().hex}"
        with temporary_steps(self._spark):
            updates = stored(updates.select("is_first", "digest", "holder.*"))
            if folders.exists(self._spark, commit_path) or updates.isEmpty():
                return
            new_rows = updates.filter("NOT is_first").select(
                "doc_id", "text_hash", "digest", "locator"
            )
            first_occurrences = updates.filter("is_first").select(
                "digest", F.col("locator").alias("first")
            )
            decisions = self._verified(
                stored(new_rows.join(first_occurrences, "digest"))
            )
            write_parquet(decisions, f"{self._folder}/decisions/attempt={attempt_id}")
        folders.publish_text(self._spark, commit_path, attempt_id)

    def _verified(self, new_rows: DataFrame) -> DataFrame:
        """Compare each candidate duplicate's text with its ``first`` occurrence, and fix ``first`` for hash collisions."""
        confirmed = new_rows.withColumn("collided", F.lit(False))
        candidates = new_rows.filter("locator != first")
        if candidates.isEmpty():
            return confirmed
        contents = self._fetch(
            candidates.select(F.explode(F.array("locator", "first")).alias("locator"))
        )
        text_pairs = candidates.join(contents, "locator").join(
            contents.toDF("first", "first_content"), "first"
        )
        collisions = stored(
            text_pairs.filter("content != first_content").select(*new_rows.columns)
        )
        if collisions.isEmpty():
            return confirmed
        return confirmed.join(collisions, "locator", "left_anti").unionByName(
            self._regrouped(collisions)
        )

    def _regrouped(self, collisions: DataFrame) -> DataFrame:
        """Regroup rows with a hash collision by their full text, together with collisions from earlier batches."""
        previous_collisions = (
            self.decisions()
            .filter("collided AND locator = first")
            .join(collisions, "digest", "left_semi")
        )
        occurrences = previous_collisions.select(
            F.lit(0).alias("is_new"), "doc_id", "locator"
        ).union(collisions.select(F.lit(1), "doc_id", "locator"))
        texts = occurrences.join(self._fetch(occurrences.select("locator")), "locator")
        first_occurrences = texts.groupBy("content").agg(
            F.min(F.struct(*occurrences.columns))["locator"].alias("first")
        )
        resolved = texts.join(first_occurrences, "content").select("locator", "first")
        return (
            collisions.drop("first")
            .join(resolved, "locator")
            .withColumn("collided", F.lit(True))
        )

    def decisions(self) -> DataFrame:
        """Return all committed rows with their ``locator`` and ``first``, the locator of their text's first occurrence."""
        if not folders.exists(self._spark, f"{self._folder}/commits"):
            return create_small_df(self._spark, [], _DECISION_SCHEMA)
        # List the commits first, so that every committed attempt's rows are complete even while the stream is running.
        committed = self._spark.read.text(
            f"{self._folder}/commits", pathGlobFilter="*[0-9]"
        ).toDF("attempt")
        rows = self._spark.read.schema(f"{_DECISION_SCHEMA}, attempt string").parquet(
            f"{self._folder}/decisions"
        )
        return rows.join(broadcast_if_small(committed), "attempt", "left_semi").drop(
            "attempt"
        )

    def groups(self) -> DataFrame:
        """Return all committed rows as ``find_exact_duplicates`` does, regardless of arrival order and batching."""
        rows = self.decisions()
        canonical_row = F.min(
            F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "locator")
        ).alias("keeper")
        groups = rows.groupBy("first").agg(
            canonical_row, F.count("*").alias("group_size")
        )
        return rows.join(
            stored(groups.filter("group_size > 1")), "first", "left"
        ).select(
            "doc_id",
            F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("keeper.locator") == F.col("locator"), F.lit(True)).alias(
                "kept"
            ),
            "digest",
            "text_hash",
        )


def find_exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Find exact duplicates among the Parquet documents at ``path`` using fresh state. Return one row per input row.

    Texts are duplicates if they are identical after collapsing each run of whitespace to one space. In each group, the
    row with the smallest ``doc_id`` is ``kept``. Every row has that row's id as ``keep_id``, the ``group_size``, the
    SHA-256 ``digest`` of its normalised text, and a ``text_hash`` that distinguishes rows with the same ``doc_id``.

    A null text is treated as empty, and a null ``doc_id`` sorts last. At most one of several identical rows is kept.
    Other columns are ignored, and empty input produces no rows. Very long texts are hashed and compared in full.
    """
    stream = DedupStream(spark, path, new_scratch_dir(spark))
    stream.start().awaitTermination()
    return stream.groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    with temporary_folder(docs.sparkSession) as landing:
        write_parquet(select_ids_and_texts(docs), landing)
        duplicate_groups = find_exact_duplicates(docs.sparkSession, landing)
    return filter_kept_rows(docs, duplicate_groups)
