"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from itertools import batched, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.words import split_batches
from hazecast.session import new_scratch_dir, session_settings
from hazecast.sources import folders

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum size of a broadcast lookup table, measured as serialized JSON.
BROADCAST_BYTES_SETTING = "spark.hazecast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

_WRITE_CONF = {
    # Shuffle files are not needed once a step is checkpointed, so only one step's files are on disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# A single row can be several megabytes, so the writer must check its buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_ROWS_PER_BATCH = 256
# Temporary folder for the intermediate checkpoints of the currently running operator.
_checkpoint_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)

CheckpointFn = Callable[[DataFrame], DataFrame]


class WorkerCache[T]:
    """A bounded-size object, such as a tokenizer, deserialized once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, obj: T):
        # A plain broadcast would serialize the object but not its class definition.
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(obj)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "helper" not in cache:
            cache["helper"] = cloudpickle.loads(cache["pickled"])
        return cache["helper"]


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, path = folders.locate(spark, folder)
    file_system.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder in shared storage for corpus-sized data, and delete it on exit."""
    folder = new_scratch_dir(spark)
    try:
        yield folder
    finally:
        _remove_scratch(spark, folder)


def _new_checkpoint_folder(spark: SparkSession) -> str:
    return (
        f"{_checkpoint_folder.get()}/{uuid.uuid4().hex}"
        if _checkpoint_folder.get()
        else new_scratch_dir(spark)
    )


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint ``rows`` to a new Parquet folder in shared storage, so the result survives executor loss."""
    spark = rows.sparkSession
    folder = folder or _new_checkpoint_folder(spark)
    write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a version of ``stored`` for intermediate results, and delete all its checkpoints on exit."""
    step_ids = count()
    with temporary_folder(spark) as folder:
        yield lambda rows: stored(rows, f"{folder}/step-{next(step_ids)}")


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that ``stored`` wrote in this context without an explicit folder."""
    with temporary_folder(spark) as scratch_folder:
        token = _checkpoint_folder.set(scratch_folder)
        try:
            yield
        finally:
            _checkpoint_folder.reset(token)


def _checkpoint_final_result(
    spark: SparkSession, build_result: Callable[[], DataFrame], folder: str
) -> DataFrame:
    with temporary_steps(spark):
        return stored(build_result(), folder)


def frees_its_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a document operator to checkpoint its narrow result and delete its intermediate checkpoints."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        spark = docs.sparkSession
        return _checkpoint_final_result(
            spark,
            partial(operator, docs, *args, **kwargs),
            _new_checkpoint_folder(spark),
        )

    return wrapper


def apply_checkpointed_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, checkpointing after each one. Only the final checkpoint remains on disk."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = new_scratch_dir(spark)
        rows = _checkpoint_final_result(spark, partial(step, rows), folder)
        if previous_folder:
            _remove_scratch(spark, previous_folder)
        previous_folder = folder
    return rows


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new Parquet folder with skew join optimization and shuffle file cleanup enabled."""
    with session_settings(rows.sparkSession, _WRITE_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(folder)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Measure a checkpointed DataFrame and add a broadcast hint if it is within the size limit.

    Otherwise add a sort-merge join hint, so adaptive query execution can split hot keys across tasks.
    """
    size_bytes = (
        lookup_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    max_bytes = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        F.broadcast(lookup_df) if size_bytes <= max_bytes else lookup_df.hint("merge")
    )


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[list[dict]]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` in row order, in batches of at most a few megabytes of ``text``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    has_text = "text" in rows.columns

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            batch.to_pylist()
            for batch in (split_batches(batches) if has_text else batches)
        )
        return (
            pa.RecordBatch.from_pylist(chunk, arrow_schema)
            for chunk in batched(results, _ROWS_PER_BATCH)
        )

    return rows.mapInArrow(map_partition, schema)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_ids_and_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` (empty if null) and ``extra_cols``, so other columns cannot conflict."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *extra_cols
    )


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def filter_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` to keep, given each row's ``doc_id``, ``text_hash`` and ``kept`` flag.

    At most one row is kept per (``doc_id``, ``text_hash``) key. Only keys with a dropped row are joined to the
    documents, and only duplicate keys are ranked, so no other text is shuffled as long as few rows are dropped.
    """
    grouped = decisions_df.groupBy(F.struct("doc_id", "text_hash").alias("identity"))
    dropped_keys = stored(
        grouped.agg(
            F.max("kept").alias("has_twins"), F.min("kept").alias("kept")
        ).where("NOT kept")
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    keyed_df = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    kept_df = keyed_df.join(
        broadcast_if_small(dropped_keys.select("identity")), "identity", "left_anti"
    )
    if not dropped_keys.where("has_twins").isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(dropped_keys.where("has_twins")), "identity", "left_semi"
        )
        # Spark also applies this limit before the shuffle, so a heavily duplicated row is shuffled once per task.
        row_number = F.expr(
            "row_number() OVER (PARTITION BY identity ORDER BY xxhash64(CAST(row AS string)))"
        )
        kept_df = kept_df.union(
            duplicates_df.withColumn("place", row_number)
            .where("place = 1")
            .drop("place")
        )
    return kept_df.select("row.*")
