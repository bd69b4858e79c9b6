"""Streaming sources and a helper for starting streaming queries against a warehouse."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazecast.schema import TableSpec
from hazecast.session import new_scratch_dir
from hazecast.sources import folders
from hazecast.sources.inputs import (
    normalize_corrupt_records,
    get_landing_schema,
    get_parquet_path,
    read_table,
)
from hazecast.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the JSON Lines responses that a poller writes to ``landing_dir``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return normalize_corrupt_records(
        spark.readStream.schema(get_landing_schema())
        .options(**options)
        .json(landing_dir)
    )


def landed_rows(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in ``landing_dir``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(spec.schema).options(**options).parquet(landing_dir)


def replay_as_stream(
    spark: SparkSession,
    base_dir: str,
    spec: TableSpec,
    arrival_col: str,
    fan_out: bool = False,
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches.

    Plain Parquet data with enough files is streamed in place. Anything else is first copied to files range-partitioned
    by ``arrival_col``. With ``fan_out``, batches with fewer files than cores are repartitioned across all cores.
    """
    df = read_table(spark, base_dir, spec)
    source_path = get_parquet_path(base_dir, spec)
    num_files = len(df.inputFiles())
    num_cores = spark.sparkContext.defaultParallelism
    if num_files < REPLAY_BATCHES or not folders.exists(spark, source_path):
        source_path = new_scratch_dir(spark)
        num_files = REPLAY_BATCHES * max(df.rdd.getNumPartitions(), 1)
        df.repartitionByRange(num_files, arrival_col).write.parquet(source_path)
    files_per_batch = math.ceil(num_files / REPLAY_BATCHES)
    stream_df = landed_rows(spark, source_path, spec, files_per_batch)
    return (
        stream_df.repartition(num_cores)
        if fan_out and files_per_batch < num_cores
        else stream_df
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``, resuming from the checkpoint for ``name``.

    With a trigger ``interval`` such as "1 minute", the query runs indefinitely. Otherwise it stops once caught up.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.root}/stream_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
