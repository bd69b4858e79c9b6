"""Spark session setup, shared scratch storage, and concurrent execution of independent Spark actions."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.sources import folders

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A streaming micro-batch runs more distinct plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep the last value for duplicate JSON keys. The parsing code also enables this in any other session.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_ACTIONS = 12
# Below this many bytes per core, Parquet input has too few row groups to keep all cores busy.
SMALL_INPUT_BYTES_PER_CORE = 8 * 1024 * 1024


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Results do not depend on any of these settings."""
    builder = SparkSession.builder.appName("hazecast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session config for actions and streams started in this context, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hazecast-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_dir(spark)}/hazecast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # toDF assigns new attribute IDs, avoiding ambiguous columns when the result is joined back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def observed(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return ``rows`` with observed metrics, and a callable that fetches them after the write without an extra job.

    Do not shuffle the result: Spark only avoids double-counting re-executed tasks in a job's final stage.
    """
    observation = Observation()
    metrics_json = F.to_json(
        F.struct(*[expr.alias(name) for name, expr in aggregates.items()])
    ).alias("values")
    return rows.observe(observation, metrics_json), lambda: dict.fromkeys(
        aggregates
    ) | json.loads(observation.get["values"])


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with aggregate metrics collected in the same pass."""
    observed_df, get_metrics = observed(rows, **aggregates)
    return materialize(observed_df), get_metrics()


def repartition_if_small(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work. Larger input is not shuffled."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if not 0 < len(files) < cores:
        return rows
    is_small = (
        sum(folders.get_total_bytes(spark, unquote(file)) for file in files)
        < cores * SMALL_INPUT_BYTES_PER_CORE
    )
    return rows.repartition(cores, *partition_cols) if is_small else rows


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as metrics or a model, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently, starting them in order, and return their results.

    On failure, pending actions are cancelled and the exception is raised once the running actions have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]
