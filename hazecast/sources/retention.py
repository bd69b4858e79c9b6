"""Track and vacuum data that later writes to a table have replaced.

Every commit records its timestamp and the directories it retired, so any later process can list expired data. A process
only deletes directories that it wrote itself; the rest is left to the storage administrator.

A job that fails between writing and committing leaves orphaned directories. They are named after their target revision
and count as replaced once another write commits that revision, because they can no longer be committed. Until then they
are indistinguishable from an in-progress write and are left alone. The same applies to the uncommitted files of a job
that was killed mid-write.
"""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import to_epoch_micros
from hazecast.session import create_small_df
from hazecast.sources import folders

REPLACED_DATA_SCHEMA = (
    "location string, replaced_at timestamp, files bigint, bytes bigint"
)

# Per table, maps each directory this process wrote to its replacement time, or None while the table may still use it.
_owned_folders: dict[str, dict[str, int | None]] = defaultdict(dict)


def _extract_revision(path_col: str) -> Column:
    return F.substring_index(path_col, "-", 1)


def _get_uncommitted_sizes(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the sizes of the ``_temporary`` directories of killed or running writes, which Spark's readers skip."""
    file_system, pattern = folders.locate(spark, f"{table_path}/data/*/_temporary")
    sizes = []
    for path in (status.getPath() for status in file_system.globStatus(pattern) or ()):
        summary = file_system.getContentSummary(path)
        sizes.append(
            (
                f"data/{path.getParent().getName()}/_temporary",
                summary.getFileCount(),
                summary.getLength(),
            )
        )
    return create_small_df(
        spark, sizes, "folder string, files bigint, bytes bigint"
    ).filter("files > 0")


def list_replaced_data(spark: SparkSession, table_path: str) -> DataFrame:
    """List non-empty retired or orphaned directories as ``REPLACED_DATA_SCHEMA`` rows, without opening data files."""
    reader = spark.read.schema("written_at bigint, retired array<string>, write string")
    manifests_df = reader.json(
        f"{table_path}/index", multiLine=True, pathGlobFilter="*.json"
    )
    commits_df = manifests_df.withColumn(
        "replaced_at", F.timestamp_micros("written_at")
    )
    files_df = spark.read.load(
        f"{table_path}/data", "binaryFile", recursiveFileLookup=True
    )
    sizes_df = files_df.groupBy(
        F.regexp_extract("path", "(data/[^/]+/[^/]+)/[^/]+$", 1).alias("folder")
    ).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    retired_df = commits_df.select(
        F.explode("retired").alias("folder"), "replaced_at"
    ).join(sizes_df, "folder")
    attempts_df = sizes_df.union(_get_uncommitted_sizes(spark, table_path)).join(
        commits_df, _extract_revision("folder") == _extract_revision("write")
    )
    orphaned_df = attempts_df.filter(~F.startswith("folder", "write"))
    columns = [
        F.concat(F.lit(f"{table_path}/"), "folder").alias("location"),
        "replaced_at",
        "files",
        "bytes",
    ]
    return retired_df.select(columns).union(orphaned_df.select(columns))


def record_write(table_path: str, written_dirs: Iterable[str]) -> None:
    _owned_folders[table_path] |= dict.fromkeys(written_dirs)


def record_commit(
    table_path: str, write_dir: str, retired_dirs: Iterable[str], written_at: int
) -> None:
    owned, revision = _owned_folders[table_path], write_dir.partition("-")[0]
    orphaned = {
        folder
        for folder in list(owned)
        if folder.startswith(f"{revision}-") and not folder.startswith(write_dir)
    }
    owned |= dict.fromkeys(owned.keys() & retired_dirs | orphaned, written_at)


def vacuum_replaced_data(
    spark: SparkSession, table_path: str, cutoff: datetime
) -> tuple[int, int]:
    """Delete data this process wrote and replaced at or before ``cutoff``. Return the file and byte counts freed."""
    owned = _owned_folders[table_path]
    cutoff_micros = to_epoch_micros(cutoff)
    num_files = num_bytes = 0
    for folder in [
        folder
        for folder, replaced_at in owned.items()
        if replaced_at is not None and replaced_at <= cutoff_micros
    ]:
        file_system, path = folders.locate(spark, f"{table_path}/{folder}")
        if file_system.exists(path):
            summary = file_system.getContentSummary(path)
            num_files = num_files + summary.getFileCount()
            num_bytes = num_bytes + summary.getLength()
            file_system.delete(path, True)
        del owned[folder]
    return num_files, num_bytes
