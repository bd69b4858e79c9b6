"""Keyed, copy-on-write tables on plain Parquet directories.

Parquet has no ``MERGE``, and overwriting a partition in place loses data if the job fails partway. Each change therefore
writes the affected partitions to a new directory, then commits a small manifest listing the directories that now make
up the table::

    <table>/data/00000002-<random id>/part=2025-03-01/*.parquet
    <table>/index/00000002.json

A failed job leaves the table unchanged, and previously read DataFrames stay valid because writes never delete data.
The manifest also records the commit time, retired directories and write metrics for later processes. A table supports
one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from itertools import chain, count, takewhile
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from hazecast.functions.clock import local_date, to_epoch_micros
from hazecast.operators.keyed import keep_last
from hazecast.operators.ranking import rank_and_union
from hazecast.operators.slices import SLICE_COLUMN
from hazecast.schema import TableSpec
from hazecast.session import observed
from hazecast.sources import folders, retention

_PARTITION_COL = "part"
_UNPARTITIONED = "all"
# A DataFrame with this column is already clustered by table partition and is written without another shuffle.
_STAGING_PARTITION_COL = "_gathered_part"


class _Manifest(NamedTuple):
    """Table state after ``revision`` commits: each partition's directories and the highest surrogate ID so far.

    ``written_at`` is the commit time in epoch microseconds, and ``retired`` lists the directories the commit replaced.
    ``counts`` holds metrics for upserts only. ``write`` is the data directory of the attempt that won this revision.
    """

    revision: int
    partitions: dict[str, list[str]]
    highest_id: int | None = None
    written_at: int = 0
    retired: Sequence[str] = ()
    counts: dict[str, int] | None = None
    write: str | None = None


def _merge_by_key(
    combined_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    keep: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate existing and new rows to the last per key by ``order_cols``, preserving existing ``keep`` values."""
    preserved_aggs = {
        name: F.coalesce(F.min_by(name, "_is_new"), F.max(name)) for name in keep
    }
    origin_flags = {"_is_given": F.max("_is_new"), "_is_inserted": F.min("_is_new")}
    return keep_last(
        combined_df,
        key_cols,
        *order_cols,
        **preserved_aggs,
        **origin_flags,
        **extra_aggs,
    )


def _build_upsert_metrics(**metrics: Column) -> dict[str, Column]:
    """Build the conditions that an upsert counts over the output of ``_merge_by_key``."""
    metrics |= {"inserted": F.col("_is_inserted"), "replaced": ~F.col("_is_inserted")}
    return {name: F.col("_is_given") & condition for name, condition in metrics.items()}


class Table:
    """A table stored at ``path``. Reads return the rows from ``initial`` until the first write copies them in.

    If the initial rows can contain duplicate keys, ``unique`` deduplicates them, keeping the highest surrogate ID.

    Unless ``partitions`` is given, a write evaluates its input twice, first to find the affected partitions, so
    materialize expensive inputs. Missing columns are stored as null. Commits are timestamped with ``clock``, which
    defaults to the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: Callable[[], DataFrame | None] = lambda: None,
        clock: datetime | None = None,
        unique: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.layout = spec
        self.clock = clock
        self._schema = StructType.fromDDL(spec.schema)
        self._key = list(spec.key)
        self._initial = initial
        self._unique = unique

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.revision() > 0

    def revision(self) -> int:
        """Return the number of commits. Uses binary search because streams create too many manifests to list."""

        def is_missing(revision: int) -> bool:
            return not folders.exists(self.spark, self._index_path(revision))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def changed_since(self, revision: int) -> set[str]:
        """Return the partitions added, modified or emptied after ``revision``."""
        previous = self._index(revision).partitions
        current = self._index().partitions
        return {
            name
            for name in previous | current
            if previous.get(name) != current.get(name)
        }

    def highest_id(self) -> int:
        """Return the high-water mark of all surrogate IDs the table has ever held."""
        manifest = self._index()
        if manifest.highest_id is not None:
            return manifest.highest_id
        return self._highest_id_in(self._with_repeats() or self._rows(manifest, None))

    def key_count(self) -> int:
        """Return the number of distinct keys. Runs a Spark job unless the last commit recorded upsert metrics."""
        manifest = self._index()
        return (
            manifest.counts["keys"] if manifest.counts else self._count_keys(manifest)
        )

    def counts_at(self, commit_time: datetime) -> dict[str, int]:
        """Return the metrics of the first upsert that any process committed at ``commit_time``, or an empty dict."""
        commit_micros = to_epoch_micros(commit_time)
        newest_first = map(self._index, range(self.revision(), 0, -1))
        recent = takewhile(
            lambda manifest: manifest.written_at >= commit_micros, newest_first
        )
        return [
            {},
            *(
                manifest.counts
                for manifest in recent
                if manifest.counts and manifest.written_at == commit_micros
            ),
        ][-1]

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        column = self.layout.partition_by
        if column is None:
            return F.lit(_UNPARTITIONED)
        is_timestamp = isinstance(self._schema[column].dataType, TimestampType)
        return (local_date(column) if is_timestamp else F.col(column)).cast("string")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to ``partitions``."""
        return self._rows(self._index(), partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. These are dates or model versions, so the set is small."""
        if self.layout.partition_by is None:
            return {_UNPARTITIONED}
        return {row[0] for row in df.select(self.partition()).distinct().collect()}

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._publish(self._index(), {}, df)

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, emptying any for which it has no rows."""
        is_unaffected = ~self.partition().isin(list(partitions))
        self._rewrite(
            lambda: partitions,
            lambda existing_df: existing_df.filter(is_unaffected).unionByName(
                self._conform(df)
            ),
        )

    def upsert(
        self,
        df: DataFrame,
        newest_by: Sequence[str] = (),
        keep: Sequence[str] = (),
        partitions: Collection[str] | None = None,
        deferred: Mapping[str, Column] | None = None,
        **metrics: Column,
    ) -> None:
        """Insert or replace whole rows by key.

        With ``newest_by``, the existing or new row with the greatest values in those columns wins, so ``df`` may
        contain duplicate keys and batches may arrive in any order. A replaced row retains its non-null ``keep`` values.
        The ``deferred`` columns are computed from the table's columns, and only for the new rows that win.

        The commit records how many distinct keys of ``df`` were ``inserted`` and ``replaced``, and how many satisfy
        each condition in ``metrics``. ``counts_at`` returns these counts along with the table's total ``keys``.
        """

        def merge(existing_df: DataFrame) -> DataFrame:
            new_df = self._conform(df).withColumn("_is_new", F.lit(True))
            combined_df = existing_df.withColumn("_is_new", F.lit(False)).unionByName(
                new_df
            )
            merged_df = _merge_by_key(
                combined_df, self._key, [*newest_by, "_is_new"], keep
            )
            for name, value in (deferred or {}).items():
                merged_df = merged_df.withColumn(
                    name, F.when(F.col("_is_new"), value).otherwise(F.col(name))
                )
            return merged_df

        self._rewrite(
            lambda: self.partitions_of(df) if partitions is None else partitions,
            merge,
            _build_upsert_metrics(**metrics),
        )

    def upsert_in_order(
        self,
        df: DataFrame,
        order_by: Sequence[Column],
        newest_by: Sequence[str] = (),
        partitions: Collection[str] | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert rows, preserving existing surrogate IDs and assigning higher ones to new keys in ``order_by`` order.

        The key must determine both ``order_by`` and the partition, and each partition must be a contiguous range of
        ``order_by``. A single shuffle can then assign IDs, merge rows and cluster them into files. Keys in ``deleted``
        are removed in the same commit, in which case no metrics are recorded.
        """
        id_col = self.layout.serial
        max_id = self.highest_id()
        is_new = F.col("position").isNotNull()
        new_df = self._conform(df).withColumn("_is_deleted", F.lit(False))
        tombstones_df = (
            new_df.limit(0)
            if deleted is None
            else self._conform(deleted).withColumn("_is_deleted", F.lit(True))
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            unranked_df = existing_df.withColumn("_is_deleted", F.lit(False)).union(
                tombstones_df
            )
            ranked_df = rank_and_union(
                new_df, unranked_df, order_by, like_others=self._with_repeats()
            )
            row_id = F.when(is_new, F.col("position") + (max_id + 1)).otherwise(
                F.col(id_col)
            )
            combined_df = ranked_df.withColumns(
                {
                    id_col: row_id,
                    "_is_new": is_new,
                    _STAGING_PARTITION_COL: self.partition(),
                }
            ).drop("position")
            key_cols = [_STAGING_PARTITION_COL, *self._key, SLICE_COLUMN]
            recency_cols = [*newest_by, "_is_new", id_col]
            return _merge_by_key(
                combined_df,
                key_cols,
                recency_cols,
                [id_col],
                _is_deleted=F.max("_is_deleted"),
            ).filter("NOT _is_deleted")

        def get_affected_partitions() -> Collection[str]:
            return (
                self.partitions_of(new_df.union(tombstones_df))
                if partitions is None
                else partitions
            )

        self._rewrite(
            get_affected_partitions,
            merge,
            _build_upsert_metrics() if deleted is None else None,
            highest_id=max_id,
        )

    def update(self, updates_df: DataFrame, columns: Sequence[str]) -> None:
        """Update ``columns`` in the existing rows that match ``updates_df`` by key."""

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            joined_df = existing_df.join(
                updates_df.select(*self._key, F.struct(*columns).alias("_new")),
                self._key,
                "left",
            )
            values = F.coalesce("_new", F.struct(*columns))
            return joined_df.withColumns({name: values[name] for name in columns})

        self._rewrite(lambda: self.partitions_of(updates_df), apply_updates)

    def delete(self, df: DataFrame) -> None:
        """Delete the rows that match ``df`` by key."""
        self._rewrite(
            lambda: self.partitions_of(df),
            lambda existing_df: existing_df.join(df, self._key, "left_anti"),
        )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows that satisfy ``condition``. Unlike ``delete``, this needs no join."""
        is_retained = ~condition.eqNullSafe(True)
        self._rewrite(
            lambda: self.partitions_of(self.read().filter(condition)),
            lambda existing_df: existing_df.filter(is_retained),
        )

    def append_new(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Append one row for each key not already in the table, without rewriting existing rows."""
        manifest = self._index()
        if manifest.revision and not (
            partitions := self.partitions_of(df) if partitions is None else partitions
        ):
            return
        existing_df = self._rows(manifest, partitions if manifest.revision else None)
        new_df = (
            self._conform(df)
            .dropDuplicates(self._key)
            .join(existing_df, self._key, "left_anti")
        )
        self._publish(
            manifest,
            manifest.partitions,
            new_df if manifest.revision else existing_df.unionByName(new_df),
        )

    def superseded_folders(self) -> list[str]:
        """List the directories the table no longer references, for a retention policy to expire while no job runs."""
        active_dirs = {
            folder for dirs in self._index().partitions.values() for folder in dirs
        }
        write_names = folders.list_names(self.spark, f"{self.path}/data")
        all_dirs = [
            folder
            for name in write_names
            for folder in self._folders_of(f"data/{name}").values()
        ]
        return [
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]

    def _rewrite(
        self,
        get_affected_partitions: Callable[[], Collection[str]],
        transform: Callable[[DataFrame], DataFrame],
        metrics: Mapping[str, Column] | None = None,
        **manifest_overrides: int,
    ) -> None:
        manifest = self._index()._replace(**manifest_overrides)
        partitions = get_affected_partitions() if manifest.revision else None
        if partitions is None or partitions:
            unaffected = {
                name: dirs
                for name, dirs in manifest.partitions.items()
                if name not in partitions
            }
            self._publish(
                manifest,
                unaffected,
                transform(self._rows(manifest, partitions)),
                metrics,
            )

    def _conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        input_cols = set(df.columns)
        dtypes = {field.name: field.dataType.simpleString() for field in self._schema}
        cast_exprs = [
            f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in dtypes.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def _index_path(self, revision: int) -> str:
        return f"{self.path}/index/{revision:08d}.json"

    def _index(self, revision: int | None = None) -> _Manifest:
        revision = self.revision() if revision is None else revision
        payload = (
            json.loads(folders.read_text(self.spark, self._index_path(revision)))
            if revision
            else {}
        )
        # Manifests written by release 0.1 contain only the partition mapping.
        return (
            _Manifest(revision, **payload)
            if "highest_id" in payload
            else _Manifest(revision, payload)
        )

    def _highest_id_in(self, df: DataFrame) -> int:
        return df.agg(F.max(self.layout.serial)).first()[0] or 0

    def _count_keys(self, manifest: _Manifest) -> int:
        return self._rows(manifest, None).select(*self._key).distinct().count()

    def _with_repeats(self) -> DataFrame | None:
        """Return any initial rows without deduplication, avoiding a shuffle. Return None after the first write."""
        initial_df = None if self.exists() else self._initial()
        return None if initial_df is None else self._conform(initial_df)

    def _rows(
        self, manifest: _Manifest, partitions: Collection[str] | None
    ) -> DataFrame:
        if manifest.revision == 0 and (initial_df := self._initial()) is not None:
            df = self._conform(self._unique(initial_df))
            return (
                df
                if partitions is None
                else df.filter(self.partition().isin(list(partitions)))
            )
        selected = manifest.partitions if partitions is None else sorted(partitions)
        paths = [
            f"{self.path}/{folder}"
            for partition in selected
            for folder in manifest.partitions.get(partition, [])
        ]
        if not paths:
            return self._conform(self.spark.range(0)).limit(0)
        return (
            self.spark.read.schema(self._schema).format(self.layout.format).load(paths)
        )

    def _write(
        self, write_dir: str, df: DataFrame, metrics: Mapping[str, Column]
    ) -> tuple[dict[str, str], dict[str, int]]:
        """Write ``df``. Return each partition's new directory and the observed ``rows``, ``highest`` ID and metrics."""
        flags = {f"_counts_{name}": flag for name, flag in metrics.items()}
        flagged_df = df.withColumns(flags)
        if _STAGING_PARTITION_COL in df.columns:
            partitioned_df = self._conform(
                flagged_df, *flags, f"{_STAGING_PARTITION_COL} AS {_PARTITION_COL}"
            )
        else:
            partitioned_df = self._conform(flagged_df, *flags).withColumn(
                _PARTITION_COL, self.partition()
            )
            # Rebalancing coalesces small partitions into few files and splits a large partition across many tasks.
            partitioned_df = partitioned_df.hint("rebalance", *self._clustering())
        observed_df, get_metrics = observed(
            partitioned_df,
            rows=F.count(F.lit(1)),
            highest=F.zeroifnull(F.max(self.layout.serial or F.lit(0))),
            **{
                name: F.count_if(flag)
                for name, flag in zip(metrics, flags, strict=True)
            },
        )
        # Sort by key so that file statistics let a single-city filter skip most of a date partition.
        sorted_df = observed_df.drop(*flags).sortWithinPartitions(
            _PARTITION_COL, *self._key
        )
        sorted_df.write.partitionBy(_PARTITION_COL).format(self.layout.format).save(
            f"{self.path}/{write_dir}"
        )
        return self._folders_of(write_dir), get_metrics()

    def _clustering(self) -> list[str]:
        return [_PARTITION_COL] if self.layout.partition_by else self._key

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COL}="
        names = [
            name
            for name in folders.list_names(self.spark, f"{self.path}/{write_dir}")
            if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): f"{write_dir}/{name}" for name in names
        }

    def _publish(
        self,
        previous: _Manifest,
        retained_dirs: dict[str, list[str]],
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
    ) -> None:
        """Write ``df``, then commit a manifest that references the new directories and ``retained_dirs``."""
        write_dir = f"data/{previous.revision + 1:08d}-{uuid.uuid4().hex}"
        written_dirs, counts = self._write(write_dir, df, metrics or {})
        retention.record_write(self.path, written_dirs.values())
        retained_manifest = previous._replace(partitions=retained_dirs)
        row_count = counts.pop("rows")
        max_id = counts.pop("highest")
        if self.layout.serial and previous.highest_id is None and retained_dirs:
            max_id = max(
                max_id, self._highest_id_in(self._rows(retained_manifest, None))
            )
        if metrics and previous.counts:
            counts["keys"] = previous.counts["keys"] + counts["inserted"]
        elif metrics:
            counts["keys"] = row_count + (
                self._count_keys(retained_manifest) if retained_dirs else 0
            )
        manifest = {
            "partitions": retained_dirs
            | {
                name: [*retained_dirs.get(name, []), folder]
                for name, folder in written_dirs.items()
            },
            "highest_id": (
                max(max_id, previous.highest_id or 0) if self.layout.serial else None
            ),
            "written_at": to_epoch_micros(self.clock or datetime.now(UTC)),
            "retired": sorted(
                set(chain(*previous.partitions.values()))
                - set(chain(*retained_dirs.values()))
            ),
            "counts": counts or None,
            "write": write_dir,
        }
        folders.publish_text(
            self.spark,
            self._index_path(previous.revision + 1),
            json.dumps(manifest, indent=1),
        )
        retention.record_commit(
            self.path, write_dir, manifest["retired"], manifest["written_at"]
        )
