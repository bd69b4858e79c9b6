"""Tests for cluster-scale properties: bounded group sizes, few shuffles, pruned scans and shared scratch storage."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from hazecast.functions.clock import DAY, micros_into_period
from hazecast.jobs.gold import build_gold
from hazecast.models.kernels import Leaf, TreeEnsemble
from hazecast.operators.examples import complete, rank_by_time, get_holdout_rows
from hazecast.operators.features import with_features
from hazecast.operators.keyed import (
    BROADCAST_BYTES_SETTING,
    join_by_city,
    get_latest_per_city,
)
from hazecast.operators.slices import (
    SLICE_COLUMN,
    SLICE_ROWS_SETTING,
    Slices,
    time_sort_key,
)
from hazecast.plans import features, feed, quality
from hazecast.schema import GOLD, SILVER
from hazecast.session import get_shared_dir
from hazecast.sources.inputs import read_table
from tests.support import settings

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Yield skewed readings: one city has a third of the rows within 90 seconds, and the rest share 20 timestamps."""
    is_hot_key = F.col("id") % 3 == 0
    millis = F.when(is_hot_key, F.col("id")).otherwise(
        F.floor(F.col("id") / 4500) * 3_600_000
    )
    with settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        yield spark.range(NUM_ROWS).select(
            F.when(is_hot_key, "busy")
            .otherwise(F.concat(F.lit("city "), F.col("id") % 4500))
            .alias("city"),
            F.timestamp_millis(millis).alias("ts"),
            (F.col("id") % 7).cast("int").alias("aqi"),
        )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def largest(df, *group_cols) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


def test_skewed_city_slices_stay_near_target_size(skewed):
    for sort_key in (time_sort_key(), [micros_into_period("ts", DAY)]):
        slices = Slices("city", sort_key, measured=skewed)

        assert slices.split_groups == ["busy"]
        assert largest(slices.assign(skewed), "city", SLICE_COLUMN) < 2500


def test_rows_with_same_timestamp_are_split_across_slices(skewed):
    slices = Slices(None, [*time_sort_key(), F.col("city")], measured=skewed)

    assert largest(skewed, "ts") >= 3000
    assert largest(slices.assign(skewed), SLICE_COLUMN) < 2500


def test_positions_are_contiguous_across_slices(skewed):
    numbered = (
        rank_by_time(skewed)
        .numbered()
        .toArrow()
        .sort_by([("ts", "ascending"), ("city", "ascending")])
    )

    assert numbered["position"].to_pylist() == list(range(NUM_ROWS))


def test_dense_window_counts_every_reading(skewed):
    hot_key_df = with_features(skewed).filter("city = 'busy'")

    assert (
        hot_key_df.filter(F.col("readings") == F.unix_millis("ts") / 3 + 1).count()
        == NUM_ROWS // 3
    )


def test_large_lookup_is_salted_instead_of_broadcast(spark, skewed, capsys):
    lookup_df = skewed.groupBy("city").count().withColumnRenamed("count", "size")

    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined_df = join_by_city(skewed, lookup_df).withColumn(
            "task", F.spark_partition_id()
        )

        assert "SortMergeJoin" in get_query_plan(joined_df, capsys)
        assert joined_df.count() == NUM_ROWS
        assert largest(joined_df, "task") < NUM_ROWS / 4


def test_partition_size_stays_bounded_with_many_cities(spark, monkeypatch):
    monkeypatch.setattr("hazecast.operators.slices.TASK_ROWS", 1000, raising=False)
    num_rows = 4000 * spark.sparkContext.defaultParallelism
    readings_df = spark.range(num_rows).selectExpr(
        "string(id div 20) AS city", "timestamp_seconds(id) AS ts", "7 AS aqi"
    )

    gold_df = build_gold(readings_df).withColumn("task", F.spark_partition_id())

    assert gold_df.filter("aqi_lag_1h = 7").count() == num_rows * 19 // 20
    assert largest(gold_df, "task") < 2000


def test_build_gold_uses_one_shuffle_without_skew(spark, awkward, capsys):
    plan = get_query_plan(build_gold(read_table(spark, awkward, SILVER)), capsys)

    assert plan.count("Exchange") == 1
    assert "pm25" not in plan


def test_sliced_features_avoid_cross_joins_single_partition_and_python_udfs(
    spark, awkward, as_if_huge, capsys
):
    plan = get_query_plan(features.lag_features(spark, awkward), capsys)

    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "EvalPython")
    )


def test_latest_per_city_applies_limit_before_shuffle(skewed, capsys):
    pre_shuffle_plan = get_query_plan(
        get_latest_per_city(skewed, 200), capsys
    ).partition("Exchange")[2]

    assert "WindowGroupLimit" in pre_shuffle_plan


def test_recent_readings_applies_limit_before_single_shuffle(spark, awkward, capsys):
    _, pre_shuffle_plan = get_query_plan(
        quality.recent_readings(spark, awkward), capsys
    ).split("Exchange")

    assert "WindowGroupLimit" in pre_shuffle_plan


def test_sliced_frozen_runs_scans_input_three_times(spark, awkward, as_if_huge, capsys):
    assert (
        get_query_plan(quality.frozen_runs(spark, awkward), capsys).count("FileScan")
        == 3
    )


def test_station_check_does_not_sort_response_bodies(spark, awkward, capsys):
    assert "Sort" not in get_query_plan(feed.station_check(spark, awkward), capsys)


def test_holdout_filter_is_pushed_down_to_scan(spark, awkward, capsys):
    get_holdout_rows(rank_by_time(complete(read_table(spark, awkward, GOLD)))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out

    assert "GreaterThanOrEqual(ts" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_dir_is_read_from_session_config():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )

    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_pickled_task_code_runs_without_package_installed():
    ensemble = TreeEnsemble([[Leaf(7.0, {})]], features=1)
    script = (
        "import pickle, sys, numpy; sys.modules['hazecast'] = None; trees = pickle.load(sys.stdin.buffer); "
        "print(trees.outputs(numpy.ones((1, 1))).sum())"
    )

    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(ensemble),
        capture_output=True,
    )

    assert result.stdout.split() == [b"7.0"]
