"""Tests for the run history of scheduled ingest and the retention of data superseded by its runs."""

import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

import hazecast
from hazecast import schema
from hazecast.jobs.cleanup import list_expired_data, reclaim_space
from hazecast.jobs.ingest_runs import get_run_history, run_ingest
from hazecast.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_df,
    collect_records,
    response,
    stopping_at,
    collect_tuples,
)

FIRST_BATCH = [
    response(1, "alpha", at(1), at(1), 10),
    response(2, "beta", at(1), at(-30), 20),
]
# An already ingested reading, a duplicated new one, one rejected by cleaning, and a duplicated invalid response.
SECOND_BATCH = [
    response(3, "alpha", at(25), at(1), 10),
    *[response(4, "alpha", at(25), at(25), 30)] * 2,
    response(5, "beta", at(25), at(25), "-"),
    *[response(6, None, at(25), at(25), 40)] * 2,
]
RUN_TIMES = [at(days=1), at(days=2), at(days=5), at(days=6)]
WEEK = timedelta(days=7)
COUNT_COLUMNS = ("layer", "inserted", "replaced", "skipped", "live_keys")


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse after four runs. The second fails at the Gold commit and is retried; the last is empty."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("with a space")))
    batches = [
        make_df(spark, schema.RESPONSES, rows)
        for rows in (
            FIRST_BATCH,
            SECOND_BATCH,
            [FIRST_BATCH[1] | {"response_id": 7}],
            [],
        )
    ]
    for batch_df, run_at in zip(batches, RUN_TIMES):
        if run_at == RUN_TIMES[1]:
            with stopping_at(schema.GOLD):
                run_ingest(warehouse, batch_df, run_at)
        run_ingest(warehouse, batch_df, run_at)
    return warehouse


def test_run_history_is_unaffected_by_retries(ingested):
    history = collect_tuples(
        ingested.read(schema.INGEST_RUNS), "run_at", *COUNT_COLUMNS
    )

    assert [
        [row[1:] for row in history if row[0] == run_at] for run_at in RUN_TIMES
    ] == [
        [("bronze", 2, 0, 0, 2), ("gold", 2, 0, 0, 2), ("silver", 2, 0, 0, 2)],
        [("bronze", 2, 1, 1, 4), ("gold", 1, 1, 2, 3), ("silver", 1, 1, 2, 3)],
        [("bronze", 0, 1, 0, 4), ("gold", 0, 1, 0, 3), ("silver", 0, 1, 0, 3)],
        [("bronze", 0, 0, 0, 4), ("gold", 0, 0, 0, 3), ("silver", 0, 0, 0, 3)],
    ]


def test_rerunning_a_recorded_run_is_a_no_op(spark, ingested):
    revisions = [table.revision() for table in ingested.stored_tables()]

    rerun_df = run_ingest(
        ingested, make_df(spark, schema.RESPONSES, FIRST_BATCH), RUN_TIMES[0]
    )

    assert collect_tuples(rerun_df, "inserted", "replaced") == [(2, 0)] * 3
    assert [table.revision() for table in ingested.stored_tables()] == revisions


def test_data_expires_exactly_one_retention_period_after_superseding_run(ingested):
    def collect_expired(now) -> list[dict]:
        return collect_records(
            list_expired_data(ingested, list(schema.LAYERS.values()), WEEK, now),
            "table",
        )

    expired = collect_expired(RUN_TIMES[1] + WEEK)

    assert collect_expired(RUN_TIMES[1] + WEEK - timedelta.resolution) == []
    # The retry also superseded the two day partitions that the failed attempt had committed to Bronze and Silver,
    # and the two that it had written for Gold but not committed.
    days_by_table = {
        "bronze_readings": (3, 3, 4),
        "gold_features": (3, 3, 4),
        "silver_readings": (3, 3, 4),
    }
    assert sorted(
        (row["table"], Path(row["location"]).name, row["replaced_at"])
        for row in expired
    ) == [
        (name, f"part=2025-03-0{day}", RUN_TIMES[1])
        for name, days in days_by_table.items()
        for day in days
    ]
    for row in expired:
        assert [
            file.stat().st_size for file in Path(row["location"]).glob("*.parquet")
        ] == [row["bytes"]]
        assert row["location"] in ingested.superseded_folders()
    expired_runs_df = get_run_history(ingested, RUN_TIMES[1] + WEEK).filter(
        "is_expired"
    )
    sizes = [
        sum(row["bytes"] for row in expired if row["table"] == name)
        for name in days_by_table
    ]
    assert collect_tuples(expired_runs_df, "run_at", "expired_bytes") == [
        (RUN_TIMES[1], size) for size in sorted(sizes)
    ]


def test_new_process_lists_expired_data_but_only_writer_reclaims_it(ingested):
    command = [
        "superseded",
        "--warehouse",
        ingested.root,
        "--retention",
        "7",
        "--now",
        str(at(days=10)),
        "--reclaim",
    ]
    superseded_before = ingested.superseded_folders()

    stdout = subprocess.check_output(
        [sys.executable, "-m", "hazecast", *command],
        cwd=Path(hazecast.__file__).parents[1],
        text=True,
        timeout=300,
    )

    expired_paths = {
        line.split("\t")[0] for line in stdout.splitlines() if "\t" in line
    }
    assert expired_paths == {
        row.location
        for row in list_expired_data(ingested, None, WEEK, at(days=10)).collect()
    }
    assert (
        len(expired_paths) >= 3
        and expired_paths < set(superseded_before)
        and ingested.superseded_folders() == superseded_before
    )

    reclaim_space(ingested, None, WEEK, at(days=10))
    assert set(ingested.superseded_folders()) == set(superseded_before) - expired_paths
    assert (
        list_expired_data(ingested, [schema.GOLD], WEEK, at(days=10)).isEmpty()
        and ingested.gold.read().count() == 3
    )
