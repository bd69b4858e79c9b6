"""Files from interrupted writes expire like superseded data, but never while they could still be committed."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from hazecast.jobs.cleanup import list_expired_data, reclaim_space
from hazecast.schema import TableSpec
from hazecast.session import create_small_df
from hazecast.sources import folders, retention

SCORES = TableSpec("scores", "team string, score int", ("team",), "team")
START = datetime(2025, 3, 1, tzinfo=UTC)
DAY = timedelta(days=1)
NONE = timedelta(0)


def upsert(warehouse, day: int, team: str, score: int) -> None:
    warehouse.at(START + day * DAY).table(SCORES).upsert(
        create_small_df(warehouse.spark, [(team, score)], SCORES.schema)
    )


def run_interrupted_upsert(
    warehouse, day: int, team: str, score: int, publish=lambda *_: None
) -> None:
    def failing_publish(*args):
        publish(*args)
        raise OSError("stopped")

    with patch.object(folders, "publish_text", failing_publish), pytest.raises(
        OSError, match="stopped"
    ):
        upsert(warehouse, day, team, score)


def get_expired_sizes(
    warehouse, day: int, retention_period: timedelta
) -> dict[str, int]:
    return dict(
        list_expired_data(warehouse, None, retention_period, START + day * DAY)
        .select("location", "bytes")
        .collect()
    )


def reclaim_and_count_files(warehouse, day: int, retention_period: timedelta) -> int:
    return (
        reclaim_space(warehouse, [SCORES], retention_period, START + day * DAY)
        .first()
        .files
    )


def scores(warehouse) -> dict[str, int]:
    return dict(warehouse.read(SCORES).collect())


def test_other_process_expires_abandoned_write_from_next_commit_time_without_deleting_it(
    warehouse,
):
    with patch.dict(retention._owned_folders):
        run_interrupted_upsert(warehouse, 0, "red-1", 1)
    upsert(warehouse, 3, "red-1", 2)
    [abandoned_dir] = warehouse.superseded_folders()
    size = sum(file.stat().st_size for file in Path(abandoned_dir).glob("*.parquet"))

    assert get_expired_sizes(warehouse, 9, 7 * DAY) == {}
    assert reclaim_and_count_files(warehouse, 10, 7 * DAY) == 0
    assert get_expired_sizes(warehouse, 10, 7 * DAY) == {abandoned_dir: size}


def test_writer_reclaims_own_abandoned_write_only_when_it_can_no_longer_commit(
    warehouse,
):
    upsert(warehouse, 0, "red", 1)
    run_interrupted_upsert(warehouse, 1, "blue", 2)

    assert (
        get_expired_sizes(warehouse, 99, NONE) == {}
        and reclaim_and_count_files(warehouse, 99, NONE) == 0
    )

    upsert(warehouse, 2, "red", 3)

    assert (
        sorted(get_expired_sizes(warehouse, 3, DAY)) == warehouse.superseded_folders()
    )
    assert (
        reclaim_and_count_files(warehouse, 2, DAY) == 0
        and len(warehouse.superseded_folders()) == 2
    )
    assert (
        reclaim_and_count_files(warehouse, 3, DAY) > 0
        and warehouse.superseded_folders() == []
    )
    assert scores(warehouse) == {"red": 3}


def test_killed_write_files_are_listed_after_another_write_commits_same_revision(
    warehouse,
):
    upsert(warehouse, 0, "red", 1)
    # Simulate the partial task output left behind by a killed job.
    uncommitted_dir = Path(
        warehouse.table(SCORES).path, "data", "00000002-killed", "_temporary"
    )
    attempt_dir = uncommitted_dir / "0" / "_temporary" / "attempt_0" / "part=blue"
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "part-0.parquet").write_bytes(b"PAR1 and no more")

    assert get_expired_sizes(warehouse, 99, NONE) == {}

    upsert(warehouse, 2, "blue", 2)

    assert (
        get_expired_sizes(warehouse, 2, DAY) == {}
        and reclaim_and_count_files(warehouse, 3, DAY) == 0
    )
    assert get_expired_sizes(warehouse, 3, DAY) == {str(uncommitted_dir): 16}
    assert scores(warehouse) == {"red": 1, "blue": 2}


def test_write_interrupted_after_commit_is_retained(warehouse):
    run_interrupted_upsert(warehouse, 0, "red", 1, publish=folders.publish_text)
    upsert(warehouse, 1, "blue", 2)

    assert (
        get_expired_sizes(warehouse, 99, NONE) == {}
        and reclaim_and_count_files(warehouse, 99, NONE) == 0
    )
    assert scores(warehouse) == {"red": 1, "blue": 2}
