from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazecast.schema import TableSpec
from hazecast.sources import folders
from hazecast.sources.table import Table
from tests.support import at, make_df, collect_tuples

TABLE_SPEC = TableSpec(
    "notes", "city string, ts timestamp, aqi int, revision int", ("city", "ts"), "ts"
)


@pytest.fixture
def rows(spark):
    def build_df(*values):
        records = [
            {"city": "a", "ts": at(hour), "aqi": aqi, "revision": revision}
            for hour, aqi, revision in values
        ]
        return make_df(spark, TABLE_SPEC, records)

    return build_df


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    seeded_table = Table(spark, str(tmp_path / "a table"), TABLE_SPEC)
    seeded_table.overwrite(rows((1, 10, 5), (2, 20, 5), (30, 30, 5)))
    return seeded_table


def content(table: Table, partitions=None) -> list[tuple]:
    return [
        ((ts - at()).total_seconds() / 3600, *rest)
        for ts, *rest in collect_tuples(table.read(partitions), "ts", "aqi", "revision")
    ]


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read(["2025-03-04"]).inputFiles()

    table.upsert(rows((2, None, 1), (3, 25, 1)))

    assert content(table) == [(1, 10, 5), (2, None, 1), (3, 25, 1), (30, 30, 5)]
    assert table.read(["2025-03-04"]).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=2025-03-03"
    ]


def test_upsert_keeps_latest_revision(table, rows):
    table.upsert(rows((1, 11, 4), (2, 22, 7), (2, 21, 6)), newest_by=["revision"])

    assert content(table) == [(1, 10, 5), (2, 22, 7), (30, 30, 5)]


def test_upsert_preserves_existing_values_of_keep_columns(table, rows):
    table.upsert(rows((1, 11, 9), (3, 33, 9)), keep=["revision"])

    assert content(table, ["2025-03-03"]) == [(1, 11, 5), (2, 20, 5), (3, 33, 9)]


def test_update_changes_only_given_columns_of_existing_rows(table, rows):
    table.update(rows((1, None, 9), (3, 33, 9)), ["aqi"])

    assert content(table) == [(1, None, 5), (2, 20, 5), (30, 30, 5)]


def test_delete_can_empty_partition_and_table(table, rows):
    table.delete(rows((30, 0, 0), (1, 0, 0)))
    assert content(table) == [(2, 20, 5)]

    table.delete(table.read())
    assert content(table) == []


def test_append_skips_existing_keys_without_rewriting_partitions(table, rows):
    for _ in range(2):
        table.append_new(rows((1, 99, 9), (4, 40, 9), (4, 40, 9)))

    assert content(table) == [(1, 10, 5), (2, 20, 5), (4, 40, 9), (30, 30, 5)]
    assert table.superseded_folders() == []


def test_consecutive_appends_accumulate_rows(table, rows):
    for i in range(8):
        table.append_new(rows((5 + i, i, 1)))
        assert table.read().count() == 4 + i


def test_first_write_materializes_initial_rows(spark, tmp_path, rows):
    seeded_table = Table(
        spark, str(tmp_path), TABLE_SPEC, initial=lambda: rows((1, 10, 1), (30, 30, 1))
    )
    assert not seeded_table.exists()
    assert content(seeded_table, ["2025-03-04"]) == [(30, 30, 1)]

    seeded_table.replace_partitions(["2025-03-03"], rows((2, 20, 2)))

    assert content(Table(spark, str(tmp_path), TABLE_SPEC)) == [(2, 20, 2), (30, 30, 1)]


def test_write_interrupted_before_commit_leaves_table_unchanged(
    table, rows, monkeypatch
):
    original_rows = content(table)

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(folders, "publish_text", raise_interrupted)
    with pytest.raises(InterruptedError):
        table.upsert(rows((1, 11, 6), (30, 31, 6)))

    assert content(table) == original_rows


def test_conflicting_commit_is_rejected(spark, table):
    with pytest.raises(FileExistsError):
        folders.publish_text(spark, f"{table.path}/index/00000001.json", "{}")

    assert len(content(table)) == 3


def test_upsert_tracks_key_counts_and_max_id_without_extra_scans(
    spark, tmp_path, rows, monkeypatch
):
    def open_table_at(hour: int) -> Table:
        return Table(
            spark, str(tmp_path), replace(TABLE_SPEC, serial="revision"), clock=at(hour)
        )

    open_table_at(1).upsert(rows((1, 10, 5), (2, 20, 8), (30, 30, 6)))
    with monkeypatch.context() as patch:
        for scan_method in ("_highest_id_in", "_count_keys"):
            patch.delattr(Table, scan_method)
        open_table_at(2).upsert(
            rows((2, 20, 1), (3, 99, 2), (3, 98, 3), (4, 1, 4)),
            ["revision"],
            high=F.col("aqi") > 5,
        )

        assert open_table_at(9).counts_at(at(2)) == {
            "inserted": 2,
            "replaced": 1,
            "high": 2,
            "keys": 5,
        }
        assert (
            open_table_at(9).key_count(),
            open_table_at(9).highest_id(),
            open_table_at(9).counts_at(at(3)),
        ) == (5, 8, {})

    open_table_at(3).delete(rows((1, 0, 0)))
    open_table_at(4).upsert(rows((31, 0, 0)))
    assert (
        open_table_at(9).counts_at(at(4))["keys"] == 5
        and open_table_at(9).counts_at(at(1))["inserted"] == 3
    )
