import pytest

from hazecast import schema
from hazecast.cli import main
from hazecast.sources.inputs import write_landing_responses
from tests.support import at, make_df, response, collect_tuples


def test_commands_share_a_warehouse(spark, warehouse, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "result")
    write_landing_responses(
        make_df(spark, schema.RESPONSES, [response(1, "Alpha", at(1), at(1), 120)]),
        landing_dir,
    )

    main(["stream", "--warehouse", warehouse.root, "--landing", landing_dir])
    main(
        [
            "backfill",
            "--warehouse",
            warehouse.root,
            "--end",
            "2025-03-03T00:00",
            "--days",
            "4",
        ]
    )
    assert "|alpha|25   |73     |" in capsys.readouterr().out

    main(
        [
            "query",
            "current_conditions",
            "--tables",
            warehouse.root,
            "--now",
            "2025-03-03T08:00",
            "--output",
            output_dir,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(output_dir), "city", "aqi", "aqi_change_rate", "is_stale"
    ) == [("alpha", 120, 30, True)]


def test_stream_reclaims_partitions_superseded_by_its_own_batches(
    spark, warehouse, tmp_path, capsys
):
    landing_dir = str(tmp_path / "landing")
    warehouse_args = ["--warehouse", warehouse.root]
    for hour in (1, 2):
        write_landing_responses(
            make_df(
                spark,
                schema.RESPONSES,
                [response(hour, "Alpha", at(hour), at(hour), 120)],
            ),
            landing_dir,
        )

    main(
        [
            "stream",
            *warehouse_args,
            "--landing",
            landing_dir,
            "--files-per-batch",
            "1",
            "--reclaim",
        ]
    )
    assert "|gold_features  |1    |" in capsys.readouterr().out

    main(["superseded", *warehouse_args])
    assert "/gold_features/" not in capsys.readouterr().out

    main(["serve", *warehouse_args, "--names", " ALPHA"])
    stdout = capsys.readouterr().out
    assert "no_model" in stdout and stdout.count("|alpha|history|") == 2


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="silver_readings"):
        main(["query", "history_gaps", "--tables", str(tmp_path)])


def test_missing_source_path_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="typo"):
        main(
            [
                "merge-gold",
                "--warehouse",
                str(tmp_path),
                "--source",
                str(tmp_path / "typo"),
            ]
        )
