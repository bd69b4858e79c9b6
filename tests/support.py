"""Helpers for building test inputs and comparing results."""

import json
from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.operators.keyed import BROADCAST_BYTES_SETTING
from hazecast.operators.slices import SLICE_ROWS_SETTING
from hazecast.schema import TableSpec
from hazecast.sources import folders
from hazecast.sources.warehouse import Warehouse

START = datetime(2025, 3, 3, tzinfo=UTC)
# Force the large-input code paths on small data: groups are split into many slices, and lookup joins are salted.
LARGE_INPUT_SETTINGS = {SLICE_ROWS_SETTING: "25", BROADCAST_BYTES_SETTING: "-1"}


def at(hours: float = 0, **kwargs) -> datetime:
    """Return the timestamp at the given offset from ``START`` (a Monday, midnight UTC)."""
    return START + timedelta(hours=hours, **kwargs)


def _to_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, layout: TableSpec | str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = layout if isinstance(layout, str) else layout.schema
    return spark.createDataFrame(
        _to_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_table(
    folder, layout: TableSpec, records: list[dict], without: tuple[str, ...] = ()
) -> None:
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(layout.schema, records).drop_columns(list(without)),
        f"{folder}/{layout.name}.parquet",
    )


def copy_tables(
    source: str, target: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    for path in Path(source).glob("*.parquet"):
        pq.write_table(transform(path.stem, pq.read_table(path)), target / path.name)
    return str(target)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware UTC timestamps, sorted by ``order_by``."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(record.values())
        for record in collect_records(df.select(*columns), *columns)
    ]


def response(
    response_id: int,
    city: str | None,
    fetched_at: datetime,
    ts: datetime | None,
    aqi,
    **extra_fields,
) -> dict:
    """Build a synthetic station feed response."""
    data = {
        "aqi": aqi,
        "city": {"name": "Made-up Station"},
        "time": {"iso": ts and ts.isoformat()},
        **extra_fields,
    }
    body = json.dumps({"status": "ok", "data": data})
    return {
        "response_id": response_id,
        "city": city,
        "station_id": "st-1",
        "fetched_at": fetched_at,
        "body": body,
    }


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Canonicalize the JSON in ``raw_data`` and sort rows deterministically."""

    def canonicalize_json(text: str) -> str:
        try:
            return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
        except ValueError:
            return text

    if "raw_data" in table.column_names:
        documents = pa.array(
            [canonicalize_json(text) for text in table["raw_data"].to_pylist()],
            pa.string(),
        )
        table = table.set_column(
            table.column_names.index("raw_data"), "raw_data", documents
        )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        _normalize_table(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type.id == expected_col.type.id, name
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(),
                    expected_col.cast(actual_col.type).to_pylist(),
                )
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"


@contextmanager
def stopping_at(layout: TableSpec):
    """Make every write to the given table fail at commit, and assert that the enclosed job fails."""
    original_publish = folders.publish_text

    def failing_publish(spark, path: str, text: str) -> None:
        if f"/{layout.name}/" in path:
            raise OSError("stopped by the test")
        original_publish(spark, path, text)

    with patch.object(folders, "publish_text", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def assert_same_tables(
    actual: Warehouse, expected: Warehouse, *specs: TableSpec
) -> None:
    for spec in specs:
        assert_same_rows(actual.read(spec), expected.read(spec))
