"""Export a layer as CSV or JSON for tools outside Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import LOCAL_OFFSET, Zone, format_iso_timestamp
from hazecast.operators.keyed import filter_cities
from hazecast.operators.slices import (
    time_sort_key,
    row_count,
    with_preceding_aggregates,
)
from hazecast.session import materialize

_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
FORMATS = tuple(_OPTIONS)


def export_series(
    layer_df: DataFrame,
    output_dir: str,
    columns: Sequence[str] = ("aqi",),
    cities: Sequence[str] | None = None,
    file_format: str = "csv",
    zone: Zone = LOCAL_OFFSET,
) -> DataFrame:
    """Write a layer's ``columns`` with UTC and local timestamp strings to ``output_dir``, and return the written rows.

    ``output_dir`` must not already exist. When the files are read in name order, rows are sorted by city and then by
    time. A city with many rows spans several files.
    """
    filtered_df = filter_cities(layer_df, cities).select("city", "ts", *columns)
    series_df = with_preceding_aggregates(
        filtered_df, "city", time_sort_key(), position=row_count()
    ).select(
        "city",
        (F.col("position") + 1).alias("position"),
        format_iso_timestamp("ts").alias("ts_utc"),
        format_iso_timestamp("ts", zone).alias("ts_local"),
        *columns,
    )
    export_df = materialize(series_df)
    export_df.orderBy("city", "position").write.options(**_OPTIONS[file_format]).format(
        file_format
    ).save(output_dir)
    return export_df
