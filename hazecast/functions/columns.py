"""Column helpers that keep query plans small and efficient."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so downstream filters reuse them instead of recomputing them."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array of numbers or structs (given as dicts) from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def with_count_at_most(
    rows: DataFrame, output_col: str, sorted_values: Sequence[dict], value: Column
) -> DataFrame:
    """Add a column counting the structs in ``sorted_values`` (ascending) that are at most each row's ``value``.

    Uses a binary search with one projection per step, which supports codegen, unlike a higher-order function.
    """
    value_type = rows.select(value).schema[0].dataType.toNullable()
    search_df = rows.withColumns(
        {"_sought": value.cast(value_type), "_found": F.lit(0)}
    )
    for step in reversed(range(len(sorted_values).bit_length())):
        pivots = array_literal(
            sorted_values[2**step - 1 :: 2 ** (step + 1)], value_type
        )
        pivot_le_value = F.get(pivots, F.col("_found")) <= F.col("_sought")
        search_df = search_df.withColumn(
            "_found", F.col("_found") * 2 + F.when(pivot_le_value, 1).otherwise(0)
        )
    return with_columns_computed_once(search_df, **{output_col: F.col("_found")}).drop(
        "_sought", "_found"
    )
