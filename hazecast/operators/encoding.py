"""Ordinal encoding of cities. A city's code is its rank in the encoder's vocabulary, sorted by code point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.ranking import Ranking
from hazecast.operators.slices import Slices, apply_ordered, row_count
from hazecast.session import materialize


def fit_encoder(df: DataFrame) -> DataFrame:
    """Return the distinct cities in ``df`` with their ``city_encoded`` codes."""
    ranked_df = Ranking(
        materialize(df.select("city").distinct()), [F.col("city")]
    ).numbered()
    return ranked_df.select("city", F.col("position").cast("int").alias("city_encoded"))


def with_city_codes(vocab_df: DataFrame, group_col: str) -> DataFrame:
    """Deduplicate cities and assign ``city_encoded`` within each vocabulary, identified by ``group_col``."""

    def rank_cities(cities_df: DataFrame, slices: Slices) -> DataFrame:
        ranked_df = slices.preceding(
            slices.assign(cities_df.distinct()), city_encoded=row_count()
        )
        return ranked_df.select(group_col, "city", F.col("city_encoded").cast("int"))

    return apply_ordered(
        vocab_df.select(group_col, "city"), group_col, [F.col("city")], rank_cities
    )
