"""Read input tables and landed feed responses using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.schema import RESPONSES, TableSpec
from hazecast.sources import folders
from hazecast.sources.table import Table

# Spark's default JSON timestamp format only has millisecond precision.
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def get_parquet_path(base_dir: str, spec: TableSpec) -> str:
    return f"{base_dir}/{spec.name}.parquet"


def find_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame | None:
    """Read ``<name>.parquet`` from ``base_dir``, falling back to the warehouse table. Return None if neither exists."""
    if folders.exists(spark, get_parquet_path(base_dir, spec)):
        return spark.read.schema(spec.schema).parquet(get_parquet_path(base_dir, spec))
    table = Table(spark, f"{base_dir}/{spec.name}", spec)
    return table.read() if table.exists() else None


def read_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    df = find_table(spark, base_dir, spec)
    if df is None:
        raise FileNotFoundError(f"{base_dir} holds no table {spec.name}.")
    return df


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the JSON Lines responses that a poller wrote to ``landing_dir``."""
    return normalize_corrupt_records(
        spark.read.schema(get_landing_schema()).json(landing_dir)
    )


def get_landing_schema() -> str:
    return f"{RESPONSES.schema}, _corrupt_record string"


def normalize_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Replace each malformed record with a null-city placeholder so that ingest quarantines it with its raw text.

    The placeholder gets a negative ID hashed from that text, and its file's modification time as ``fetched_at``.
    """
    is_corrupt = (
        F.col("_corrupt_record").isNotNull()
        | F.col("response_id").isNull()
        | F.col("fetched_at").isNull()
    )
    record = F.struct("response_id", "city", "station_id", "fetched_at", "body")
    raw_text = F.coalesce("_corrupt_record", F.to_json(record))
    placeholder = F.struct(
        F.bitwise_not(F.shiftrightunsigned(F.xxhash64(raw_text), 1)).alias(
            "response_id"
        ),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("station_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        raw_text.alias("body"),
    )
    return raw_df.select(
        F.when(is_corrupt, placeholder).otherwise(record).alias("response")
    ).select("response.*")


def write_landing_responses(responses_df: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory in the format that ``read_landed_responses`` expects."""
    responses_df.write.mode("append").option(
        "timestampFormat", _MICROSECOND_FORMAT
    ).json(landing_dir)
