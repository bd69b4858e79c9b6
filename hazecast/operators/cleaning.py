"""Parse feed responses into Bronze documents, and clean those into typed Silver readings.

Parsing and cleaning need no shuffle and drop no rows. Invalid rows get a failure reason so callers can quarantine them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import (
    MINUTE,
    local_date,
    elapsed_micros,
    is_older_than,
    whole,
)
from hazecast.functions.columns import with_columns_computed_once
from hazecast.functions.payload import (
    JsonValue,
    epoch_micros_to_timestamp,
    parse_concentration,
    parse_epoch_micros,
    is_invalid_concentration,
    extract_member_json,
    parse_document,
    parse_aqi,
)
from hazecast.functions.text import city_key
from hazecast.operators.readings import STALE_READING_AGE
from hazecast.schema import KEY, POLL_ORDER, POLLUTANTS

DOCUMENT = JsonValue("_document")


def with_parsed_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a JSON string column. Access the result through ``DOCUMENT``."""
    # JSON allows duplicate keys, and the last value is kept. Spark supports this only through a session setting.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(DOCUMENT.column, parse_document(json_col))


def _parse_envelopes(responses_df: DataFrame) -> DataFrame:
    time = DOCUMENT["data"]["time"]
    refusal_reason = (
        F.when(F.col("_city") == "", "no_city")
        .when(
            DOCUMENT["status"].text() == "ok",
            F.when(~DOCUMENT["data"].is_object(), "bad_data"),
        )
        .when(DOCUMENT.is_object(), "bad_status")
        .otherwise("bad_body")
    )
    time_text = F.coalesce(F.nullif(time["iso"].text(), F.lit("")), time["s"].text())
    parsed_df = with_parsed_document(
        responses_df.withColumnRenamed("city", "typed_city"), "body"
    )
    extracted_df = parsed_df.withColumns(
        {"_city": city_key("typed_city"), "_time": time_text}
    )
    validated_df = with_columns_computed_once(
        extracted_df,
        city=F.col("_city"),
        refusal=refusal_reason,
        _epoch=parse_epoch_micros(F.col("_time")),
    )
    timestamped_df = validated_df.withColumn(
        "reported_ts", epoch_micros_to_timestamp(F.col("_epoch"))
    ).drop("_city", "_time", "_epoch")
    return timestamped_df.withColumn("ts", F.coalesce("reported_ts", "fetched_at"))


def _with_raw_data(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "raw_data", F.when(is_accepted(), extract_member_json(F.col("body"), "data"))
    )


def _clean_parsed_documents(parsed_df: DataFrame, data: JsonValue) -> DataFrame:
    extracted_cols = {
        "aqi": parse_aqi(data["aqi"]),
        "_present": data["iaqi"].members(POLLUTANTS, "variant"),
        "_shaped": data["iaqi"].members(POLLUTANTS, "struct<v:string>"),
    }
    variants = F.col("_present")
    structs = F.col("_shaped")
    has_bad_pollutant = structs.isNull() & data["iaqi"].is_present()
    for name in POLLUTANTS:
        has_bad_pollutant |= variants[name].isNotNull() & (
            structs[name].isNull() | is_invalid_concentration(structs[name].v)
        )
    rejection_reason = (
        F.when(F.col("aqi").isNotNull(), F.when(has_bad_pollutant, "bad_pollutant"))
        .when(~data.is_object(), "bad_document")
        .when(F.coalesce(data["aqi"].text(), F.lit("-")) == "-", "no_aqi")
        .otherwise("bad_aqi")
    )
    pollutant_cols = {name: parse_concentration(structs[name].v) for name in POLLUTANTS}
    # Computing the pollutants in the same step as the rejection would generate a method too large to JIT-compile.
    cleaned_df = with_columns_computed_once(
        parsed_df.withColumns(extracted_cols), rejection=rejection_reason
    ).withColumns(pollutant_cols)
    return cleaned_df.drop(DOCUMENT.column, "_present", "_shaped")


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Key each response by its normalised ``city`` and reading time ``ts``, and add its ``refusal`` reason, if any.

    ``ts`` is the station's timestamp, ``reported_ts``, falling back to the poll time if that is missing or malformed.
    """
    return _parse_envelopes(responses_df).drop(DOCUMENT.column)


def to_bronze_documents(responses_df: DataFrame) -> DataFrame:
    """Parse responses as ``parse_responses`` does, and add each accepted response's ``data`` object as ``raw_data``."""
    return _with_raw_data(_parse_envelopes(responses_df)).drop(DOCUMENT.column)


def clean_responses(responses_df: DataFrame) -> DataFrame:
    """Combine ``to_bronze_documents`` and ``clean_documents``, parsing the JSON only once."""
    return _clean_parsed_documents(
        _with_raw_data(_parse_envelopes(responses_df)), DOCUMENT["data"]
    )


def clean_documents(bronze_df: DataFrame) -> DataFrame:
    """Extract typed AQI and pollutant columns from ``raw_data``, and add a ``rejection`` reason to invalid rows."""
    return _clean_parsed_documents(
        with_parsed_document(bronze_df, "raw_data"), DOCUMENT
    )


def is_accepted() -> Column:
    """Return whether a response passed validation for Bronze."""
    return F.col("refusal").isNull()


def is_clean() -> Column:
    """Return whether a document passed validation for Silver."""
    return F.col("rejection").isNull()


def is_stale(stale_after: timedelta = STALE_READING_AGE) -> Column:
    """Return whether a response's reading was older than ``stale_after`` at fetch time."""
    return is_older_than("ts", "fetched_at", stale_after)


def get_rejected_documents(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.filter(~is_clean()).select(
        *KEY, F.col("rejection").alias("reason"), "raw_data"
    )


def get_quarantined_responses(cleaned_df: DataFrame) -> DataFrame:
    """Return the raw responses that did not reach Silver, with the ``stage`` that failed and the ``reason``."""
    return cleaned_df.filter(~(is_accepted() & is_clean())).select(
        *POLL_ORDER,
        F.col("typed_city").alias("city"),
        "station_id",
        "body",
        F.when(is_accepted(), "rejected").otherwise("refused").alias("stage"),
        F.coalesce("refusal", "rejection").alias("reason"),
    )


def compute_poll_ages(
    parsed_df: DataFrame, stale_after: timedelta = STALE_READING_AGE
) -> DataFrame:
    """Compute the age of each accepted response's reading at fetch time."""
    polls_df = (
        parsed_df.filter(is_accepted())
        .select("response_id", "fetched_at", *KEY)
        .distinct()
    )
    return polls_df.withColumns(
        {
            "age_minutes": whole(elapsed_micros("ts", "fetched_at"), MINUTE),
            "is_stale": is_stale(stale_after),
        }
    )


def compute_daily_funnel(cleaned_df: DataFrame) -> DataFrame:
    """Count each day's responses by outcome: refused, rejected, superseded by a later poll, or saved.

    Responses are pre-aggregated by reading and day, so a reading the feed keeps returning adds only one row per day.
    """
    outcome = (
        F.when(~is_accepted(), "refused")
        .when(~is_clean(), "rejected")
        .otherwise("valid")
    )
    responses_df = cleaned_df.groupBy(*POLL_ORDER, *KEY, outcome.alias("fate")).agg(
        F.count("*").alias("copies")
    )
    daily_df = responses_df.groupBy(
        *KEY, "fate", local_date("fetched_at").alias("fetch_date")
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("polls"))
    is_last_day = F.col("fetch_date") == F.max("fetch_date").over(
        Window.partitionBy(*KEY, "fate")
    )
    daily_df = daily_df.withColumn("wins", (F.col("fate") == "valid") & is_last_day)

    def count_polls(outcome_name: str) -> Column:
        return F.sum(F.when(F.col("fate") == outcome_name, F.col("polls")).otherwise(0))

    return daily_df.groupBy("fetch_date").agg(
        F.sum("copies").alias("landed_rows"),
        F.sum("polls").alias("responses"),
        count_polls("refused").alias("refused"),
        count_polls("rejected").alias("rejected"),
        (count_polls("valid") - F.count_if("wins")).alias("superseded"),
        F.count_if("wins").alias("saved"),
    )
