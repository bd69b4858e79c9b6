"""Ingest landed feed responses into the Bronze, Silver and Gold layers.

Bronze and Silver rows record the poll that wrote them and are only overwritten by a later poll. Ingestion is therefore
idempotent and independent of how responses are batched or ordered.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.columns import with_columns_computed_once
from hazecast.functions.payload import extract_member_json
from hazecast.functions.text import city_key
from hazecast.jobs.gold import compute_gold_changes
from hazecast.jobs.numbering import upsert_with_surrogate_ids
from hazecast.operators.cleaning import (
    to_bronze_documents,
    clean_documents,
    clean_responses,
    is_accepted,
    is_clean,
    is_stale,
    compute_poll_ages,
    get_rejected_documents,
    get_quarantined_responses,
)
from hazecast.operators.features import (
    get_recompute_context,
    with_features,
    nullify_change_rate_after_zero,
)
from hazecast.operators.history import History
from hazecast.operators.keyed import keep_last
from hazecast.schema import (
    BRONZE_QUARANTINE,
    KEY,
    POLL_ORDER,
    READING_COLUMNS,
    RESPONSE_QUARANTINE,
    STALE_POLLS,
    STORED_FEATURES,
)
from hazecast.session import (
    materialize,
    observed,
    run_concurrently,
    repartition_if_small,
)
from hazecast.sources.day_index import DayIndex, city_shard
from hazecast.sources.warehouse import Warehouse


def _filter_by_cities(responses: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    city_filter = (
        F.lit(True)
        if cities is None
        else city_key("city").isin([city_key(F.lit(city)) for city in cities])
    )
    return repartition_if_small(responses.filter(city_filter))


class _ParsedBatch(NamedTuple):
    """Materialized ``parsed`` responses and the partitions they affect in each table."""

    parsed: DataFrame
    bronze_days: list[str]
    silver_days: list[str]
    unusable_days: list[str]
    stale_days: list[str]
    shards: list[str]


def _materialize_batch(warehouse: Warehouse, parsed_df: DataFrame) -> _ParsedBatch:
    """Materialize parsed responses and collect the affected partitions.

    Extracting ``raw_data`` needs a second pass over the body, so it is deferred to the responses that Bronze keeps.
    """
    is_usable = is_accepted() & is_clean()
    partition_cols = {
        "bronze_days": F.when(is_accepted(), warehouse.bronze.partition()),
        "silver_days": F.when(is_usable, warehouse.silver.partition()),
        "unusable_days": F.when(
            ~is_usable, warehouse.table(RESPONSE_QUARANTINE).partition()
        ),
        "stale_days": F.when(
            is_accepted() & is_stale(), warehouse.table(STALE_POLLS).partition()
        ),
        "shards": F.when(is_usable, city_shard()),
    }
    # Compute these in a separate step. Inside an observed aggregate they would be interpreted for every response, and
    # fused with the cleaning step they would make the generated method too long for the JIT compiler.
    tagged_df = with_columns_computed_once(parsed_df.drop("raw_data"), **partition_cols)
    observed_df, get_partitions = observed(
        tagged_df, **{name: F.collect_set(name) for name in partition_cols}
    )
    return _ParsedBatch(
        materialize(observed_df.drop(*partition_cols)), **get_partitions()
    )


def _write_raw_batch(warehouse: Warehouse, batch: _ParsedBatch) -> None:
    """Write the batch to the Bronze, quarantine and stale polls tables."""
    parsed_df = batch.parsed
    quarantine = warehouse.table(RESPONSE_QUARANTINE)
    is_refused = F.col("stage") == "refused"
    accepted_df = parsed_df.filter(is_accepted()).withColumnRenamed("body", "raw_data")
    deferred_cols = {"raw_data": extract_member_json(F.col("raw_data"), "data")}
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze.upsert(
            accepted_df,
            POLL_ORDER,
            partitions=batch.bronze_days,
            deferred=deferred_cols,
        ),
        lambda: quarantine.upsert(
            get_quarantined_responses(parsed_df),
            partitions=batch.unusable_days,
            refused=is_refused,
        ),
        lambda: warehouse.table(STALE_POLLS).append_new(
            compute_poll_ages(parsed_df).filter("is_stale"), batch.stale_days
        ),
    )


def ingest_bronze(
    warehouse: Warehouse, responses: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Write responses to Bronze without cleaning them and return the keys written."""
    documents_df = to_bronze_documents(_filter_by_cities(responses, cities))
    batch = _materialize_batch(
        warehouse, documents_df.withColumn("rejection", F.lit(None).cast("string"))
    )
    _write_raw_batch(warehouse, batch)
    return batch.parsed.filter(is_accepted()).select(*KEY).distinct()


def _build_unlabelled_gold(silver: History, written_keys: DataFrame) -> DataFrame:
    features_df = with_features(
        get_recompute_context(silver, written_keys, neighbours=False)
    )
    matched_df = features_df.join(written_keys, list(KEY), "left_semi")
    return materialize(
        nullify_change_rate_after_zero(matched_df).select(*KEY, "aqi", *STORED_FEATURES)
    )


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: Sequence[str] | None = None,
    relabel: bool = False,
) -> DataFrame:
    """Upsert responses into all three layers and return the Gold rows written.

    By default, each new reading gets one unlabelled Gold row and no other row changes. With ``relabel``, exactly the
    rows whose features or labels change are written, so Gold always matches a full rebuild from Silver.
    In both modes, only the day partitions around the readings are read.
    """
    spark = warehouse.spark
    silver = warehouse.silver
    gold = warehouse.gold
    batch = _materialize_batch(
        warehouse, clean_responses(_filter_by_cities(responses, cities))
    )
    polls = batch.parsed.filter(is_accepted() & is_clean()).select(
        *READING_COLUMNS, *POLL_ORDER
    )

    def write_gold(history: History, keys: DataFrame) -> DataFrame:
        gold_df = (
            compute_gold_changes(gold, history, keys).drop("action")
            if relabel
            else _build_unlabelled_gold(history, keys)
        )
        index = DayIndex(gold, batch.shards)
        upsert_with_surrogate_ids(
            gold, gold_df, days=None if relabel else batch.silver_days
        )
        index.update(gold_df)
        return gold_df

    def write_silver_and_gold() -> DataFrame:
        readings = materialize(keep_last(polls, KEY, *POLL_ORDER))
        index = DayIndex(silver, batch.shards)
        upsert_with_surrogate_ids(silver, readings, POLL_ORDER, batch.silver_days)
        history = index.history()
        keys = readings.select(*KEY)
        return run_concurrently(
            spark, lambda: write_gold(history, keys), lambda: index.update(keys)
        )[0]

    return run_concurrently(
        spark, write_silver_and_gold, lambda: _write_raw_batch(warehouse, batch)
    )[0]


def clean_bronze(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Clean Bronze documents, upsert them into Silver and return the readings written.

    Matching Silver rows are replaced in full. Rejected documents are quarantined.
    """
    cleaned_df = clean_documents(repartition_if_small(bronze_df))
    cleaned_df = materialize(
        cleaned_df.withColumn("raw_data", F.when(~is_clean(), F.col("raw_data")))
    )
    readings = cleaned_df.filter(is_clean())
    run_concurrently(
        warehouse.spark,
        lambda: upsert_with_surrogate_ids(warehouse.silver, readings),
        lambda: warehouse.table(BRONZE_QUARANTINE).upsert(
            get_rejected_documents(cleaned_df)
        ),
    )
    return readings
