"""Column groups and explicit specifications for every table. Schemas are never inferred."""

from dataclasses import dataclass

KEY = ("city", "ts")
POLLUTANTS = ("pm25", "pm10", "no2", "o3", "co", "so2")
# Sort order for deduplicating responses for the same reading; the latest takes precedence.
POLL_ORDER = ("fetched_at", "response_id")

CALENDAR_FEATURES = ("hour", "day_of_week", "month")
HISTORY_FEATURES = ("aqi_lag_1h", "aqi_lag_24h", "aqi_roll_mean_24h", "aqi_change_rate")
STORED_FEATURES = CALENDAR_FEATURES + HISTORY_FEATURES
MODEL_FEATURES = ("city_encoded", *STORED_FEATURES)

HORIZONS = (1, 2, 3)
LABELS = tuple(f"aqi_d{horizon}" for horizon in HORIZONS)
PREDICTIONS = tuple(f"predicted_d{horizon}" for horizon in HORIZONS)
MEASURES = ("rmse", "mae", "r2")
HOLDOUT_METRICS = tuple(
    f"{metric}_d{horizon}" for metric in MEASURES for horizon in HORIZONS
)

# Candidate models, in tie-breaking order for equal scores.
CANDIDATES = (
    "naive_baseline",
    "ridge",
    "random_forest",
    "boosted_depthwise",
    "boosted_histogram",
)

READING_COLUMNS = (*KEY, "aqi", *POLLUTANTS)
GOLD_COLUMNS = (*KEY, "aqi", *STORED_FEATURES, *LABELS)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key, partitioning and file format.

    If ``partition_by`` is a timestamp column, the table is partitioned by its UTC date. The table tracks a high-water
    mark for its ``serial`` column.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    format: str = "parquet"
    serial: str | None = None


def build_fields_ddl(columns: tuple[str, ...], sql_type: str) -> str:
    """Return a DDL fragment declaring several columns of the same type."""
    return ", ".join(f"{column} {sql_type}" for column in columns)


_READING_DDL = "city string, ts timestamp, aqi int"
# Lineage columns identifying the poll that wrote a row. Null for rows not written by the ingest jobs.
_LINEAGE_DDL = "fetched_at timestamp, response_id bigint"
_FEATURES_DDL = f"{build_fields_ddl(CALENDAR_FEATURES, 'int')}, {build_fields_ddl(HISTORY_FEATURES, 'double')}"
_GOLD_DDL = f"{_READING_DDL}, {_FEATURES_DDL}, {build_fields_ddl(LABELS, 'double')}"
_RUN_POSITION_DDL = (
    f"gold_id bigint, {_READING_DDL}, run_start timestamp, run_position bigint"
)

# Input tables.
RESPONSES = TableSpec(
    "feed_responses",
    "response_id bigint, city string, station_id string, fetched_at timestamp, body string",
)
STATIONS = TableSpec("stations", "city string, station_id string")
REQUESTS = TableSpec(
    "forecast_requests",
    "request_id bigint, requested_at timestamp, endpoint string, city string",
)
BACKTESTS = TableSpec(
    "backtest_predictions",
    "run_id string, model_type string, scored_at timestamp, fold int, city string, ts timestamp, "
    "horizon int, actual double, predicted double",
)

# Medallion layers: Bronze, Silver and Gold.
BRONZE = TableSpec(
    "bronze_readings",
    f"city string, ts timestamp, raw_data string, {_LINEAGE_DDL}",
    KEY,
    "ts",
)
SILVER = TableSpec(
    "silver_readings",
    f"reading_id bigint, {_READING_DDL}, {build_fields_ddl(POLLUTANTS, 'double')}, {_LINEAGE_DDL}, is_imputed boolean",
    KEY,
    "ts",
    serial="reading_id",
)
GOLD = TableSpec(
    "gold_features", f"gold_id bigint, {_GOLD_DDL}", KEY, "ts", serial="gold_id"
)
LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
REBUILT_GOLD = TableSpec("rebuilt_gold", _GOLD_DDL, KEY, "ts")
HOURLY_SERIES = TableSpec(
    "hourly_readings",
    f"city string, ts timestamp, source_ts timestamp, readings bigint, aqi int, {build_fields_ddl(POLLUTANTS, 'double')}",
    KEY,
    "ts",
)
LEAD_LABELS = TableSpec(
    "lead_labels",
    "city string, ts timestamp, lead_minutes int, label double, offset_minutes int",
    (*KEY, "lead_minutes"),
    "ts",
)

# Models and training logs.
RUN_LOG = TableSpec(
    "training_runs",
    f"run_id string, model_type string, ts timestamp, {build_fields_ddl(HOLDOUT_METRICS, 'double')}",
    ("run_id", "model_type"),
)
REGISTRY = TableSpec(
    "model_registry",
    "version string, model_type string, trained_at timestamp, metrics map<string,double>, "
    "feature_columns array<string>, lib_versions string, run_id string",
    ("version",),
)
# A model is either stored inline or persisted by Spark ML in the ``pipelines`` directory. If ``zone`` is set, its
# calendar features are derived from local time in that time zone instead of being read from the stored rows.
MODELS = TableSpec(
    "model_store",
    "version string, intercepts array<double>, "
    "weights array<struct<horizon:int, feature:string, weight:double>>, "
    "nodes array<struct<horizon:int, tree:int, node:int, feature:string, threshold:double, "
    "left_node:int, right_node:int, leaf_value:double, cover:bigint, gain:double>>, pipelines string, zone string",
    ("version",),
    "version",
)
ENCODERS = TableSpec(
    "encoder_cities", "version string, city string", ("version", "city"), "version"
)
CITY_MODELS = TableSpec(
    "city_models",
    f"city string, horizon int, intercept double, {build_fields_ddl(STORED_FEATURES, 'double')}",
    ("city", "horizon"),
)

# Quarantine tables and job reports.
RESPONSE_QUARANTINE = TableSpec(
    "response_quarantine",
    f"{RESPONSES.schema}, stage string, reason string",
    ("response_id",),
    "fetched_at",
)
BRONZE_QUARANTINE = TableSpec(
    "bronze_quarantine",
    "city string, ts timestamp, reason string, raw_data string",
    KEY,
    "ts",
)
STALE_POLLS = TableSpec(
    "stale_polls",
    f"{_LINEAGE_DDL}, city string, ts timestamp, age_minutes bigint",
    ("response_id",),
    "fetched_at",
)
INGEST_RUNS = TableSpec(
    "ingest_runs",
    "run_at timestamp, layer string, inserted bigint, replaced bigint, skipped bigint, live_keys bigint",
    ("run_at", "layer"),
    "run_at",
)
AUDIT_FINDINGS = TableSpec(
    "audit_findings", "city string, ts timestamp, findings array<string>", KEY, "ts"
)
BACKFILL_REPORT = TableSpec(
    "backfill_report", "city string, saved bigint, skipped bigint", ("city",)
)
CLEANUP_REPORT = TableSpec(
    "cleanup_report",
    "run_id string, city string, removed bigint",
    ("run_id", "city"),
    "run_id",
)

# Serving tables.
FORECAST_RECORDS = TableSpec(
    "forecast_records",
    "city string, version string, as_of string, forecast array<struct<day:int, date:string, aqi:int>>, "
    "max_aqi int, alert_level string",
    ("city",),
    format="json",
)
RAW_FORECASTS = TableSpec(
    "raw_forecasts",
    "city string, horizon int, as_of timestamp, forecast_date date, predicted double",
    ("city", "horizon"),
)
SCORED_HISTORY = TableSpec(
    "scored_history",
    f"gold_id bigint, city string, ts timestamp, {build_fields_ddl(PREDICTIONS, 'double')}, used_defaults boolean",
    KEY,
    "ts",
)
LOCAL_PREDICTIONS = TableSpec(
    "local_predictions",
    f"city string, ts timestamp, ts_local string, {build_fields_ddl(CALENDAR_FEATURES, 'int')}, {build_fields_ddl(PREDICTIONS, 'double')}",
    KEY,
    "ts",
)
ALERT_OUTBOX = TableSpec(
    "alert_outbox",
    "alert_id string, city string, kind string, alert_date date, aqi int, alert_level string, colour string, "
    "as_of timestamp, is_stale boolean, message string",
    ("alert_id",),
    "alert_date",
)

# Tables maintained by the streaming jobs.
CLEANING_COUNTS = TableSpec(
    "cleaning_counts",
    "city string, reading_date date, saved bigint, rejected bigint, max_aqi int",
    ("city", "reading_date"),
    "reading_date",
)
CURRENT_ALERTS = TableSpec(
    "current_alerts",
    "city string, reading_id bigint, ts timestamp, aqi int, alert_level string",
    ("city",),
)
FEED_STATUS = TableSpec(
    "feed_status",
    "city string, last_poll timestamp, last_reading timestamp, is_stale boolean",
    ("city",),
)
RUN_POSITIONS = TableSpec("run_places", _RUN_POSITION_DDL, KEY, "ts")
FROZEN_FLAGS = TableSpec("frozen_flags", _RUN_POSITION_DDL, KEY, "ts")
LABEL_SOURCES = TableSpec(
    "label_sources", f"reading_id bigint, {_READING_DDL}", KEY, "ts"
)
LABELLED_EXAMPLES = TableSpec(
    "labelled_examples",
    f"{_READING_DDL}, {build_fields_ddl(LABELS, 'double')}",
    KEY,
    "ts",
)
LIVE_FORECASTS = TableSpec(
    "live_forecasts",
    f"city string, version string, as_of timestamp, {build_fields_ddl(LABELS, 'int')}, max_aqi int, alert_level string",
    ("city",),
)
REQUEST_OUTCOMES = TableSpec(
    "request_outcomes",
    "request_id bigint, requested_at timestamp, outcome string",
    ("request_id",),
    "requested_at",
)
HOURLY_OUTCOMES = TableSpec(
    "hourly_outcomes",
    "hour_start timestamp, outcome string, requests bigint",
    ("hour_start", "outcome"),
)
