"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast import schema
from hazecast.functions.clock import DAY, HOUR, LOCAL_OFFSET, MINUTE, parse_zone
from hazecast.jobs import (
    audit,
    backfill,
    cleanup,
    gold,
    ingest,
    ingest_runs,
    serving,
    training,
)
from hazecast.models.candidates import RECIPES, Recipe
from hazecast.operators.coverage import BACKFILL_DAYS
from hazecast.operators.dashboard import ALERT_ABOVE_AQI
from hazecast.operators.frozen import MAX_REPEATS
from hazecast.operators.keyed import filter_cities
from hazecast.plans import all_queries
from hazecast.session import build_session
from hazecast.sources.export import FORMATS, export_series
from hazecast.sources.inputs import read_landed_responses
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.layers import ingest_continuously
from hazecast.streaming.runner import read_landing_stream

MAX_DISPLAY_ROWS = 50


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _validate_timezone(name: str) -> str:
    parse_zone(name)
    return name


def _parse_candidate(text: str) -> tuple[str, Recipe]:
    name, _, factory = text.partition("=")
    if not factory and name not in RECIPES:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(RECIPES)}, or NAME=MODULE:FUNCTION"
        )
    return name, pkgutil.resolve_name(factory) if factory else RECIPES[name]


def _days(text: str) -> timedelta:
    if not float(text) >= 0:
        raise argparse.ArgumentTypeError("expected 0 or more days")
    return float(text) * DAY


_OPTIONS = {
    "reclaim": {
        "action": "store_true",
        "help": "free what this run wrote and replaced, once past its retention",
    },
    "retention": {
        "type": _days,
        "metavar": "DAYS",
        "help": "how long replaced data is kept",
    },
    "zone": {
        "type": _validate_timezone,
        "help": "a time zone such as America/New_York, or an offset such as +05:00",
    },
    "candidates": {
        "type": _parse_candidate,
        "nargs": "+",
        "help": "built-in names, or NAME=MODULE:FUNCTION for a function that returns a Spark ML regressor",
    },
    "lead_hours": {
        "type": float,
        "nargs": "+",
        "default": [24, 48, 72],
        "help": "how far ahead to forecast",
    },
    "offset_minutes": {
        "type": int,
        "nargs": "+",
        "default": [-30, 0, 30],
        "help": "where to seek a label, best first",
    },
    "landing": {"required": True, "help": "folder of responses as JSON lines"},
    "cities": {"nargs": "+", "help": "only these cities"},
    "relabel": {
        "action": "store_true",
        "help": "also rebuild the features and labels of affected rows",
    },
    "interval": {
        "help": 'keep running, with a batch every so often, such as "1 minute"'
    },
    "files_per_batch": {"type": int},
    "end": {
        "type": _parse_timestamp,
        "help": "last hourly slot (default: the current hour)",
    },
    "days": {"type": int, "default": BACKFILL_DAYS},
    "max_repeats": {
        "type": int,
        "default": MAX_REPEATS,
        "help": "repeats of a value that are still believed",
    },
    "now": {
        "type": _parse_timestamp,
        "help": "the clock, in ISO 8601 (default: the current time)",
    },
    "run_id": {"help": "eight characters; give the same id again to resume a run"},
    "above": {"type": int, "default": ALERT_ABOVE_AQI, "help": "alert above this AQI"},
    "names": {"nargs": "+", "required": True, "help": "cities, in any case"},
    "layer": {"choices": schema.LAYERS, "default": "gold"},
    "columns": {"nargs": "+", "default": ["aqi"]},
    "text_format": {"choices": FORMATS, "default": "csv"},
    "output": {"required": True, "help": "a new folder"},
}


def _ingest(
    warehouse: Warehouse,
    landing: str,
    cities: list[str] | None,
    relabel: bool,
    now: datetime | None,
) -> DataFrame:
    """Upsert landed responses into Bronze, Silver and Gold, and record the run."""
    return ingest_runs.run_ingest(
        warehouse, read_landed_responses(warehouse.spark, landing), now, cities, relabel
    )


def _ingest_history(
    warehouse: Warehouse, now: datetime | None, retention: timedelta | None
) -> DataFrame:
    """Show each ingest run's changes per layer, and whether the data it replaced has expired."""
    history_df = ingest_runs.get_run_history(
        warehouse, now, ingest_runs.RETENTION if retention is None else retention
    )
    return history_df.orderBy(history_df.run_at.desc(), "layer")


def _stream(
    warehouse: Warehouse,
    landing: str,
    interval: str | None,
    files_per_batch: int | None,
    reclaim: bool,
    retention: timedelta | None,
) -> None:
    """Ingest responses as they land, resuming where the last run stopped."""
    responses_df = read_landing_stream(warehouse.spark, landing, files_per_batch)
    vacuum_retention = (retention or timedelta(0)) if reclaim else None
    ingest_continuously(
        warehouse, responses_df, interval, vacuum_retention
    ).awaitTermination()


def _rebuild_silver(warehouse: Warehouse) -> DataFrame:
    """Reprocess all of Bronze into Silver."""
    return ingest.clean_bronze(warehouse, warehouse.read(schema.BRONZE)).select(
        *schema.READING_COLUMNS
    )


def _backfill(
    warehouse: Warehouse, end: datetime | None, days: int, cities: list[str] | None
) -> DataFrame:
    """Impute missing hours and build labelled Gold rows."""
    end = end or datetime.now(UTC).replace(minute=0, second=0, microsecond=0)
    result = backfill.backfill(warehouse, end, days, cities)
    print(f"Gold rows saved: {result.saved}, skipped: {result.skipped}")
    return warehouse.read(schema.BACKFILL_REPORT)


def _train(
    warehouse: Warehouse,
    now: datetime | None,
    run_id: str | None,
    candidates: list[tuple] | None,
    zone: str | None,
) -> DataFrame:
    """Evaluate, backtest and log the candidate models, and promote the best if it beats the champion."""
    if candidates and len(dict(candidates)) < len(candidates):
        raise ValueError("Every candidate needs a name of its own.")
    return training.train(warehouse, now, run_id, dict(candidates or RECIPES), zone)


def _evaluate_lead_times(
    warehouse: Warehouse, lead_hours: list[float], offset_minutes: list[int]
) -> DataFrame:
    """Label the history at the given lead times, and evaluate a ridge model and the naive baseline for each."""
    lead_times = [hours * HOUR for hours in lead_hours]
    offsets = [minutes * MINUTE for minutes in offset_minutes]
    return training.compare_lead_times(warehouse, lead_times, offsets)


def _score_in_timezone(warehouse: Warehouse, zone: str | None) -> DataFrame:
    """Train a ridge model using local time in the given time zone (default UTC), and score every reading."""
    return serving.score_in_zone(warehouse, zone or "UTC")


def _forecast(warehouse: Warehouse, cities: list[str] | None) -> DataFrame:
    """Publish the champion model's three-day forecasts."""
    serving.publish_forecasts(warehouse, cities)
    return filter_cities(warehouse.read(schema.FORECAST_RECORDS), cities)


def _serve(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Show forecasts and latest readings for the given cities, or the reason no forecast is available."""
    result = serving.serve_cities(warehouse, names)
    result.outcomes.show(truncate=False)
    return result.series.orderBy("city", "series", "position")


def _list_superseded(
    warehouse: Warehouse, now: datetime | None, retention: timedelta | None
) -> None:
    """List directories no table references; with a retention period, list only expired ones and their sizes."""
    if retention is None:
        for folder in warehouse.superseded_folders():
            print(folder)
        return
    for folder in cleanup.list_expired_data(
        warehouse, None, retention, now
    ).toLocalIterator():
        print(folder.location, folder.bytes, sep="\t")


def _queue_alerts(warehouse: Warehouse, now: datetime | None, above: int) -> DataFrame:
    """Queue the alerts that are due."""
    return serving.dispatch_alerts(warehouse, now or datetime.now(UTC), above).select(
        "message"
    )


def _export(
    warehouse: Warehouse,
    layer: str,
    output: str,
    columns: list[str],
    cities: list[str] | None,
    text_format: str,
    zone: str | None,
) -> DataFrame:
    """Export a layer in a text format, sorted by time within each city."""
    output_zone = LOCAL_OFFSET if zone is None else parse_zone(zone)
    return export_series(
        warehouse.read(schema.LAYERS[layer]),
        output,
        columns,
        cities,
        text_format,
        output_zone,
    )


_JOBS: dict[str, tuple[Callable[..., DataFrame | None], list[str]]] = {
    "ingest": (_ingest, ["landing", "cities", "relabel", "now"]),
    "ingest-history": (_ingest_history, ["now", "retention"]),
    "stream": (
        _stream,
        ["landing", "interval", "files_per_batch", "reclaim", "retention"],
    ),
    "reclean": (_rebuild_silver, []),
    "backfill": (_backfill, ["end", "days", "cities"]),
    "purge-imputed": (training.retrain_without_imputed, []),
    "resample": (gold.resample, []),
    "audit": (audit.audit_layers, []),
    "merge-gold": (gold.merge_gold, []),
    "mature-labels": (gold.mature_labels, []),
    "repair-calendars": (gold.repair_calendars, []),
    "remove-frozen": (cleanup.remove_frozen_rows, ["cities", "max_repeats", "run_id"]),
    "remove-duplicates": (cleanup.remove_duplicate_readings, ["cities"]),
    "train": (_train, ["now", "run_id", "candidates", "zone"]),
    "lead-skill": (_evaluate_lead_times, ["lead_hours", "offset_minutes"]),
    "train-per-city": (training.train_per_city, []),
    "forecast": (_forecast, ["cities"]),
    "serve": (_serve, ["names"]),
    "score-history": (serving.publish_scored_history, []),
    "score-in-zone": (_score_in_timezone, ["zone"]),
    "alerts": (_queue_alerts, ["now", "above"]),
    "export": (
        _export,
        ["layer", "output", "columns", "cities", "text_format", "zone"],
    ),
    "superseded": (_list_superseded, ["now", "retention"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality forecasting on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, option_names) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--warehouse",
            required=True,
            help="folder of the tables that the job maintains",
        )
        job_parser.add_argument(
            "--source", help="folder of tables to start from; it is only read"
        )
        for option in dict.fromkeys([*option_names, "reclaim", "retention"]):
            job_parser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query without changing any table."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--tables", required=True, help="a warehouse, or a folder of <table>.parquet"
    )
    query_parser.add_argument("--now", **_OPTIONS["now"])
    query_parser.add_argument("--zone", **_OPTIONS["zone"])
    query_parser.add_argument(
        "--end", type=_parse_timestamp, help="last hourly slot of a backfill period"
    )
    query_parser.add_argument("--days", type=int, help="length of a backfill period")
    query_parser.add_argument(
        "--first", type=_parse_timestamp, help="first training run to replay"
    )
    query_parser.add_argument(
        "--last", type=_parse_timestamp, help="last training run to replay"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    query = all_queries()[args.name]
    options = vars(args) | {"now": args.now or datetime.now(UTC)}
    kwargs = {
        name: options[name]
        for name in inspect.signature(query).parameters
        if options.get(name) is not None
    }
    result_df = query(spark, args.tables, **kwargs)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return None


def _show(df: DataFrame | None) -> None:
    if df is not None:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _show(_run_query(spark, args))
        return
    job, option_names = _JOBS[args.command]
    warehouse = Warehouse(spark, args.warehouse, args.source)
    _show(job(warehouse, **{name: getattr(args, name) for name in option_names}))
    if args.reclaim:
        _show(
            cleanup.reclaim_space(
                warehouse, list(schema.LAYERS.values()), args.retention or timedelta(0)
            )
        )
