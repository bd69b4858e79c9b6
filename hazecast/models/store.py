"""Persistence for models and their city encoders, and the registry of promoted versions."""

import json
import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import pyspark
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast import __version__
from hazecast.functions.clock import calendar_fields, parse_zone
from hazecast.models.pipelines import Pipelines
from hazecast.models.portable import EMPTY_MODEL, Model
from hazecast.operators.encoding import with_city_codes
from hazecast.operators.keyed import join_by_city
from hazecast.operators.promotion import PromotionGate, registered_score
from hazecast.schema import (
    ENCODERS,
    HORIZONS,
    MEASURES,
    MODEL_FEATURES,
    MODELS,
    REGISTRY,
)
from hazecast.session import materialize, create_small_df
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_BATCH_SIZE = 8
_PIPELINE_FOLDER = "model_pipelines"


@dataclass(frozen=True)
class SavedModel:
    """A stored model and its city vocabulary. If no model was found, ``version`` is None and the vocabulary is empty.

    ``zone`` is the time zone of the calendar features used in training, or None if they were used as stored.
    """

    version: str | None
    model: Model | Pipelines
    vocabulary: DataFrame
    zone: str | None = None
    stored_encoder: DataFrame | None = None

    @cached_property
    def encoder(self) -> DataFrame:
        if self.stored_encoder is not None:
            return self.stored_encoder
        return with_city_codes(self.vocabulary, "version").select(
            "city", "city_encoded"
        )

    def for_reuse(self) -> "SavedModel":
        """Return a copy with a materialized encoder, so a stream does not recompute it for every micro-batch."""
        return replace(self, stored_encoder=materialize(self.encoder))

    def with_calendar(self, df: DataFrame, ts_col: str = "ts") -> DataFrame:
        """Recompute the calendar features in the model's time zone, if set, whichever zone they were written in."""
        return (
            df
            if self.zone is None
            else df.withColumns(calendar_fields(ts_col, parse_zone(self.zone)))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Apply ``with_calendar`` and add ``city_encoded``, dropping rows whose city is not in the vocabulary."""
        return join_by_city(self.with_calendar(df), self.encoder)


class ModelStore:
    """Reads and writes the model, encoder and registry tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def save(
        self,
        version: str,
        model: Model | Pipelines,
        cities_df: DataFrame,
        zone: str | None = None,
        validation_df: DataFrame | None = None,
    ) -> None:
        """Save a model of any type. Its row is written after its encoder and files, so a listed model is complete.

        A custom pipeline stage may lose fitted state when serialized. If ``validation_df`` is given, a pipeline model
        is therefore listed only if it makes the same predictions on all of those rows after being reloaded.
        """
        if isinstance(model, Pipelines):
            row = (
                version,
                [],
                [],
                [],
                self._save_pipelines(model, validation_df),
                zone,
            )
        else:
            row = (version, model.intercepts, model.weights, model.nodes, None, zone)
        self.save_encoder(version, cities_df)
        model_df = create_small_df(self._warehouse.spark, [row], MODELS.schema)
        self._warehouse.table(MODELS).replace_partitions([version], model_df)

    def save_encoder(self, version: str, cities_df: DataFrame) -> None:
        vocab_df = cities_df.select(F.lit(version).alias("version"), "city")
        self._warehouse.table(ENCODERS).replace_partitions([version], vocab_df)

    def vocabulary(self, version: str | None) -> DataFrame:
        """Return the city vocabulary of a version. It may contain duplicates."""
        return self._warehouse.read(ENCODERS).filter(F.col("version") == F.lit(version))

    def versions(self, condition: Column) -> DataFrame:
        """Return the distinct versions of the stored models matching ``condition``."""
        return (
            self._warehouse.read(MODELS).filter(condition).select("version").distinct()
        )

    def in_groups(self, condition: Column) -> Iterator[list[SavedModel]]:
        """Yield the models matching ``condition`` in batches of ``MODEL_BATCH_SIZE``. The last batch may be empty."""
        remaining_df = self.versions(condition).orderBy("version")
        while True:
            batch_versions = [
                row.version for row in remaining_df.take(MODEL_BATCH_SIZE)
            ]
            yield self._collect(
                self._warehouse.read(MODELS).filter(
                    F.col("version").isin(batch_versions)
                )
            )
            if len(batch_versions) < MODEL_BATCH_SIZE:
                return
            remaining_df = remaining_df.filter(F.col("version") > batch_versions[-1])

    def newest(self, condition: Column) -> SavedModel:
        """Load the model with the highest version among those matching ``condition``."""
        models = self._collect(
            self._warehouse.read(MODELS)
            .filter(condition)
            .orderBy(F.desc("version"))
            .limit(1)
        )
        return (
            models[0]
            if models
            else SavedModel(None, EMPTY_MODEL, self.vocabulary(None))
        )

    def load(self, version: str | None) -> SavedModel:
        return self.newest(F.col("version") == F.lit(version))

    def champion_version(self) -> str | None:
        """Return the latest registered version, which does not necessarily have the best score."""
        entry = self._champion_entry().first()
        return entry.version if entry else None

    def champion(self) -> SavedModel:
        version = self.champion_version()
        saved_model = self.load(version)
        if saved_model.version is None:
            log.warning(
                "There is no stored champion (registered: %s), so no city gets a forecast.",
                version,
            )
        return saved_model

    def health(self) -> DataFrame:
        """Return exactly one row with the champion, its vocabulary size, and whether it can be loaded."""
        is_champion = F.col("version") == F.lit(self.champion_version())
        model_df, cities_df = (
            self._warehouse.read(layout).filter(is_champion)
            for layout in (MODELS, ENCODERS)
        )
        entry_df = self._champion_entry()
        return (
            entry_df.agg(*[F.max(name).alias(name) for name in entry_df.columns])
            .withColumn("known_cities", cities_df.agg(F.count("*")).scalar())
            .withColumn(
                "model_loaded",
                model_df.exists()
                & (F.col("known_cities") > 0)
                & self._pipelines_load(model_df),
            )
        )

    def gate(self, runs_df: DataFrame) -> PromotionGate:
        """Build the promotion gate for ``runs_df``, excluding their own registry rows so reruns are idempotent."""
        other_runs_df = self._warehouse.read(REGISTRY).join(
            runs_df.select("run_id"), "run_id", "left_anti"
        )
        scores_df = other_runs_df.select(
            "trained_at", "version", registered_score().alias("score")
        )
        latest_entry = scores_df.orderBy(
            F.desc("trained_at"), F.desc("version"), "score"
        ).first()
        return PromotionGate(latest_entry.score if latest_entry else None)

    def register(self, promoted_df: DataFrame) -> None:
        """Append a registry row with twelve metrics for each promoted candidate that is not yet registered."""
        metrics = {
            f"{measure}_aqi_d{horizon}": f"{measure}_d{horizon}"
            for horizon in HORIZONS
            for measure in MEASURES
        } | {name: name for name in ("avg_rmse", "cv_rmse_mean", "cv_rmse_std")}
        entries_df = promoted_df.withColumns(
            {
                "metrics": F.map_from_arrays(
                    F.lit(list(metrics)), F.array(*metrics.values())
                ),
                "feature_columns": F.lit(list(MODEL_FEATURES)),
                "lib_versions": F.lit(
                    f"hazecast={__version__},pyspark={pyspark.__version__}"
                ),
            }
        )
        self._warehouse.table(REGISTRY).append_new(entries_df)

    def _save_pipelines(self, model: Pipelines, validation_df: DataFrame | None) -> str:
        folder = f"{_PIPELINE_FOLDER}/{uuid.uuid4().hex}"
        spark = self._warehouse.spark
        path = f"{self._warehouse.root}/{folder}"
        model.save(spark, path)
        if validation_df is not None and (
            num_changed := model.disagreements(
                Pipelines.load(spark, path), validation_df
            )
        ):
            raise ValueError(
                f"Saving changed {num_changed} predictions. A stage must save all that it learns."
            )
        return folder

    def _pipelines_load(self, models_df: DataFrame) -> bool:
        """Check that all pipelines load. Loading runs user code, which may be missing here or raise any exception."""
        for [folder] in models_df.select("pipelines").dropna().collect():
            try:
                Pipelines.load(self._warehouse.spark, self._warehouse.locate(folder))
            except Exception:
                log.exception("The model in %s cannot be loaded.", folder)
                return False
        return True

    def _champion_entry(self) -> DataFrame:
        entries_df = self._warehouse.read(REGISTRY).select(
            "version", "model_type", "trained_at"
        )
        return entries_df.orderBy(
            F.desc("trained_at"), F.desc("version"), F.desc("model_type")
        ).limit(1)

    def _collect(self, models_df: DataFrame) -> list[SavedModel]:
        # Collecting tens of thousands of tree nodes is several times faster as JSON than as nested rows.
        json_df = models_df.select(
            "version",
            F.to_json(F.struct("intercepts", "weights", "nodes")),
            "pipelines",
            "zone",
        )
        warehouse, models_by_version = self._warehouse, {}
        for version, model_json, folder, zone in json_df.collect():
            model = (
                Pipelines.load(warehouse.spark, warehouse.locate(folder))
                if folder
                else Model(**json.loads(model_json))
            )
            models_by_version[version] = SavedModel(
                version, model, self.vocabulary(version), zone
            )
        return list(models_by_version.values())
