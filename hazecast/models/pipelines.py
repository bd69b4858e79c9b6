"""Custom candidate models: any Spark ML regressor, or a pipeline that ends in one.

The estimator is fitted once per horizon. Its input has the eight model features, both as columns and as the vector
``features``, and that horizon's ``label``. The fitted model adds ``prediction``. These are Spark ML's default column
names, so standard regressors need no configuration. To be promoted, a model must survive a Spark ML save/load round
trip unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models.linear import RIDGE_PENALTY
from hazecast.schema import HORIZONS, LABELS, MODEL_FEATURES, PREDICTIONS
from hazecast.session import run_concurrently

# An estimator instance or a factory function that returns one.
CustomEstimatorSpec = Estimator | Callable[[], Estimator]
# Relative tolerance for comparing predictions, allowing for differences in floating-point summation order.
_ROUNDING_TOLERANCE = 1e-9


def create_estimator(spec: CustomEstimatorSpec) -> Estimator:
    """Return a fresh copy of the estimator so that fits do not share an instance."""
    estimator = spec() if callable(spec) else spec
    if not isinstance(estimator, Estimator):
        raise TypeError(
            f"A candidate is a built-in recipe or a Spark ML estimator, unlike {estimator!r}."
        )
    return estimator.copy()


def _assemble_features(
    df: DataFrame, features: Sequence[Column | str], passthrough_col: Column
) -> DataFrame:
    selected_df = df.select(*features, passthrough_col)
    renamed_df = selected_df.toDF(*MODEL_FEATURES, selected_df.columns[-1])
    return VectorAssembler(
        inputCols=list(MODEL_FEATURES), outputCol="features"
    ).transform(renamed_df)


def _flatten_stages(model: Transformer) -> list[Transformer]:
    return (
        [stage for child in model.stages for stage in _flatten_stages(child)]
        if isinstance(model, PipelineModel)
        else [model]
    )


def fit_pipeline(
    train_df: DataFrame, spec: CustomEstimatorSpec, horizon: int
) -> PipelineModel:
    """Fit the estimator for one horizon. Labels for other horizons are excluded from its input."""
    label = F.col(LABELS[HORIZONS.index(horizon)]).alias("label")
    stages = _flatten_stages(
        create_estimator(spec).fit(_assemble_features(train_df, MODEL_FEATURES, label))
    )
    if non_writable_stages := [
        stage for stage in stages if not isinstance(stage, MLWritable)
    ]:
        raise TypeError(
            f"{non_writable_stages[0]!r} cannot be saved, so it could never be served."
        )
    return PipelineModel(stages)


@dataclass(frozen=True)
class Pipelines:
    """A fitted custom candidate, with one Spark ML model per horizon."""

    models: Sequence[PipelineModel]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Pipelines":
        return cls(
            run_concurrently(
                spark,
                *[
                    partial(PipelineModel.load, f"{path}/day_{horizon}")
                    for horizon in HORIZONS
                ],
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        horizon_models = zip(HORIZONS, self.models, strict=True)
        run_concurrently(
            spark,
            *[
                partial(model.save, f"{path}/day_{horizon}")
                for horizon, model in horizon_models
            ],
        )

    def predict(
        self,
        df: DataFrame,
        horizon: int,
        output_col: str,
        features: Sequence[Column | str] = MODEL_FEATURES,
    ) -> DataFrame:
        """Add one horizon's prediction from ``features`` as ``output_col``, dropping all intermediate columns."""
        model = self.models[HORIZONS.index(horizon)]
        scored_df = model.transform(
            _assemble_features(df, features, F.struct("*").alias("_row"))
        )
        return scored_df.select(
            "_row.*", F.col("prediction").cast("double").alias(output_col)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the three prediction columns. Input rows must have all model features."""
        for horizon, output_col in zip(HORIZONS, PREDICTIONS, strict=True):
            df = self.predict(df.drop(output_col), horizon, output_col)
        return df

    def disagreements(self, other: "Pipelines", df: DataFrame) -> int:
        """Count the predictions on ``df``, across all horizons, that do not match those of ``other``."""
        is_close = F.abs(F.col("own") - F.col("other")) <= _ROUNDING_TOLERANCE * (
            1 + F.abs("own")
        )

        def count_mismatches(horizon: int) -> int:
            scored_df = other.predict(
                self.predict(df.select(*MODEL_FEATURES), horizon, "own"),
                horizon,
                "other",
            )
            return scored_df.select(F.count_if(~is_close.eqNullSafe(True))).first()[0]

        return sum(
            run_concurrently(
                df.sparkSession,
                *[partial(count_mismatches, horizon) for horizon in HORIZONS],
            )
        )


class Ridge(Estimator):
    """The ridge candidate as a final pipeline stage, for use with a custom ``features`` vector.

    Minimises the sum of squared errors plus ``penalty`` times the squared, unscaled coefficients. Spark ML divides the
    errors by the row count and the penalty by the label's standard deviation, so ``regParam`` is derived from the data.
    """

    def __init__(self, features: str = "features", penalty: float = RIDGE_PENALTY):
        super().__init__()
        self._features, self._penalty = features, penalty

    def _fit(self, dataset: DataFrame) -> Transformer:
        agg_exprs = (
            F.count("*"),
            F.avg("label"),
            F.stddev_pop("label"),
            Summarizer.variance(F.col(self._features)),
        )
        n_rows, label_mean, label_stddev, variances = dataset.select(*agg_exprs).first()
        # Drop constant features: they get zero weight anyway, but make Spark ML fall back to an iterative solver.
        non_constant_indices = [
            index for index, variance in enumerate(variances.toArray()) if variance > 0
        ]
        if not non_constant_indices:
            return SQLTransformer(
                statement=f"SELECT *, double('{label_mean!r}') AS prediction FROM __THIS__"
            )
        slicer = VectorSlicer(
            inputCol=self._features, outputCol="_varying", indices=non_constant_indices
        )
        reg_param = self._penalty * label_stddev / n_rows
        regression = LinearRegression(
            featuresCol="_varying",
            regParam=reg_param,
            solver="normal",
            standardization=False,
        )
        return PipelineModel([slicer, regression.fit(slicer.transform(dataset))])
