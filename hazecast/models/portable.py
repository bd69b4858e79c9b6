"""Common format for built-in models: per horizon, the sum of an intercept, optional linear terms and optional trees.

Model size is bounded by hyperparameters, not by data volume. The largest candidate has 300 trees of 127 nodes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.models.kernels import SplitInterval, Leaf, TreeEnsemble
from hazecast.schema import HORIZONS, MODEL_FEATURES, PREDICTIONS, build_fields_ddl


def _iter_leaves(
    tree: dict[int, dict], node_id: int, intervals: dict[int, SplitInterval]
) -> Iterator[Leaf]:
    node = tree[node_id]
    if node.get("feature") is None:
        yield Leaf(node["leaf_value"], intervals)
        return
    feature = MODEL_FEATURES.index(node["feature"])
    threshold = node["threshold"]
    low, high, cover_fraction = intervals.get(feature, SplitInterval())
    children = {
        node["left_node"]: (low, min(high, threshold)),
        node["right_node"]: (max(low, threshold), high),
    }
    for child_id, bounds in children.items():
        child_interval = SplitInterval(
            *bounds, cover_fraction * tree[child_id]["cover"] / node["cover"]
        )
        yield from _iter_leaves(tree, child_id, intervals | {feature: child_interval})


@dataclass(frozen=True)
class Model:
    """The parameters of a built-in model: one row of the model store, without the version."""

    intercepts: list[float]
    weights: list[dict] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)

    @classmethod
    def linear(cls, intercepts: np.ndarray, weights: np.ndarray) -> "Model":
        """Build a linear model from one intercept per horizon and a weight matrix of shape (features, horizons)."""
        terms = [
            {"horizon": horizon, "feature": feature, "weight": weight}
            for horizon, horizon_weights in zip(
                HORIZONS, weights.T.tolist(), strict=True
            )
            for feature, weight in zip(MODEL_FEATURES, horizon_weights, strict=True)
        ]
        return cls(intercepts.tolist(), terms)

    def intercept_of(self, horizon: int) -> float:
        return self.intercepts[HORIZONS.index(horizon)]

    def weights_of(self, horizon: int) -> dict[str, float]:
        return {
            term["feature"]: term["weight"]
            for term in self.weights
            if term["horizon"] == horizon
        }

    def leaves_of(self, horizon: int) -> list[list[Leaf]]:
        """Return the leaves of each tree for ``horizon``, ordered by tree ID."""
        trees = defaultdict(dict)
        for node in self.nodes:
            if node["horizon"] == horizon:
                trees[node["tree"]][node["node"]] = node
        return [list(_iter_leaves(trees[tree_id], 0, {})) for tree_id in sorted(trees)]

    def trees_of(self, horizon: int) -> TreeEnsemble:
        return TreeEnsemble(self.leaves_of(horizon), len(MODEL_FEATURES))

    def linear_part(self, horizon: int) -> Column:
        terms = (
            F.col(feature) * weight
            for feature, weight in self.weights_of(horizon).items()
        )
        return sum(terms, F.lit(self.intercept_of(horizon)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the three prediction columns to rows with all model features. Models without trees run in the JVM."""
        predictions = {
            name: self.linear_part(horizon)
            for horizon, name in zip(HORIZONS, PREDICTIONS, strict=True)
        }
        if not self.nodes:
            return df.withColumns(predictions)
        ensembles = {
            name: self.trees_of(horizon)
            for horizon, name in zip(HORIZONS, PREDICTIONS, strict=True)
        }

        @F.pandas_udf(build_fields_ddl(PREDICTIONS, "double"))
        def sum_leaf_values(features: pd.DataFrame) -> pd.DataFrame:
            matrix = np.asarray(features, float)
            return pd.DataFrame(
                {
                    name: trees.outputs(matrix).sum(axis=1)
                    for name, trees in ensembles.items()
                }
            )

        # Marked non-deterministic only to stop a downstream filter from making Spark evaluate the UDF twice.
        scored_df = df.withColumn(
            "_leaves", sum_leaf_values.asNondeterministic()(F.struct(*MODEL_FEATURES))
        )
        totals = {
            name: linear_term + F.col("_leaves")[name]
            for name, linear_term in predictions.items()
        }
        return scored_df.withColumns(totals).drop("_leaves")


# Placeholder used when no model is stored. It is paired with an empty city encoder, so it scores no rows.
EMPTY_MODEL = Model([0.0] * len(HORIZONS))
