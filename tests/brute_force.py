"""Brute-force pandas reference implementations of the model computations."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd

from hazecast.schema import LABELS, MODEL_FEATURES, STORED_FEATURES


def encode_cities(gold_df: pd.DataFrame) -> pd.DataFrame:
    """Return all rows, adding an ordinal encoding for cities that have at least one labelled row."""
    codes = {
        city: code
        for code, city in enumerate(
            sorted(set(gold_df.dropna(subset=list(LABELS)).city))
        )
    }
    return gold_df.assign(city_encoded=gold_df.city.map(codes))


def examples(gold_df: pd.DataFrame) -> pd.DataFrame:
    return (
        encode_cities(gold_df)
        .dropna(subset=[*STORED_FEATURES, *LABELS])
        .sort_values(["ts", "city"])
    )


def build_serving_features(gold_df: pd.DataFrame) -> pd.DataFrame:
    return (
        encode_cities(gold_df)
        .fillna(dict.fromkeys(STORED_FEATURES, 0) | {"month": 1})
        .sort_values(["city", "ts"])
    )


def holdout(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df.iloc[: len(df) * 4 // 5], df.iloc[len(df) * 4 // 5 :]


def folds(df: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    fold_size = len(df) // 6
    return [
        (df.iloc[:start], df.iloc[start : start + fold_size])
        for start in range(len(df) - 5 * fold_size, len(df), fold_size)
    ]


def _build_design_matrix(df: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(features)].to_numpy(float)])


def ridge(train_df: pd.DataFrame, features=MODEL_FEATURES) -> np.ndarray:
    """Fit the intercept and weights per horizon by least squares, augmented with one row per penalised weight."""
    design = np.vstack(
        [_build_design_matrix(train_df, features), np.eye(len(features) + 1)[1:]]
    )
    targets = np.vstack(
        [train_df[list(LABELS)], np.zeros((len(features), len(LABELS)))]
    )
    return np.linalg.lstsq(design, targets)[0]


def predict_ridge(
    train_df: pd.DataFrame, df: pd.DataFrame, features=MODEL_FEATURES
) -> np.ndarray:
    return _build_design_matrix(df, features) @ ridge(train_df, features)


def mean_squared_errors(
    model_name: str,
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    features=MODEL_FEATURES,
) -> np.ndarray:
    predictions = (
        predict_ridge(train_df, test_df, features)
        if model_name == "ridge"
        else train_df[list(LABELS)].mean()
    )
    return ((test_df[list(LABELS)] - predictions) ** 2).mean().to_numpy()


def compute_tree_expectation(
    tree: dict[int, dict], df: pd.DataFrame, coalition: frozenset, node_id: int = 0
) -> np.ndarray | float:
    """Return the tree's expected value per row, conditioned on the features in ``coalition``."""
    node = tree[node_id]
    if node.get("feature") is None:
        return node["leaf_value"]
    left, right = (
        compute_tree_expectation(tree, df, coalition, node[side])
        for side in ("left_node", "right_node")
    )
    if node["feature"] in coalition:
        return np.where(
            df[node["feature"]].to_numpy() <= node["threshold"], left, right
        )
    return (
        left * tree[node["left_node"]]["cover"]
        + right * tree[node["right_node"]]["cover"]
    ) / node["cover"]


def trees(nodes: list[dict], horizon: int) -> list[dict[int, dict]]:
    horizon_nodes = [node for node in nodes if node["horizon"] == horizon]
    tree_ids = sorted({node["tree"] for node in horizon_nodes})
    return [
        {node["node"]: node for node in horizon_nodes if node["tree"] == tree_id}
        for tree_id in tree_ids
    ]


def compute_shapley_values(nodes: list[dict], df: pd.DataFrame) -> pd.DataFrame:
    """Compute next-day Shapley values over all 256 coalitions, plus the ``empty`` and ``full`` coalition values."""
    num_features = len(MODEL_FEATURES)
    ensemble = trees(nodes, 1)
    coalitions = [
        frozenset(subset)
        for size in range(num_features + 1)
        for subset in combinations(MODEL_FEATURES, size)
    ]
    payoffs = {
        coalition: sum(
            compute_tree_expectation(tree, df, coalition) for tree in ensemble
        )
        + np.zeros(len(df))
        for coalition in coalitions
    }
    shapley_values = {
        feature: sum(
            factorial(len(coalition))
            * factorial(num_features - len(coalition) - 1)
            * (payoffs[coalition | {feature}] - payoffs[coalition])
            for coalition in coalitions
            if feature not in coalition
        )
        / factorial(num_features)
        for feature in MODEL_FEATURES
    }
    return pd.DataFrame(
        shapley_values
        | {"empty": payoffs[coalitions[0]], "full": payoffs[coalitions[-1]]},
        index=df.index,
    )
