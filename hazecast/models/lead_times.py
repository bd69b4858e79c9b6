"""Ridge forecast skill by lead time. All lead times share each pass over the data but are evaluated independently."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.models.kernels import Moments
from hazecast.models.linear import LINEAR_RECIPES, summed_products
from hazecast.operators.encoding import with_city_codes
from hazecast.operators.examples import MIN_LABELLED_ROWS, all_not_null, holdout_split
from hazecast.operators.keyed import join_by_city
from hazecast.operators.slices import row_count, with_preceding_aggregates
from hazecast.schema import KEY, MODEL_FEATURES, STORED_FEATURES
from hazecast.session import materialize, create_small_df

_LEAD_COLUMN = "lead_minutes"
_SKILL_SCHEMA = f"{_LEAD_COLUMN} int, labelled bigint, off_target bigint, n_train bigint, n_test bigint, rmse double, naive_rmse double"


def _compute_rmse_by_lead(
    examples_df: DataFrame, cities_df: DataFrame, n_train: dict[int, int]
) -> dict[int, list[float]]:
    """Return the test RMSE of ridge and the mean baseline for each lead in ``n_train``. Only sums are collected."""
    lead_col = F.col(_LEAD_COLUMN)
    is_trainable = F.col(_LEAD_COLUMN).isin(list(n_train))
    codes_by_lead = F.map_from_entries(
        F.collect_list(F.struct(lead_col, "city_encoded"))
    ).alias("codes")
    codes_df = (
        with_city_codes(cities_df.filter(is_trainable), _LEAD_COLUMN)
        .groupBy("city")
        .agg(codes_by_lead)
    )
    sort_keys = [F.unix_micros("ts"), F.col("city")]
    indexed_df = with_preceding_aggregates(
        examples_df.filter(is_trainable), _LEAD_COLUMN, sort_keys, position=row_count()
    )
    encoded_df = join_by_city(indexed_df, codes_df).withColumn(
        "city_encoded", F.col("codes")[lead_col]
    )
    is_train_col = (
        F.col("position")
        < F.map_from_arrays(F.lit(list(n_train)), F.lit(list(n_train.values())))[
            lead_col
        ]
    )
    gram_rows = (
        encoded_df.groupBy(lead_col, is_train_col)
        .agg(summed_products(MODEL_FEATURES, ["label"]))
        .collect()
    )
    moments = {
        (lead, is_train): Moments(np.array(gram), len(MODEL_FEATURES))
        for lead, is_train, gram in gram_rows
    }
    return {
        lead: [
            moments[lead, False]
            .mean_squared_error(*LINEAR_RECIPES[name].solve(moments[lead, True]))
            .item()
            ** 0.5
            for name in ("ridge", "naive_baseline")
        ]
        for lead in n_train
    }


def skill_by_lead(df: DataFrame, leads: Sequence[int]) -> DataFrame:
    """Return one row of metrics per lead time (in minutes), given readings with features and ``labels_at_leads``.

    ``labelled`` counts the readings with a label, and ``off_target`` those whose label matched at a non-zero offset.
    Cities with a label are encoded, and complete rows are split chronologically into ``n_train`` and ``n_test``, as in
    daily training. ``rmse`` is ridge's test error and ``naive_rmse`` that of predicting the mean training label; a lead
    has no forecast skill unless ``rmse`` is lower. Both are null for a lead with too few labels to train on.
    """
    labelled_df = df.filter(F.col("label").isNotNull())
    is_complete = all_not_null(STORED_FEATURES)
    conditions = {
        "labelled": F.lit(True),
        "off_target": F.col("offset_minutes") != 0,
        "complete": is_complete,
    }
    city_counts_df = labelled_df.groupBy(_LEAD_COLUMN, "city").agg(
        *[F.count_if(flag).alias(name) for name, flag in conditions.items()]
    )
    cities_df = materialize(city_counts_df)
    counts = defaultdict(
        lambda: (0, 0, 0),
        {
            row[0]: row[1:]
            for row in cities_df.groupBy(_LEAD_COLUMN).sum(*conditions).collect()
        },
    )
    splits = {lead: holdout_split(counts[lead][2]) for lead in leads}
    n_train = {
        lead: n
        for lead, (_, n, _) in splits.items()
        if n and counts[lead][0] >= MIN_LABELLED_ROWS
    }
    examples_df = labelled_df.filter(is_complete).select(
        _LEAD_COLUMN, *KEY, *STORED_FEATURES, "label"
    )
    rmse_by_lead = (
        _compute_rmse_by_lead(examples_df, cities_df, n_train) if n_train else {}
    )
    skill_rows = [
        (
            lead,
            *counts[lead][:2],
            split.n_train,
            split.n_test,
            *rmse_by_lead.get(lead, (None, None)),
        )
        for lead, split in splits.items()
    ]
    return create_small_df(df.sparkSession, skill_rows, _SKILL_SCHEMA)
