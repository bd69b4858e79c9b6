"""Tests for labels at arbitrary lead times with prioritised offsets, and for model skill per lead time."""

import pandas as pd
import pytest

from hazecast import schema
from hazecast.functions.clock import DAY, HOUR, MINUTE
from hazecast.operators.labels import label_sources, labels_at_leads
from hazecast.operators.readings import current_readings
from hazecast.sources.inputs import read_table
from tests import brute_force
from tests.support import assert_same_rows, at, make_df

SERIES_SCHEMA = "city string, ts timestamp, aqi int"


def minutes(*values: int) -> list:
    return [value * MINUTE for value in values]


def labelled(
    gold_pdf: pd.DataFrame, lead_minutes: int, offsets: tuple[int, ...]
) -> pd.DataFrame:
    aqi_by_key = {(row.city, row.ts): row.aqi for row in gold_pdf.itertuples()}

    def find_first_match(city: str, ts: pd.Timestamp) -> tuple:
        candidates = (
            (aqi_by_key.get((city, ts + (lead_minutes + offset) * MINUTE)), offset)
            for offset in offsets
        )
        return next(
            (candidate for candidate in candidates if candidate[0] is not None),
            (None, None),
        )

    labels_pdf = pd.DataFrame(
        map(find_first_match, gold_pdf.city, gold_pdf.ts),
        columns=["label", "offset_minutes"],
        dtype=float,
    )
    return gold_pdf.assign(
        **labels_pdf, **dict.fromkeys(schema.LABELS, labels_pdf.label)
    )


def test_offset_order_takes_precedence_over_proximity(spark):
    future_aqi = {60: 1, 40: 2, 105: 3}
    rows = [
        {"city": "a", "ts": at(minutes=minute), "aqi": aqi}
        for minute, aqi in ({0: 0} | future_aqi).items()
    ]
    readings_df = make_df(
        spark, SERIES_SCHEMA, [*rows, {"city": "b", "ts": at(minutes=67), "aqi": 9}]
    )

    def get_label(*offsets: int) -> tuple:
        labels_df = labels_at_leads(readings_df, [HOUR], minutes(*offsets)).where(
            "aqi = 0"
        )
        return labels_df.select("label", "offset_minutes").first()

    assert [get_label(0, -20, 45), get_label(7, 45, 0, 45), get_label(7, -7)] == [
        (1, 0),
        (3, 45),
        (None, None),
    ]


def test_daily_leads_and_offsets_match_default_labels(spark, awkward):
    readings_df = current_readings(read_table(spark, awkward, schema.SILVER))

    labels_df = labels_at_leads(
        readings_df, [DAY, 2 * DAY, 3 * DAY], minutes(-30, 0, 30)
    )

    horizons_df = labels_df.selectExpr(
        "city", "ts", "int(lead_minutes / 1440) AS horizon", "label", "offset_minutes"
    )
    assert_same_rows(horizons_df, label_sources(readings_df))


@pytest.mark.parametrize(
    ("leads", "offsets"), [([], [0]), ([60], []), ([0.5], [0]), ([30], [0, -30])]
)
def test_rejects_invalid_leads_and_offsets(spark, leads, offsets):
    with pytest.raises(ValueError, match="whole minutes|in the future"):
        labels_at_leads(
            make_df(spark, SERIES_SCHEMA, []), minutes(*leads), minutes(*offsets)
        )
