"""Air Quality Index (AQI) health bands."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Band(NamedTuple):
    upper_bound: float
    level: str
    colour: str


# The six AQI categories by inclusive upper bound, with their display colours.
BANDS = (
    Band(50, "Good", "#00c853"),
    Band(100, "Moderate", "#ffd600"),
    Band(150, "Unhealthy for Sensitive Groups", "#ff6d00"),
    Band(200, "Unhealthy", "#d50000"),
    Band(300, "Very Unhealthy", "#6a1b9a"),
    Band(math.inf, "Hazardous", "#7e0023"),
)


def alert_level(aqi: Column) -> Column:
    """Return the name of the band containing ``aqi``, or null for null input."""
    return F.coalesce(*[F.when(aqi <= band.upper_bound, band.level) for band in BANDS])


def alert_colour(aqi: Column) -> Column:
    """Return the colour of the band containing ``aqi``, or null for null input."""
    return F.coalesce(*[F.when(aqi <= band.upper_bound, band.colour) for band in BANDS])


def forecast_aqi(prediction: Column | str) -> Column:
    """Round a prediction to the published integer AQI (half to even, without clamping)."""
    return F.rint(prediction).try_cast("int")
