"""Microsecond-precision time arithmetic and time zone conversion, independent of the session time zone."""

import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A fixed UTC offset, or a named time zone with its DST transitions.
Zone = timedelta | ZoneInfo

UTC_OFFSET = timedelta(0)
# Offset used for calendar features at serving time and for displayed timestamps.
LOCAL_OFFSET = timedelta(hours=5)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Return microseconds since the epoch. As in Spark, naive datetimes use the system time zone."""
    return to_micros(dt.astimezone(UTC) - datetime.fromtimestamp(0, UTC))


def parse_zone(name: str) -> Zone:
    """Parse an IANA time zone name such as "America/New_York", or a fixed offset such as "+05:00"."""
    if re.fullmatch(r"[+-](0\d|1[0-7]):[0-5]\d", name):
        return datetime.strptime(name, "%z").utcoffset()
    try:
        return ZoneInfo(name)
    except (KeyError, ValueError, OSError) as error:
        raise ValueError(
            f"{name!r} is neither a known time zone nor an offset such as +05:00."
        ) from error


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift ``ts`` by an exact duration. Interval arithmetic would apply the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole(duration_micros: Column, unit: timedelta) -> Column:
    """Return the number of whole units in a duration, truncated toward zero."""
    return F.call_function("div", duration_micros, F.lit(to_micros(unit)))


def is_older_than(ts: Column | str, now: Column | str, max_age: timedelta) -> Column:
    """Return whether ``now`` is strictly more than ``max_age`` after ``ts``."""
    return elapsed_micros(ts, now) > to_micros(max_age)


def micros_into_period(ts: Column | str, period: timedelta) -> Column:
    """Return the microseconds since the start of the period containing ``ts``."""
    return F.pmod(F.unix_micros(ts), to_micros(period))


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch."""
    return whole(F.unix_micros(ts) - micros_into_period(ts, period), period)


def period_start(ts: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - micros_into_period(ts, period))


def _to_local_time(ts: Column | str, zone: Zone) -> Column:
    """Shift ``ts`` so that its UTC representation equals the local time in ``zone``."""
    return (
        shift_timestamp(ts, zone)
        if isinstance(zone, timedelta)
        else F.from_utc_timestamp(ts, zone.key)
    )


def local_date(ts: Column | str, zone: Zone = UTC_OFFSET) -> Column:
    return F.date_from_unix_date(
        period_index(_to_local_time(ts, zone), DAY).cast("int")
    )


def calendar_fields(ts: Column | str, zone: Zone) -> dict[str, Column]:
    """Return the local hour, weekday (Monday is 0) and month of ``ts`` in ``zone``."""
    date = local_date(ts, zone)
    return {
        "hour": whole(micros_into_period(_to_local_time(ts, zone), DAY), HOUR).cast(
            "int"
        ),
        "day_of_week": F.weekday(date),
        "month": F.month(date),
    }


def format_local_time(ts: Column | str, zone: Zone) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    seconds = period_index(_to_local_time(ts, zone), timedelta(seconds=1))
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + seconds * F.expr("INTERVAL 1 SECOND")
    ).cast("string")


def _format_utc_offset(ts: Column | str, zone: Zone) -> Column:
    """Format the UTC offset at ``ts`` as ``+HH:mm``, adding seconds only for historical offsets that have them."""
    if zone == UTC_OFFSET:
        return F.lit("Z")
    offset = (
        F.lit(to_micros(zone))
        if isinstance(zone, timedelta)
        else elapsed_micros(ts, _to_local_time(ts, zone))
    )
    hh_mm_ss = F.right(
        format_local_time(F.timestamp_micros(F.abs(offset)), UTC_OFFSET),
        F.lit(len("HH:mm:ss")),
    )
    return F.concat(
        F.when(offset < 0, "-").otherwise("+"), F.regexp_replace(hh_mm_ss, ":00$", "")
    )


def format_iso_timestamp(ts: Column | str, zone: Zone = UTC_OFFSET) -> Column:
    """Format ``ts`` as lossless ISO 8601, with six fractional digits only when the fraction is non-zero.

    The trailing UTC offset disambiguates local times that occur twice when clocks are set back.
    """
    fraction = micros_into_period(ts, timedelta(seconds=1))
    digits = F.when(fraction != 0, F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        F.concat_ws(
            ".", F.overlay(format_local_time(ts, zone), F.lit("T"), 11), digits
        ),
        _format_utc_offset(ts, zone),
    )
