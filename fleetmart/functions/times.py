"""Date and time arithmetic on ``timestamp_ntz`` columns.

Raw tables store UTC timestamps and downstream layers store local ones, both as ``timestamp_ntz``.
``date_trunc`` and casts to ``timestamp`` depend on the session time zone, so they are avoided.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    convert_timezone,
    date_from_unix_date,
    floor,
    hour,
    left,
    length,
    lit,
    substring,
    timestamp_add,
    timestamp_micros,
    to_unix_timestamp,
    trunc,
    unix_date,
    when,
)

LOCAL_ZONE = "+08:00"
REQUEST_ZONE = "Asia/Shanghai"

MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)

# Regex patterns for the components of an ISO 8601 timestamp.
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"

_EPOCH = dt.datetime(1970, 1, 1)
_MICROSECOND = dt.timedelta(microseconds=1)

# Time zones whose UTC offset has been constant since a given time. Adding the offset is several
# times cheaper than looking up the zone rules for every row.
_FIXED_OFFSET_ZONES = {"Asia/Shanghai": (dt.datetime(1992, 1, 1), "+08:00")}


def timestamp_literal(value: dt.date) -> Column:
    """Create a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def local_time(utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to ``zone``, which is an offset like ``+08:00`` or a zone name."""
    offset = _offset_seconds(zone)
    if offset is not None:
        return timestamp_add("SECOND", lit(offset), utc)
    fallback = convert_timezone(lit("Z"), lit(zone), utc)
    if zone not in _FIXED_OFFSET_ZONES:
        return fallback
    since, fixed_zone = _FIXED_OFFSET_ZONES[zone]
    return when(utc >= timestamp_literal(since), local_time(utc, fixed_zone)).otherwise(
        fallback
    )


def local_date(utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the date in ``zone``, using integer arithmetic where the offset is constant."""
    fallback = local_time(utc, zone).cast("date")
    since, fixed_zone = _FIXED_OFFSET_ZONES.get(zone, (_EPOCH, zone))
    offset = _offset_seconds(fixed_zone)
    if offset is None:
        return fallback
    days = floor((to_unix_timestamp(utc) + offset) / DAY.total_seconds()).cast("int")
    return when(utc >= timestamp_literal(since), date_from_unix_date(days)).otherwise(
        fallback
    )


def calendar_date(ts: Column) -> Column:
    """Return the date part of a timestamp without time zone conversion."""
    return local_date(ts, "+00:00")


def local_month(utc: Column) -> Column:
    """Return the first day of the local month."""
    return trunc(local_date(utc), "month")


def in_local_month(utc: Column, month: dt.date) -> Column:
    """Return whether a UTC timestamp is in a local month. Supports Parquet predicate pushdown."""
    days = days_of_month(month)
    offset = dt.timedelta(seconds=_offset_seconds(LOCAL_ZONE))
    start, end = (
        dt.datetime.combine(day, dt.time()) - offset
        for day in (days[0], days[-1] + DAY)
    )
    return (utc >= timestamp_literal(start)) & (utc < timestamp_literal(end))


def days_of_month(day: dt.date) -> list[dt.date]:
    """Return all dates in the month containing ``day``, in order."""
    num_days = calendar.monthrange(day.year, day.month)[1]
    return [day.replace(day=day_of_month) for day_of_month in range(1, num_days + 1)]


def floor_timestamp(ts: Column, interval: dt.timedelta) -> Column:
    """Floor a timestamp to a multiple of ``interval``. Spark allows one call per projection."""
    # F.window drops rows with a null timestamp, so substitute the epoch as a placeholder.
    window = F.window(
        coalesce(ts, timestamp_literal(_EPOCH)),
        f"{interval // _MICROSECOND} microseconds",
    )
    return when(ts.isNotNull(), window["start"])


def epoch_micros(utc: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return call_function("div", utc - timestamp_literal(_EPOCH), lit(_MICROSECOND))


def epoch_hour(utc: Column) -> Column:
    """Convert a UTC timestamp to whole hours since the Unix epoch."""
    return unix_date(utc.cast("date")) * 24 + hour(utc)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + lit(_MICROSECOND) * micros


def as_instant(utc: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp`` representing the same instant."""
    return timestamp_micros(epoch_micros(utc))


def interval_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return call_function("div", interval, lit(_MICROSECOND)) / 1e6


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return call_function("div", end - start, lit(HOUR))


def parse_utc(text: Column, separators: str = "T ") -> Column:
    """Parse an ISO 8601 timestamp to UTC, returning null if it is malformed or invalid.

    An explicit offset is applied; a timestamp with ``Z`` or no zone is treated as UTC.
    """
    ts_pattern = rf"\A{DATE_PATTERN}[{separators}]{CLOCK_PATTERN}"
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    hours, minutes = (substring(text, pos, 2).try_cast("int") for pos in (-5, -2))
    local_ts = left(text, length(text) - 6).try_cast("timestamp_ntz")
    return when(text.rlike(rf"{ts_pattern}Z?\z"), text.try_cast("timestamp_ntz")).when(
        text.rlike(rf"{ts_pattern}{OFFSET_PATTERN}\z"),
        local_ts - lit(MINUTE) * (sign * (hours * 60 + minutes)),
    )


def _offset_seconds(zone: str) -> int | None:
    if not zone.startswith(("+", "-")):
        return None
    return int(dt.datetime.strptime(zone, "%z").utcoffset().total_seconds())
