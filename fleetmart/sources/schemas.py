"""Schemas of all input tables and definitions of the four CSV feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A table delivered as CSV files and loaded into the warehouse as ``raw_table``.

    Timestamps are in UTC, formatted as ``2026-01-05 13:07:00`` or, if ``iso_times`` is set, as
    ``2026-01-05T13:07:00Z``.
    """

    name: str
    raw_table: str
    schema: StructType
    time_column: str | None = None
    iso_times: bool = False


_HOST_COLUMNS = dict(
    host_id=_TEXT, host_name=_TEXT, datacenter=_TEXT, biz_line=_TEXT, ip=_TEXT
)
_METRIC_COLUMNS = dict(hostid=_TEXT, itemid=_TEXT, clock_utc=_TIME, value=_DOUBLE)
_REQUEST_COLUMNS = dict(
    remote_addr=_TEXT,
    timestamp_utc=_TIME,
    method=_TEXT,
    url=_TEXT,
    bytes=_TEXT,
    status=_LONG,
)
_TICKET_COLUMNS = dict(
    ticket_id=_TEXT,
    created_at_utc=_TIME,
    host_id=_TEXT,
    alert_type=_TEXT,
    severity=_TEXT,
    status=_TEXT,
    duration_min=_LONG,
)

HOST_FEED = Feed("host_meta", "ods_host_meta", _struct(**_HOST_COLUMNS))
METRIC_FEED = Feed(
    "zabbix_export", "ods_zabbix_metric", _struct(**_METRIC_COLUMNS), "clock_utc"
)
REQUEST_FEED = Feed(
    "nginx_access",
    "ods_nginx_log",
    _struct(**_REQUEST_COLUMNS),
    "timestamp_utc",
    iso_times=True,
)
TICKET_FEED = Feed(
    "alert_tickets", "ods_alert_ticket", _struct(**_TICKET_COLUMNS), "created_at_utc"
)
FEEDS = (HOST_FEED, METRIC_FEED, REQUEST_FEED, TICKET_FEED)

SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "metric_units": _struct(metric_name=_TEXT, factor=_DOUBLE, unit=_TEXT),
    "feed_lines": _struct(
        line_id=_LONG, feed=_TEXT, file_name=_TEXT, line_no=_LONG, raw_line=_TEXT
    ),
    "log_export": _struct(line_id=_LONG, raw_line=_TEXT),
    "timeseries_export": _struct(
        block_id=_LONG,
        label_pairs=ArrayType(_struct(name=_TEXT, value=_TEXT)),
        samples=ArrayType(_struct(ts_ms=_LONG, value=_DOUBLE)),
    ),
    "monitor_history": _struct(
        itemid=_LONG, clock=_LONG, value=_DOUBLE, ns=IntegerType()
    ),
    "monitor_items": _struct(itemid=_LONG, host_code=_TEXT, item_key=_TEXT),
    "ticket_changes": _struct(
        change_id=_LONG, change_type=_TEXT, changed_at_utc=_TIME, **_TICKET_COLUMNS
    ),
    "host_snapshots": _struct(snapshot_date=DateType(), **_HOST_COLUMNS),
    "gateway_access": _struct(
        request_id=_LONG, timestamp_utc=_TIME, method=_TEXT, url=_TEXT, status=_LONG
    ),
}
