"""Partition layouts for tables that have a UTC timestamp but no date column."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from fleetmart.functions.times import LOCAL_ZONE, epoch_hour, local_date
from fleetmart.storage.warehouse import UTC_HOUR, Table

LOCAL_DAY = "local_date"
LOAD_NO = "load_no"
FIRST_LOAD = 0


def by_local_day(name: str, utc_column: str, zone: str = LOCAL_ZONE) -> Table:
    """Define a table partitioned by local date, with a separate partition for null timestamps."""
    return Table(
        name, (LOCAL_DAY,), {LOCAL_DAY: lambda: local_date(col(utc_column), zone)}
    )


def by_hour(name: str, utc_column: str) -> Table:
    """Define a table partitioned by hour, for when recent rows are rewritten every few minutes."""
    return Table(name, (UTC_HOUR,), {UTC_HOUR: lambda: epoch_hour(col(utc_column))})


def by_load(table: Table) -> Table:
    """Add the load number as the top-level partition column, so appends can be retried safely."""
    derived = {LOAD_NO: lambda: lit(FIRST_LOAD), **table.derived}
    return Table(table.name, (LOAD_NO, *table.partition_by), derived)
