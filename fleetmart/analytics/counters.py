"""Daily traffic from monotonic counters, accounting for counter resets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lag,
    max_by,
    min_by,
    when,
)

from fleetmart.functions.numbers import is_finite
from fleetmart.functions.times import from_epoch_micros, local_date
from fleetmart.jobs import job
from fleetmart.sources.inputs import read_input
from fleetmart.sources.timeseries import label

NETWORK_COUNTER = "net_in_bytes_total"

_SERIES = ["host_id", "device"]
_HOUR_MS = 3_600_000


def compute_daily_increase(
    blocks: DataFrame, counter: str = NETWORK_COUNTER
) -> DataFrame:
    """Sum counter deltas per series and local day, treating a decrease as a reset to zero.

    Deltas within each hour are summed in parallel. A second window, over one row per hour, adds
    the delta between each hour's first reading and the preceding hour's last.
    """
    value = col("value")
    within_hour = Window.partitionBy(*_SERIES, "hour").orderBy("ts_ms")
    intra_hour_deltas = _build_delta_columns(value, col("previous"))
    hourly = (
        _deduplicate_readings(blocks, counter)
        .withColumn("hour", floor(col("ts_ms") / _HOUR_MS))
        .withColumn("previous", lag(value).over(within_hour))
        .groupBy(*_SERIES, "hour")
        .agg(
            min_by(value, "ts_ms").alias("first"),
            max_by(value, "ts_ms").alias("last"),
            *(F.sum(delta).alias(name) for name, delta in intra_hour_deltas.items()),
        )
    )
    across_hours = Window.partitionBy(*_SERIES).orderBy("hour")
    boundary_deltas = _build_delta_columns(col("first"), col("previous"))
    day = local_date(from_epoch_micros(col("hour") * (_HOUR_MS * 1000))).alias(
        "stat_date"
    )
    return (
        hourly.withColumn("previous", lag("last").over(across_hours))
        .groupBy(day, *_SERIES)
        .agg(
            *(
                F.sum(col(name) + delta).alias(name)
                for name, delta in boundary_deltas.items()
            )
        )
        .filter(col("step_cnt") > 0)
    )


@job
def counter_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily network traffic per host and device from byte counters."""
    return compute_daily_increase(read_input(spark, data_dir, "timeseries_export"))


def _deduplicate_readings(blocks: DataFrame, counter: str) -> DataFrame:
    """Keep the max finite value per series and timestamp, which also deduplicates resent blocks."""
    return (
        blocks.filter((label("__name__") == counter) & label("host_id").isNotNull())
        .select(*(label(name).alias(name) for name in _SERIES), "samples")
        .select(*_SERIES, inline("samples"))
        .filter(col("ts_ms").isNotNull() & is_finite(col("value")))
        .groupBy(*_SERIES, "ts_ms")
        .agg(F.max("value").alias("value"))
    )


def _build_delta_columns(value: Column, previous: Column) -> dict[str, Column]:
    """Return a reading's contribution to each daily total, or zeros if ``previous`` is null."""
    is_reset = value < previous
    return {
        "increase_bytes": when(is_reset, value).otherwise(
            value - coalesce(previous, value)
        ),
        "step_cnt": previous.isNotNull().cast("int"),
        "restart_cnt": when(is_reset, 1).otherwise(0),
    }
