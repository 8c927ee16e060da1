"""Window functions over sequences that are too large for one task.

A standard window sorts all rows of a key in one task. These operators split each key's sequence
into partitions and process them in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
)

from fleetmart.functions.times import epoch_micros
from fleetmart.operators.joins import union_by_name
from fleetmart.session import materialize

_SPANS_PER_SLICE = 10


class RangePartitionedSequence:
    """Rows range-partitioned by key and ``order`` into balanced partitions, regardless of skew.

    Range boundaries come from sampling, so the partitioned rows are materialised once to ensure
    that all downstream stages, including retries, see the same boundaries.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys, self._order = keys, order
        partitioned = rows.repartitionByRange(*keys, *order)
        self._rows = materialize(partitioned.withColumn("_slice", spark_partition_id()))

    def accumulate(
        self, aggs: Mapping[str, Callable[[str], Column]], backwards: bool = False
    ) -> DataFrame:
        """Replace columns with their running aggregate per key, including the current row.

        ``aggs`` maps a column to ``F.sum``, ``F.max`` or ``F.min``. Each partition is prefixed
        with a carry-in row holding the aggregate of all preceding partitions.
        """
        direction = desc if backwards else asc
        key_window = Window.partitionBy(*self._keys).orderBy(direction("_slice"))
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_in = (
            self._rows.groupBy(*self._keys, "_slice")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
            .withColumns(
                {
                    name: agg_fn(name).over(preceding_window)
                    for name, agg_fn in aggs.items()
                }
            )
            .withColumn("_leads", row_number().over(key_window) > 1)
            .filter("_leads")
        )
        running_window = (
            Window.partitionBy(*self._keys, "_slice")
            .orderBy(asc_nulls_last("_leads"), *map(direction, self._order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            union_by_name([self._rows, carry_in])
            .withColumns(
                {
                    name: agg_fn(name).over(running_window)
                    for name, agg_fn in aggs.items()
                }
            )
            .filter(col("_leads").isNull())
            .drop("_slice", "_leads")
        )


def running_total(
    rows: DataFrame, keys: Sequence[str], order: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, including the current row."""
    sequence = RangePartitionedSequence(
        rows.withColumn(output_col, col(value_col)), keys, [order]
    )
    return sequence.accumulate({output_col: F.sum})


def rolling_total(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: dt.timedelta,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` per key over a trailing window of length ``span``.

    A row exactly ``span`` earlier is excluded. Time buckets are ten spans long, and rows near the
    end of one are replicated into the next, so only one shuffle is needed. The sum is a difference
    of two running totals, because Spark recomputes a sliding frame for every row, which is
    quadratic during a burst.
    """
    span_micros = span // dt.timedelta(microseconds=1)
    bucket_width = lit(span_micros * _SPANS_PER_SLICE)
    source_bucket = call_function("div", col("_at"), bucket_width)
    last_bucket = call_function("div", col("_at") + span_micros, bucket_width)
    window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    running_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -span_micros)
    )
    return (
        rows.withColumn("_at", epoch_micros(col(time_col)))
        .withColumn("_slice", explode(F.sequence(source_bucket, last_bucket)))
        .withColumn(output_col, running_sum - coalesce(expired_sum, lit(0)))
        .filter(col("_slice") == source_bucket)
        .drop("_at", "_slice")
    )
