"""Exact percentiles for groups of any size."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from fleetmart.functions.numbers import magnitude_bin
from fleetmart.operators.joins import lookup
from fleetmart.operators.sequences import running_total


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key and one column per named fraction, interpolated at ``p * (n - 1)``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This builds a
    fine-grained histogram instead, finds the bins containing the target ranks, and sorts only
    those. Values must be finite and non-null. For pre-aggregated input, ``weight`` names the
    frequency column.
    """
    if weight:
        counts = df.select(*keys, value_col, col(weight).alias("_count"))
    else:
        counts = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    counts = counts.withColumn("_bin", magnitude_bin(col(value_col)))
    running_window = Window.partitionBy(*keys).orderBy("_bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_bins = (
        counts.groupBy(*keys, "_bin")
        .agg(F.sum("_count").alias("_in_bin"))
        .withColumns(
            {
                "_before": F.sum("_in_bin").over(running_window) - col("_in_bin"),
                "_total": F.sum("_in_bin").over(full_window),
            }
        )
        .filter(reduce(operator.or_, map(_bin_is_needed, fractions.values())))
    )
    candidates = lookup(counts, target_bins, [*keys, "_bin"], "inner")
    return (
        running_total(candidates, [*keys, "_bin"], value_col, "_count", "_so_far")
        .withColumn("_through", col("_before") + col("_so_far"))
        .groupBy(*keys)
        .agg(
            *(
                _interpolate_percentile(value_col, fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )


def _position(fraction: float) -> Column:
    return (col("_total") - 1) * fraction


def _bin_is_needed(fraction: float) -> Column:
    position = _position(fraction)
    return (col("_before") <= ceil(position)) & (
        col("_before") + col("_in_bin") > floor(position)
    )


def _interpolate_percentile(value_col: str, fraction: float) -> Column:
    position = _position(fraction)
    lower = F.min(when(col("_through") > floor(position), col(value_col))).cast(
        "double"
    )
    upper = F.min(when(col("_through") > ceil(position), col(value_col))).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))
