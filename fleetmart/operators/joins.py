"""DataFrame joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, last, octet_length, struct

MAX_BROADCAST_BYTES = 128 * 1024**2

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 96


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the DataFrame's measured size is at most ``max_bytes``.

    Spark's auto-broadcast threshold is low because it relies on estimates. Measuring costs a scan
    of the small side, which is worthwhile when the alternative is to shuffle every sample.
    """
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    size_bytes = df.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def lookup(
    rows: DataFrame, attributes: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts ``attributes`` only if it is below the session's size threshold. Otherwise,
    adaptive query execution splits skewed keys of ``rows`` across tasks. This requires both sides
    to come directly from a shuffle, which the null-safe condition ensures even when
    ``attributes`` was just grouped by the same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_cond = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(attributes.withColumnsRenamed(aliases), join_cond, how).drop(
        *aliases.values()
    )


def lookup_as_of(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """As-of join each row to its key's latest ``history`` row at or before ``time_col``.

    ``time_col`` must be a calendar period such as a day, and ``history`` must have one row per key
    and period. Each key and period is then resolved once, however many rows reference it. Rows with
    a null key or period are left unmatched.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in history.columns if name not in join_keys]
    timeline = union_by_name(
        [
            history.select(*join_keys, struct(*value_cols).alias("_known")),
            rows.select(join_keys).distinct(),
        ]
    ).dropna(subset=join_keys)
    is_left_row = col("_known").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = (
        timeline.withColumn(
            "_latest", last("_known", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(*join_keys, "_latest.*")
    )
    return lookup(rows, forward_filled, join_keys)
