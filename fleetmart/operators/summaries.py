"""Exact summary statistics for large numbers of series, shuffled as compressed value counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fleetmart.storage.gathering import reduce_by_key

_STAT_COLUMNS = ("row_cnt", "value_cnt", "total", "least", "greatest", "below", "above")


def summarize_integers(
    df: DataFrame,
    partition_cols: Sequence[str],
    keys: Sequence[str],
    value_col: str,
    fraction: float,
) -> DataFrame:
    """Compute summary statistics for an ``int`` column per partition and key.

    Returns ``row_cnt`` and, over non-null values, ``value_cnt``, ``total``, ``least``,
    ``greatest``, and the values ``below`` and ``above`` position ``fraction * (n - 1)``. Values are
    pre-aggregated into counts before the shuffle, and a task holds the counts of one partition at
    a time.
    """
    group_cols = [*partition_cols, *keys]
    samples = df.select(*group_cols, value_col, lit(1).cast("bigint").alias("_count"))
    columns = samples.columns

    def combine_counts(table: pa.Table) -> pa.Table:
        counts = table.group_by([*group_cols, value_col], use_threads=False).aggregate(
            [("_count", "sum")]
        )
        return counts.select([*group_cols, value_col, "_count_sum"]).rename_columns(
            columns
        )

    def compute_stats(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by(value_col)
        non_null_counts = pc.if_else(counts[value_col].is_null(), 0, counts["_count"])
        aggregated = (
            counts.append_column("_filled", non_null_counts)
            .append_column("_total", pc.multiply(counts[value_col], counts["_count"]))
            .group_by(group_cols, use_threads=False)
            .aggregate(
                [(name, "sum") for name in ("_count", "_filled", "_total")]
                + [
                    (value_col, "min"),
                    (value_col, "max"),
                    (value_col, "list"),
                    ("_filled", "list"),
                ]
            )
        )
        # Each series is contiguous and sorted ascending, so one cumulative count indexes them all.
        sorted_values = pc.list_flatten(aggregated[f"{value_col}_list"])
        cum_counts = np.cumsum(pc.list_flatten(aggregated["_filled_list"]).to_numpy())
        sizes = aggregated["_filled_sum"].to_numpy()
        offsets = np.cumsum(sizes) - sizes
        position = (sizes - 1) * fraction

        def value_at_rank(rank: np.ndarray) -> pa.ChunkedArray:
            indices = np.searchsorted(
                cum_counts, offsets + rank.astype("int64"), side="right"
            )
            return sorted_values.take(pa.array(indices, mask=sizes == 0))

        agg_cols = [
            "_count_sum",
            "_filled_sum",
            "_total_sum",
            f"{value_col}_min",
            f"{value_col}_max",
        ]
        stats = [
            *aggregated.select(agg_cols).columns,
            value_at_rank(np.floor(position)),
            value_at_rank(np.ceil(position)),
        ]
        result = aggregated.select(group_cols)
        for name, stat in zip(_STAT_COLUMNS, stats):
            result = result.append_column(name, stat.cast("int64"))
        return result

    schema = StructType([samples.schema[name] for name in group_cols])
    for name in _STAT_COLUMNS:
        schema.add(name, "long")
    return reduce_by_key(samples, partition_cols, combine_counts, compute_stats, schema)
