"""Top-N selection, deduplication and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetmart.operators.joins import lookup
from fleetmart.operators.sequences import running_total
from fleetmart.session import materialize


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key. Each task applies the limit locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by keeping the first row per key. ``order_by`` should break all relevant ties."""
    return top_per_key(df, keys, order_by, 1)


def top_n_with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows in order, with their row number as a leading ``row_no`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number.alias("row_no"), "*")
        .orderBy("row_no")
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Add the SQL ``RANK`` by descending score within each key, without sorting a whole key."""
    # Ranks are joined back on the score, so materialise it: recomputing could change its value.
    scored = materialize(df.withColumn("_position", -score))
    tie_counts = scored.groupBy(*keys, "_position").agg(count("*").alias("_ties"))
    ranks = running_total(tie_counts, keys, "_position", "_ties", "_through").select(
        *keys, "_position", (col("_through") - col("_ties") + 1).alias(output_col)
    )
    return lookup(scored, ranks, [*keys, "_position"]).drop("_position")
