"""Helpers for counting rows per file and repartitioning data for file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fleetmart.operators.joins import broadcast_if_small
from fleetmart.session import materialize, estimate_task_count
from fleetmart.storage.gathering import shuffle_by_key


def rows_per_file(df: DataFrame, partition_col: str) -> DataFrame:
    """Return each file's partition value, ``_file`` and ``_rows``. ``df`` must be a file scan."""
    file_path = col("_metadata.file_path").alias("_file")
    return (
        df.select(partition_col, file_path)
        .groupBy(partition_col, "_file")
        .agg(count("*").alias("_rows"))
    )


def repartition_into_full_files(
    df: DataFrame, partition_col: str, max_rows: int
) -> DataFrame:
    """Repartition a file scan so that all but the last file per partition get ``max_rows`` rows.

    Row numbers within a partition are derived from per-file row counts, which avoids sorting the
    data. Each chunk of ``max_rows`` rows goes to one task, so a large partition spans many tasks.
    """
    row_offset = F.sum("_rows").over(
        Window.partitionBy(partition_col).orderBy("_file")
    ) - col("_rows")
    file_offsets = materialize(
        rows_per_file(df, partition_col).select("_file", row_offset.alias("_first"))
    )
    chunked = (
        df.select("*", col("_metadata.file_path").alias("_file"), "_metadata.row_index")
        .join(broadcast_if_small(file_offsets), "_file")
        .select(*df.columns, expr(f"(_first + row_index) div {max_rows}").alias("_run"))
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Hash partitioning distributes chunks unevenly, so size tasks to be half full on average.
    num_tasks = max(parallelism, 2 * estimate_task_count(df))
    return shuffle_by_key(chunked, [partition_col, "_run"], num_tasks).drop("_run")
