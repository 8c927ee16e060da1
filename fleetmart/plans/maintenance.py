"""Maintenance jobs for the metric detail table: partition corrections and Parquet exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetmart.functions.times import days_of_month
from fleetmart.jobs import job
from fleetmart.layers.detail import METRIC_DETAIL
from fleetmart.layers.governance import filter_by_range
from fleetmart.storage.warehouse import Warehouse, collect_periods

MAX_FILE_ROWS = 100_000


def export_table(
    target: Warehouse, name: str, df: DataFrame, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Write Parquet files of at most ``max_rows`` rows, overwriting any export with the same name.

    Returns the rows read back from the export, with a ``file`` column naming each row's file.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    exported = target.spark.read.schema(df.schema).parquet(
        target.export(name, df, max_rows)
    )
    return exported.withColumn("file", col("_metadata.file_name"))


def export_totals(exported: DataFrame) -> DataFrame:
    """Return each exported metric's control totals and the row count of its largest file."""
    per_file = exported.groupBy("file", "metric_name").agg(*_control_totals())
    file_rows = F.sum("row_cnt").over(Window.partitionBy("file"))
    return (
        per_file.withColumn("file_rows", file_rows)
        .groupBy("metric_name")
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            F.sum("value_sum").cast("decimal(20,2)").alias("value_sum"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("file_rows").alias("largest_file_rows"),
        )
    )


def stored_day_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for each date partition of the stored metric detail table."""
    detail = warehouse.read(METRIC_DETAIL.table, show_derived=True)
    return detail.groupBy("stat_date").agg(*_control_totals())


@job
def sink_partitioned_by_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: dt.date = dt.date(2026, 2, 1),
) -> DataFrame:
    """Build the metric detail if missing; drop out-of-range values from one month's partitions."""
    warehouse = Warehouse(spark, warehouse_dir)
    METRIC_DETAIL.ensure(warehouse, data_dir)
    month_detail = warehouse.read(
        METRIC_DETAIL.table, days_of_month(month), show_derived=True
    )
    cleaned = filter_by_range(month_detail, "metric_value")
    warehouse.rewrite(
        METRIC_DETAIL.table, collect_periods(cleaned, "stat_date"), cleaned
    )
    return stored_day_totals(warehouse)


@job
def export_parquet(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = MAX_FILE_ROWS,
) -> DataFrame:
    """Export the metric detail as Parquet files of bounded size, and return control totals."""
    target = Warehouse(spark, warehouse_dir)
    detail = METRIC_DETAIL.rows(target, data_dir)
    return export_totals(
        export_table(target, "export_host_metric_dtl", detail, max_rows)
    )


def _control_totals() -> list[Column]:
    return [
        count("*").alias("row_cnt"),
        F.sum("metric_value").cast("decimal(20,2)").alias("value_sum"),
        F.min("ts_beijing").alias("first_ts"),
        F.max("ts_beijing").alias("last_ts"),
    ]
