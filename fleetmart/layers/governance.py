"""Optional data cleaning: outlier handling, masking, deduplication and unit conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fleetmart.functions.text import masked_host_id
from fleetmart.jobs import job
from fleetmart.layers.derived import DerivedTable
from fleetmart.layers.detail import METRIC_DETAIL
from fleetmart.layers.raw import RAW_METRICS
from fleetmart.layers.summary import METRIC_DAILY
from fleetmart.layers.upstream import CLEANED, UNCLEANED_SAMPLES, choose, chosen
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.sources.inputs import read_input
from fleetmart.storage.warehouse import Warehouse


def filter_by_range(
    df: DataFrame, column: str = "value", low: float = 0, high: float = 100
) -> DataFrame:
    """Keep rows whose value is within the inclusive bounds. Nulls and NaNs are dropped."""
    return df.filter(col(column).between(low, high))


def cleaned_metrics(samples: DataFrame, low: float = 0, high: float = 100) -> DataFrame:
    """Null out-of-range values, keeping their rows, and add a masked host ID beside the raw one."""
    value = col("value")
    return samples.filter(value.isNotNull()).select(
        "hostid",
        "itemid",
        "clock_utc",
        when(value.between(low, high), value).alias("value_cleaned"),
        col("hostid").alias("host_id_raw"),
        masked_host_id(col("hostid")).alias("host_id_masked"),
    )


def mask_host_ids(
    df: DataFrame,
    column: str = "host_id",
    withheld: Sequence[str] = ("host_id", "host_name", "ip"),
) -> DataFrame:
    """Prepend a masked host ID column and drop the identifier columns listed in ``withheld``."""
    return df.select(masked_host_id(col(column)).alias("host_id_masked"), "*").drop(
        *withheld
    )


def deduplicate_detail(detail_df: DataFrame) -> DataFrame:
    """Deduplicate by host, metric and timestamp, returning the maximum value and the row count.

    Use ``operators.ranking.first_per_key`` to deduplicate by any other key and ordering.
    """
    return detail_df.groupBy("host_id", "metric_name", "ts_beijing").agg(
        F.max("metric_value").alias("metric_value"), count("*").alias("copy_cnt")
    )


def convert_units(detail_df: DataFrame, units: DataFrame) -> DataFrame:
    """Convert values using the unit table; unmatched metrics keep their value with a null unit."""
    scaled_value = col("metric_value").cast("double") * coalesce("factor", lit(1.0))
    return (
        detail_df.join(broadcast_if_small(units), "metric_name", "left")
        .withColumns({"metric_value": scaled_value, "metric_unit": col("unit")})
        .select(detail_df.columns)
    )


CLEANED_METRICS = DerivedTable(
    CLEANED.table, cleaned_metrics, (UNCLEANED_SAMPLES,), row_by_row=True
)


@job
def clean_ods_zabbix_metric(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned copy of the raw metric table."""
    warehouse = Warehouse(spark, warehouse_dir)
    RAW_METRICS.ensure(warehouse, data_dir)
    CLEANED_METRICS.refresh(warehouse)
    return warehouse.read(CLEANED_METRICS.table)


@job
def governed_metric_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the metric detail and daily summary from the cleaned table instead of the raw one.

    The cleaned table remains the upstream source for later refreshes and backfills.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    RAW_METRICS.ensure(warehouse, data_dir)
    CLEANED_METRICS.refresh(warehouse)
    choose(warehouse, chosen(warehouse) | {CLEANED})
    for derived_table in (METRIC_DETAIL, METRIC_DAILY):
        derived_table.refresh(warehouse)
    return warehouse.read(METRIC_DAILY.table)


@job
def mask_host_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shareable copy of the host table, with masked IDs and no host names or IPs."""
    return mask_host_ids(read_input(spark, data_dir, "host_meta"))


@job
def drop_outliers(
    spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 100.0
) -> DataFrame:
    """Return the metric samples whose value is within the valid range."""
    return filter_by_range(
        read_input(spark, data_dir, "zabbix_export"), "value", low, high
    )


@job
def dedup_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate metric detail rows by host, metric and timestamp."""
    return deduplicate_detail(METRIC_DETAIL.derive(spark, data_dir))


@job
def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert metric detail values to the units defined in the unit table."""
    units = read_input(spark, data_dir, "metric_units")
    return convert_units(METRIC_DETAIL.derive(spark, data_dir), units)
