"""Daily summaries across all sources of a subject, using the standard detail and summary steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, bit_or, col, lit

from fleetmart.jobs import job
from fleetmart.layers.detail import metric_detail, request_detail
from fleetmart.layers.governance import filter_by_range
from fleetmart.layers.raw import RAW_METRICS, RAW_REQUESTS
from fleetmart.layers.summary import metric_daily, request_daily
from fleetmart.operators.joins import union_by_name
from fleetmart.session import run_concurrently
from fleetmart.sources.log_export import ingest_log_export
from fleetmart.sources.monitor_history import ingest_monitor_history
from fleetmart.sources.schemas import METRIC_FEED
from fleetmart.sources.timeseries import ingest_timeseries_export
from fleetmart.storage.warehouse import Table, Warehouse
from fleetmart.vocabulary import PERCENT_METRICS

ALL_METRICS_DAILY = Table("multi_source_metric_daily", ("stat_date",))
ALL_REQUESTS_DAILY = Table("multi_source_request_daily", ("log_date",))


def combined_metric_daily(sources: Sequence[DataFrame]) -> DataFrame:
    """Aggregate valid percentage metrics across raw tables by day, with a source count per row."""
    samples = union_by_name(
        source.select(*METRIC_FEED.schema.names, lit(1 << index).alias("source_bit"))
        for index, source in enumerate(sources)
    )
    valid_samples = filter_by_range(samples).filter(
        col("itemid").isin(*PERCENT_METRICS)
        & col("hostid").isNotNull()
        & col("clock_utc").isNotNull()
    )
    source_cnt = bit_count(bit_or("source_bit")).alias("source_cnt")
    detail = metric_detail(valid_samples, keep=["source_bit"])
    return metric_daily(detail, extra=[source_cnt]).drop("p95_value")


@job
def multi_source_metric_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the metric feed, monitoring database and time series, and aggregate them by day."""
    warehouse = Warehouse(spark, warehouse_dir)
    RAW_METRICS.ensure(warehouse, data_dir)
    ingested_sources = run_concurrently(
        spark,
        lambda ingest: ingest(spark, data_dir, warehouse.root),
        [ingest_monitor_history, ingest_timeseries_export],
    )
    daily = combined_metric_daily(
        [warehouse.read(RAW_METRICS.table), *ingested_sources]
    )
    return warehouse.publish(ALL_METRICS_DAILY, daily)


@job
def multi_source_request_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the log collector's requests, union them with the access log, and aggregate by day."""
    warehouse = Warehouse(spark, warehouse_dir)
    RAW_REQUESTS.ensure(warehouse, data_dir)
    collector_requests = ingest_log_export(spark, data_dir, warehouse.root)
    requests = union_by_name([warehouse.read(RAW_REQUESTS.table), collector_requests])
    return warehouse.publish(
        ALL_REQUESTS_DAILY, request_daily(request_detail(requests))
    )
