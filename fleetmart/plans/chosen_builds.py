"""Full warehouse builds from alternative upstreams: cleaned metrics or additional sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from fleetmart.jobs import job
from fleetmart.layers.derived import ensure_tables
from fleetmart.layers.marts import (
    ALERT_MONTHLY,
    API_AVAILABILITY,
    HOST_AVAILABILITY,
    TOP_CPU_HOSTS,
)
from fleetmart.layers.raw import RAW_METRICS, RAW_TABLES
from fleetmart.layers.summary import METRIC_DAILY
from fleetmart.layers.upstream import (
    OPTIONAL_SOURCES,
    CLEANED,
    COLLECTOR,
    MONITOR,
    TIMESERIES,
    choose,
    chosen,
)
from fleetmart.operators.joins import lookup, union_by_name
from fleetmart.plans import backfill
from fleetmart.plans.build import run_steps
from fleetmart.session import run_concurrently
from fleetmart.sources.log_export import ingest_log_export
from fleetmart.sources.monitor_history import ingest_monitor_history
from fleetmart.sources.timeseries import ingest_timeseries_export
from fleetmart.storage.warehouse import Warehouse
from fleetmart.vocabulary import CPU

_INGEST_FUNCTIONS = {
    MONITOR.name: ingest_monitor_history,
    TIMESERIES.name: ingest_timeseries_export,
    COLLECTOR.name: ingest_log_export,
}


def summarize_marts(warehouse: Warehouse) -> DataFrame:
    """Union all marts as ``period``, ``subject``, ``figure`` (main measure) and ``detail_cnt``."""
    cpu_daily = METRIC_DAILY.stored(warehouse).filter(col("metric_name") == CPU)

    def add_sample_counts(mart: DataFrame, name: str, period: Column) -> DataFrame:
        counts = cpu_daily.groupBy(period.alias(name), "host_id").agg(
            F.sum("sample_cnt").alias("n")
        )
        return lookup(mart, counts, [name, "host_id"])

    day = col("stat_date")
    month = trunc("stat_date", "month")
    hosts = add_sample_counts(HOST_AVAILABILITY.stored(warehouse), "stat_date", day)
    top_hosts = add_sample_counts(TOP_CPU_HOSTS.stored(warehouse), "stat_month", month)
    alerts = ALERT_MONTHLY.stored(warehouse)
    apis = API_AVAILABILITY.stored(warehouse)
    marts = {
        HOST_AVAILABILITY: hosts.select(
            "stat_date", "host_id", "availability_pct", "n"
        ),
        TOP_CPU_HOSTS: top_hosts.select("stat_month", "host_id", "avg_cpu_pct", "n"),
        ALERT_MONTHLY: alerts.select(
            "stat_month", "datacenter", "avg_recovery_min", "total_alerts"
        ),
        API_AVAILABILITY: apis.select("log_date", "url", "availability_pct", "req_cnt"),
    }
    columns = ["table_name", "period", "subject", "figure", "detail_cnt"]
    return union_by_name(
        df.select(lit(mart.table.name), "*").toDF(*columns)
        for mart, df in marts.items()
    )


@job
def governed_warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build from the cleaned metric table, merge late metric files, and summarize the marts.

    Out-of-range values remain in the raw layer, and subsequent refreshes continue to exclude them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_tables(warehouse, data_dir, RAW_TABLES)
    warehouse.copy_in(RAW_METRICS.table)
    choose(warehouse, chosen(warehouse) | {CLEANED})
    run_steps(warehouse, ["dwd", "dws", "ads"])
    backfill.merge_late_files(warehouse, data_dir, backfill.METRICS)
    run_steps(warehouse, ["reports"])
    return summarize_marts(warehouse)


@job
def multi_source_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sources: str = ",".join(_INGEST_FUNCTIONS),
) -> DataFrame:
    """Ingest additional sources, build from them and the feeds, and summarize the marts.

    ``sources`` is a comma-separated list. Previously enabled sources remain enabled.
    """
    names = set(filter(None, sources.split(",")))
    if unknown := names - _INGEST_FUNCTIONS.keys():
        raise ValueError(
            f"unknown sources {sorted(unknown)}; choose from {list(_INGEST_FUNCTIONS)}"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_tables(warehouse, data_dir, RAW_TABLES)
    run_concurrently(
        spark,
        lambda name: _INGEST_FUNCTIONS[name](spark, data_dir, warehouse.root),
        names,
    )
    choose(warehouse, chosen(warehouse) | {OPTIONAL_SOURCES[name] for name in names})
    run_steps(warehouse, ["dwd", "dws", "ads", "reports"])
    return summarize_marts(warehouse)
