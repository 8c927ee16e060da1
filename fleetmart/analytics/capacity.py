"""Monthly fleet utilization for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    month,
    trunc,
    when,
    year,
)

from fleetmart.facts import (
    compute_daily_means,
    filter_percent_samples,
    filter_valid_tickets,
    join_samples_with_owner,
    with_datacenter,
    with_owner,
)
from fleetmart.functions.numbers import round_for_comparison
from fleetmart.functions.times import local_month
from fleetmart.jobs import job
from fleetmart.operators.joins import broadcast_if_small, lookup
from fleetmart.operators.percentiles import exact_percentiles
from fleetmart.operators.ranking import rank_descending
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_inputs
from fleetmart.vocabulary import CPU, PERCENT_METRICS

_P95 = 0.95


def roll_up_utilization(samples: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute the monthly mean and exact p95 by business line, by datacenter and fleet-wide.

    Samples are pre-aggregated to per-host totals and per-value counts before exploding by grain.
    """
    base_keys = ["stat_month", "metric_name"]
    keys = [*base_keys, "grain", "datacenter", "biz_line"]
    monthly = _with_month(filter_percent_samples(samples, *PERCENT_METRICS))

    per_host = monthly.groupBy(*base_keys, "host_id").agg(
        count("*").alias("samples"), F.sum("value").alias("total")
    )
    totals = (
        _explode_grains(with_owner(per_host, hosts))
        .groupBy(*keys)
        .agg(
            count("*").alias("host_cnt"),
            F.sum("samples").alias("sample_cnt"),
            (F.sum("total") / F.sum("samples")).alias("avg_value"),
        )
    )
    enriched = join_samples_with_owner(monthly, hosts)
    per_value = enriched.groupBy(*base_keys, "datacenter", "biz_line", "value").count()
    percentiles = exact_percentiles(
        _explode_grains(per_value), keys, "value", {"p95_value": _P95}, weight="count"
    )
    return lookup(totals, percentiles, keys)


def compute_rank_changes(samples: DataFrame, hosts: DataFrame) -> DataFrame:
    """Rank hosts by monthly CPU usage within each datacenter, with the month-over-month change."""
    monthly = (
        compute_daily_means(filter_percent_samples(samples, CPU))
        .groupBy(trunc("stat_date", "month").alias("stat_month"), "host_id")
        .agg(avg("avg_value").alias("avg_cpu_pct"))
    )
    ranked = rank_descending(
        with_datacenter(monthly, hosts),
        ["stat_month", "datacenter"],
        round_for_comparison(col("avg_cpu_pct")),
        "cpu_rank",
    )
    month_index = year("stat_month") * 12 + month("stat_month")
    prev_month_window = (
        Window.partitionBy("host_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return ranked.select(
        "stat_month",
        "host_id",
        "datacenter",
        "avg_cpu_pct",
        "cpu_rank",
        F.max("avg_cpu_pct").over(prev_month_window).alias("prev_avg_cpu_pct"),
        (F.max("cpu_rank").over(prev_month_window) - col("cpu_rank")).alias(
            "rank_gain"
        ),
    )


def find_idle_hosts(
    samples: DataFrame,
    tickets: DataFrame,
    hosts: DataFrame,
    idle_pct: float = 10,
    min_samples: int = 24,
) -> DataFrame:
    """Find hosts with monthly p95 CPU usage below ``idle_pct`` and no tickets in that month.

    The p95 can only be below the threshold if enough samples are, so a cheap count serves as a
    prefilter. Exact percentiles are computed only for the remaining host-months.
    """
    keys = ["stat_month", "host_id"]
    cpu_samples = _with_month(filter_percent_samples(samples, CPU))
    alerted_hosts = filter_valid_tickets(tickets).select(
        local_month(col("created_at_utc")).alias("stat_month"), "host_id"
    )
    candidates = (
        cpu_samples.groupBy(*keys)
        .agg(
            count("*").alias("sample_cnt"),
            count_if(col("value") < idle_pct).alias("low"),
        )
        .filter(col("sample_cnt") >= min_samples)
        .filter(col("low") > floor((col("sample_cnt") - 1) * _P95))
        .join(alerted_hosts.distinct(), keys, "left_anti")
    )
    candidate_samples = lookup(
        cpu_samples, broadcast_if_small(materialize(candidates)), keys, "inner"
    )
    percentiles = exact_percentiles(
        candidate_samples, [*keys, "sample_cnt"], "value", {"p95_cpu_pct": _P95}
    )
    idle_hosts = percentiles.filter(round_for_comparison(col("p95_cpu_pct")) < idle_pct)
    return with_owner(idle_hosts, hosts).select(
        *keys, "datacenter", "biz_line", "sample_cnt", "p95_cpu_pct"
    )


@job
def fleet_utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly CPU, memory and disk usage by business line, by datacenter and fleet-wide."""
    return roll_up_utilization(
        *read_inputs(spark, data_dir, "zabbix_export", "host_meta")
    )


@job
def cpu_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's monthly CPU rank in its datacenter and the month-over-month change."""
    return compute_rank_changes(
        *read_inputs(spark, data_dir, "zabbix_export", "host_meta")
    )


@job
def idle_hosts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates to retire or downsize: hosts with low monthly CPU usage and no alerts."""
    return find_idle_hosts(
        *read_inputs(spark, data_dir, "zabbix_export", "alert_tickets", "host_meta")
    )


def _with_month(samples: DataFrame) -> DataFrame:
    return samples.withColumn("stat_month", local_month(col("clock_utc")))


def _explode_grains(df: DataFrame) -> DataFrame:
    grain = col("grain")
    grains = lit(["biz_line", "datacenter", "fleet"])
    return df.withColumn("grain", explode(grains)).withColumns(
        {
            "datacenter": when(grain != "fleet", col("datacenter")),
            "biz_line": when(grain == "biz_line", col("biz_line")),
        }
    )
