"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import inspect
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from fleetmart.analytics.quality import feed_quality_profile
from fleetmart.facts import with_owner
from fleetmart.jobs import get_all_jobs
from fleetmart.layers.detail import (
    ALERT_DETAIL,
    METRIC_DETAIL,
    REQUEST_DETAIL,
    alert_detail,
)
from fleetmart.layers.marts import API_AVAILABILITY, HOST_AVAILABILITY, TOP_CPU_HOSTS
from fleetmart.layers.reports import report_api_availability, report_top_cpu_hosts
from fleetmart.operators.joins import broadcast_if_small, lookup
from fleetmart.sources.inputs import read_input
from tests.support import get_sample_dir

# Jobs that don't write to the warehouse, so the result's plan reflects their transformations.
NON_WAREHOUSE_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "warehouse_dir" not in inspect.signature(job).parameters
}

# Simulate cluster scale: disable automatic broadcast joins and lower the skew threshold to a few KB.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def derive(spark):
    return lambda derived: derived.derive(spark, get_sample_dir("sf0.001"))


@pytest.fixture
def noisy_host_tickets(spark):
    tickets_df = read_input(spark, get_sample_dir("sf0.1"), "alert_tickets")
    return tickets_df.withColumn(
        "host_id", when(col("severity") != "P0", "H00001")
    ).repartition(8)


@pytest.mark.parametrize("name", NON_WAREHOUSE_JOBS)
def test_jobs_avoid_python_udfs_and_cartesian_joins(spark, awkward_dir, plan_of, name):
    plan = plan_of(NON_WAREHOUSE_JOBS[name](spark, awkward_dir))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "derived", [METRIC_DETAIL, REQUEST_DETAIL], ids=lambda d: d.table.name
)
def test_large_feeds_shuffle_only_raw_rows_or_skip_shuffle(warehouse, plan_of, derived):
    def capture_write_plan():
        write = DataFrameWriter.parquet
        with mock.patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=write
        ) as spy:
            derived.refresh(warehouse)
        return plan_of(spy.call_args.args[0]._df)

    raw = derived.inputs[0].raw
    raw.ensure(warehouse, get_sample_dir("sf0.001"))
    after_shuffle, before_shuffle = capture_write_plan().split("Exchange")
    assert "ts_beijing" in after_shuffle and "ts_beijing" not in before_shuffle
    warehouse.copy_in(raw.table)
    assert "Exchange" not in capture_write_plan()


def test_monthly_report_pushes_down_month_filter(spark, plan_of):
    plan = plan_of(report_top_cpu_hosts(spark, get_sample_dir("sf0.001")))
    assert "GreaterThanOrEqual(clock_utc,2025-12-31T16:00)" in plan
    assert "LessThan(clock_utc,2026-01-31T16:00)" in plan


def test_quality_profile_scans_each_feed_once(spark, plan_of):
    assert (
        plan_of(feed_quality_profile(spark, get_sample_dir("sf0.001"))).count(
            "FileScan"
        )
        == 4
    )


def test_host_availability_pushes_down_filter_and_prunes_percentile(derive, plan_of):
    plan = plan_of(derive(HOST_AVAILABILITY))
    assert "EqualTo(itemid,cpu_pct)" in plan and "percentile" not in plan
    assert plan.count("Exchange") == 1


def test_api_availability_pushes_down_filter_and_prunes_columns(derive, plan_of):
    plan = plan_of(derive(API_AVAILABILITY))
    assert "StringStartsWith(url,/api/)" in plan
    assert (
        "ReadSchema: struct<timestamp_utc:timestamp_ntz,url:string,status:bigint>"
        in plan
    )


def test_top_n_limits_are_applied_before_shuffle(spark, derive, plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(derive(TOP_CPU_HOSTS)))
    assert "TakeOrderedAndProject" in plan_of(
        report_api_availability(spark, get_sample_dir("sf0.001"))
    )


def test_host_metadata_is_broadcast_only_below_threshold(derive, plan_of, configure):
    assert "BroadcastHashJoin" in plan_of(derive(ALERT_DETAIL))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in plan_of(derive(ALERT_DETAIL))


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(100_000, True), (1000, False)])
def test_broadcast_if_small_respects_max_bytes(
    spark, plan_of, configure, max_bytes, broadcast
):
    configure(SIMULATED_CLUSTER_CONF)
    joined_df = lookup(
        spark.range(1000), broadcast_if_small(spark.range(100), max_bytes), ["id"]
    )
    assert ("Broadcast" in plan_of(joined_df)) == broadcast


@pytest.mark.parametrize("enrich", [alert_detail, with_owner])
def test_hot_host_key_triggers_aqe_skew_join(
    spark, noisy_host_tickets, plan_of, configure, enrich
):
    configure(SIMULATED_CLUSTER_CONF)
    enriched_df = enrich(
        noisy_host_tickets, read_input(spark, get_sample_dir("sf0.1"), "host_meta")
    )
    enriched_df.collect()
    assert "skew=true" in plan_of(enriched_df)
