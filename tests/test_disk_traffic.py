"""Test that large table writes keep executor disk I/O low and preserve every row."""

from __future__ import annotations

import gzip
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, spark_partition_id, when

from fleetmart import Table
from fleetmart.layers.detail import METRIC_DETAIL, metric_detail
from fleetmart.layers.raw import RAW_METRICS
from fleetmart.layers.summary import METRIC_DAILY, metric_daily, whole_metric_daily
from fleetmart.plans.compaction import compact_table
from fleetmart.session import TASK_BYTES_SETTING, bounded_tasks, materialize
from fleetmart.storage import gathering
from tests.support import assert_tables_equal, at, day, frame, to_sorted_tuples

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def samples(spark, tmp_path, configure):
    """Return three days of unsorted synthetic samples that exceed the per-task byte limit."""
    configure({TASK_BYTES_SETTING: "128k"})
    path = str(tmp_path / "zabbix_export.parquet")
    spark.range(0, 120_000, 1, 12).selectExpr(
        "concat('H', pmod(hash(id, 1), 200)) AS hostid",
        "if(id % 2 = 0, 'cpu_pct', 'mem_pct') AS itemid",
        "timestampadd(HOUR, pmod(hash(id, 2), 72), TIMESTAMP_NTZ '2026-01-04 16:00') AS clock_utc",
        "pmod(hash(id, 3), 10000) / 100 AS value",
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and returns its total shuffle write bytes."""
    sc = spark.sparkContext

    def measure(action):
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        action()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        store = sc._jsc.sc().statusStore()
        return sum(
            store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        )

    return measure


def test_large_write_limits_task_size(spark, warehouse, samples, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1g", "spark.sql.files.minPartitionNum": "1"})
    stored_df = warehouse.publish(
        Table("tasks"), samples.withColumn("task", spark_partition_id())
    )
    rows_per_task = [
        row["count"] for row in stored_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 120_000 and max(rows_per_task) <= 30_000
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_outermost_bounded_tasks_restores_config_on_error(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1m"})
    with pytest.raises(KeyError), bounded_tasks(spark):
        with bounded_tasks(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(2**20)
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(2**24)
        raise KeyError
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None),
    ) == ("1m", None)


def test_partitioning_by_date_limits_shuffle_bytes(
    warehouse, samples, tmp_path, shuffled_bytes
):
    RAW_METRICS.ensure(warehouse, str(tmp_path))
    assert (
        0 < shuffled_bytes(lambda: warehouse.copy_in(RAW_METRICS.table)) < 8 * 120_000
    )
    assert_tables_equal(warehouse.read(RAW_METRICS.table), samples)


def test_block_encoding_preserves_edge_case_values(spark, warehouse, configure):
    schema = "d date, s string, x double, n decimal(6,2), t timestamp_ntz, i timestamp, b bigint"
    monday = day("2026-01-05")
    ts = at("2026-03-08 02:30:00.000001")
    rows = [
        (
            monday,
            " 主机\n",
            -0.0,
            Decimal("-9999.99"),
            ts,
            at("2026-11-01 05:30Z"),
            2**63 - 1,
        ),
        (monday, "", 0.0, Decimal("0.01"), at("1600-01-01"), None, None),
        (monday, None, float("nan"), None, None, None, -(2**63)),
        (day("1969-12-31"), "\0", float("-inf"), None, at("9999-12-31"), None, 0),
        (None,) * 7,
    ]
    input_df = materialize(frame(spark, schema, rows * 2).coalesce(1))
    configure({TASK_BYTES_SETTING: "1k"})
    stored_df = warehouse.publish(Table("odd", ("d",)), input_df)
    assert stored_df.dtypes == input_df.dtypes and repr(
        to_sorted_tuples(stored_df)
    ) == repr(to_sorted_tuples(input_df))
    assert warehouse.publish(Table("odd", ("d",)), input_df.filter("b = 5")).isEmpty()


def test_compaction_shuffles_rows_once(warehouse, samples, shuffled_bytes):
    table = Table("events", ("d",))
    input_df = samples.withColumn("d", col("clock_utc").cast("date"))
    warehouse.replace(table, input_df, clustered=True)
    assert (
        0
        < shuffled_bytes(lambda: compact_table(warehouse, table.name, 15_000))
        < 8 * 120_000
    )
    stored_df = warehouse.read(table)
    assert_tables_equal(stored_df, input_df)
    file_stats_df = stored_df.groupBy("d", "_metadata.file_path").count()
    partition_stats_df = file_stats_df.groupBy("d").agg(
        count("*"), ceil(F.sum("count") / 15_000), F.max("count")
    )
    assert all(
        file_count == min_files and max_rows <= 15_000
        for _, file_count, min_files, max_rows in to_sorted_tuples(partition_stats_df)
    )


def test_detail_partition_refresh_avoids_shuffle(warehouse, samples, shuffled_bytes):
    warehouse.replace(RAW_METRICS.table, samples)
    METRIC_DETAIL.refresh(warehouse)
    late_df = frame(
        warehouse.spark, "zabbix_export", [("H1", "cpu_pct", at("2026-01-05"), 1.0)]
    )
    RAW_METRICS.add_load(warehouse, 1, late_df)
    assert (
        shuffled_bytes(
            lambda: METRIC_DETAIL.refresh_days(warehouse, [day("2026-01-05")])
        )
        == 0
    )
    assert_tables_equal(
        METRIC_DETAIL.stored(warehouse), metric_detail(samples.union(late_df))
    )


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_compression_defaults_to_zstd_unless_configured(
    spark, warehouse, configure, chosen
):
    configure({"spark.sql.parquet.compression.codec": chosen} if chosen else {})
    files = warehouse.publish(Table("plain"), spark.range(9)).inputFiles()
    assert {file.split(".")[-2] for file in files} == {chosen or "zstd"}


def test_large_gzip_ingestion_preserves_rows_and_limits_shuffle_bytes(
    warehouse, samples, tmp_path, shuffled_bytes
):
    feed_dir = tmp_path / "zabbix_export.csv"
    csv_df = samples.withColumn("clock_utc", col("clock_utc").cast("string"))
    csv_df.write.csv(str(feed_dir), header=True, compression="gzip")
    assert (
        0
        < shuffled_bytes(lambda: RAW_METRICS.land(warehouse, str(tmp_path)))
        < 8 * 120_000
    )
    assert_tables_equal(RAW_METRICS.stored(warehouse), samples)


def test_large_gzip_ingestion_preserves_quoted_newline(warehouse, tmp_path, configure):
    feed_dir = tmp_path / "zabbix_export.csv"
    feed_dir.mkdir()
    csv_bytes = b'hostid,itemid,clock_utc,value\n"H\n1",cpu,,1\n'
    (feed_dir / "a.csv.gz").write_bytes(gzip.compress(csv_bytes))
    configure({TASK_BYTES_SETTING: "32"})
    RAW_METRICS.land(warehouse, str(tmp_path))
    assert to_sorted_tuples(RAW_METRICS.stored(warehouse)) == [
        ("H\n1", "cpu", None, 1.0)
    ]


def test_daily_summary_limits_shuffle_bytes(warehouse, samples, shuffled_bytes):
    warehouse.replace(METRIC_DETAIL.table, metric_detail(samples))
    assert 0 < shuffled_bytes(lambda: METRIC_DAILY.refresh(warehouse)) < 5 * 120_000
    expected_df = metric_daily(metric_detail(samples))
    assert to_sorted_tuples(METRIC_DAILY.stored(warehouse)) == to_sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_chunked_summary_matches_direct_aggregation(
    spark, samples, monkeypatch, fraction
):
    monkeypatch.setattr(gathering, "_BUFFER_BYTES", 20_000)
    edge_cases = [
        (host, metric, ts, value)
        for host in (None, "", "H1 ", "h1", "主机")
        for metric, values in (
            (None, (-9999.99, 9999.99, 0.005, 0.005)),
            ("cpu_pct", (-0.07,)),
        )
        for ts in (None, at("1969-12-31"))
        for value in values
    ]
    hot_key_df = samples.withColumns({"hostid": lit("H0"), "value": F.round("value")})
    detail_df = metric_detail(
        samples.union(hot_key_df).union(frame(spark, "zabbix_export", edge_cases))
    )
    should_nullify = expr("host_id = 'H2' OR host_id = 'H3' AND metric_value > 50")
    detail_df = detail_df.withColumn(
        "metric_value", when(should_nullify, None).otherwise(col("metric_value"))
    )
    actual_df = whole_metric_daily(detail_df, fraction, 20_000)
    expected_df = metric_daily(detail_df, fraction)
    assert actual_df.dtypes == expected_df.dtypes and to_sorted_tuples(
        actual_df
    ) == to_sorted_tuples(expected_df)


def test_summary_of_large_table_is_empty_when_all_rows_are_filtered(samples):
    assert whole_metric_daily(metric_detail(samples.filter("value < 0"))).isEmpty()


def test_ingestion_encodes_timestamps_compactly(
    spark, warehouse, tmp_path, configure, shuffled_bytes
):
    # Only the timestamps vary in this synthetic feed, so the byte counts isolate their cost.
    samples_df = spark.range(0, 120_000, 1, 2).selectExpr(
        "'H1' AS hostid",
        "'cpu_pct' AS itemid",
        "timestampadd(SECOND, id div 4 * 3, TIMESTAMP_NTZ '2026-01-05') AS clock_utc",
        "1D AS value",
    )
    csv_df = samples_df.withColumn("clock_utc", col("clock_utc").cast("string"))
    csv_df.write.csv(str(tmp_path / "zabbix_export.csv"), header=True)
    configure({TASK_BYTES_SETTING: "1m"})
    shuffle_write_bytes = shuffled_bytes(
        lambda: RAW_METRICS.land(warehouse, str(tmp_path))
    )
    files = Path(warehouse.data_path(RAW_METRICS.table)).rglob("*.parquet")
    stored_bytes = sum(file.stat().st_size for file in files)
    assert 0 < shuffle_write_bytes < 1.5 * 120_000 and 0 < stored_bytes < 1.5 * 120_000
    assert_tables_equal(RAW_METRICS.stored(warehouse), samples_df)
