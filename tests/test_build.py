"""Test warehouse build, rebuild, resume and reconciliation through the Python API and the CLI."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fleetmart import Warehouse, cli
from fleetmart.jobs import get_all_jobs, sql_definition
from fleetmart.layers.detail import METRIC_DETAIL
from fleetmart.layers.marts import ALERT_MONTHLY
from fleetmart.layers.raw import RAW_TABLES
from fleetmart.plans import build
from fleetmart.plans.reconciliation import reconcile
from fleetmart.sources.schemas import FEEDS
from fleetmart.storage.warehouse import MissingTableError
from tests import awkward_tables
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    day,
    inject_write_failure,
    get_file_mtimes,
    run_sql,
    to_sorted_tuples,
)

DERIVED_TABLES = [
    entry.table.name for layer in ("dwd", "dws", "ads") for entry in build.LAYERS[layer]
]
REPORTS = ["alert_overview", "top_cpu_hosts", "host_trend", "api_availability"]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write the edge-case feeds as both CSV and Parquet and return their directory."""
    source_dir = tmp_path_factory.mktemp("source")
    tables = awkward_tables.generate_tables()
    for feed in FEEDS:
        rows = [
            tuple(None if value == "" else value for value in row)
            for row in tables[feed.name]
        ]
        add_parquet_file(source_dir, feed.name, rows)
        with open(
            source_dir / f"{feed.name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator="\n").writerows([feed.schema.names, *rows])
    return str(source_dir)


@pytest.fixture(scope="module")
def built_once(spark, source, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    assert (
        build.build_warehouse(warehouse, source).count()
        == len(warehouse.tables())
        == 14
    )
    return warehouse


@pytest.fixture
def built(built_once, warehouse):
    """Return a copy of the built warehouse that a test can safely modify."""
    shutil.copytree(built_once.root, warehouse.root)
    return warehouse


def get_layer_file_mtimes(warehouse, *layers):
    table_names = [name for layer in layers for name in warehouse.tables(layer)]
    return [get_file_mtimes(warehouse.path(name)) for name in table_names]


@pytest.mark.parametrize("raw", RAW_TABLES, ids=lambda raw: raw.table.name)
def test_raw_tables_match_source_feeds(built_once, source, raw):
    assert_tables_equal(
        built_once.read(raw.table), run_sql(source, f"FROM {raw.feed.name}")
    )


@pytest.mark.parametrize("name", DERIVED_TABLES)
def test_derived_tables_match_sql_definitions(built_once, source, name):
    assert_tables_equal(built_once.read(name), run_sql(source, sql_definition(name)))


@pytest.mark.parametrize("name", [f"report_{name}" for name in REPORTS])
def test_reports_match_sql_definitions_and_preserve_row_order(built_once, source, name):
    report_df = build.stored_reports(built_once)[name]
    assert_tables_equal(report_df, run_sql(source, sql_definition(name)))
    assert [row.row_no for row in report_df.collect()] == list(
        range(1, report_df.count() + 1)
    )


def test_rebuild_is_idempotent_and_reuses_raw_layer(built, built_once, tmp_path):
    raw_mtimes = get_layer_file_mtimes(built, "ods")
    missing_source = str(tmp_path / "feeds that are gone")
    assert (
        cli.main(["build", "--source", missing_source, "--warehouse", built.root]) == 0
    )
    assert get_layer_file_mtimes(built, "ods") == raw_mtimes
    for name in DERIVED_TABLES:
        assert_tables_equal(built.read(name), built_once.read(name))


def test_run_layer_does_not_modify_other_layers(built):
    mtimes_before = get_layer_file_mtimes(built, "ods", "dwd", "ads")
    assert build.first_unfinished_step(built) == "reports"
    assert build.run_layer(built, "dws").count() == 3
    assert get_layer_file_mtimes(built, "ods", "dwd", "ads") == mtimes_before
    assert build.first_unfinished_step(built) == "ads"


def test_build_stops_and_resumes_at_failed_layer(warehouse, source, built_once):
    with inject_write_failure("dws_alert_daily"), pytest.raises(
        build.BuildError
    ) as exc_info:
        build.build_warehouse(warehouse, source)
    assert exc_info.value.step == "dws"
    assert warehouse.tables("ads") == [] and not warehouse.exists("dws_alert_daily")

    mtimes_before = get_layer_file_mtimes(warehouse, "ods", "dwd")
    layer_status_df = (
        build.resume_build(warehouse).select("layer", "rebuilt").distinct()
    )
    assert to_sorted_tuples(layer_status_df) == [
        ("ads", True),
        ("dwd", False),
        ("dws", True),
        ("ods", False),
    ]
    assert get_layer_file_mtimes(warehouse, "ods", "dwd") == mtimes_before
    for name in DERIVED_TABLES:
        assert_tables_equal(warehouse.read(name), built_once.read(name))


def test_initial_build_preserves_earlier_incremental_load(
    spark, warehouse, source, tmp_path
):
    add_parquet_file(
        tmp_path, "feed_lines", [(1, "zabbix_export", "early", 2, "early,cpu_pct,,5")]
    )
    get_all_jobs()["csv_feed_quarantine"](spark, str(tmp_path), warehouse.root)
    parquet_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "copy"))
    )
    assert build.first_unfinished_step(warehouse) == "ods"
    for _ in range(2):
        build.run_layer(warehouse, "ods", source)
    build.dwd_layer_refresh(spark, source, parquet_warehouse.root)

    expected_sql = "FROM zabbix_export UNION ALL SELECT 'early', 'cpu_pct', NULL, 5"
    for target in (warehouse, parquet_warehouse):
        assert_tables_equal(
            target.read("ods_zabbix_metric"), run_sql(source, expected_sql)
        )


def test_failed_refresh_preserves_existing_table(
    spark, built, built_once, source, tmp_path
):
    add_parquet_file(
        tmp_path,
        "feed_lines",
        [(1, "zabbix_export", "late", 2, "H1,net_in_kbps,,10000")],
    )
    get_all_jobs()["csv_feed_quarantine"](spark, str(tmp_path), built.root)
    with pytest.raises(build.BuildError, match="does not fit"):
        build.dwd_layer_refresh(spark, source, built.root)
    assert_tables_equal(
        built.read(METRIC_DETAIL.table), built_once.read(METRIC_DETAIL.table)
    )


def test_layer_refresh_counts_only_replaced_tables(spark, built, source):
    get_all_jobs()["ads_availability"](spark, source, built.root)
    counts_df = build.ads_layer_refresh(spark, source, built.root)
    assert_tables_equal(counts_df, run_sql(source, sql_definition("ads_layer_refresh")))


def test_read_only_jobs_do_not_modify_partially_built_warehouse(
    spark, warehouse, source
):
    def run_job(name):
        return get_all_jobs()[name](spark, source, warehouse.root)

    build.run_steps(warehouse, ["ods", "dwd"], source)
    mtimes_before = get_file_mtimes(warehouse.root)
    reconciliation_df = run_job("layer_reconciliation").filter("dwd_rows > 0")
    assert to_sorted_tuples(
        reconciliation_df.select("dws_rows", "balanced").distinct()
    ) == [(0, False)]
    assert run_job("layer_row_counts").count() == 7
    for name in ("report_pack", "table_scan"):
        with pytest.raises(MissingTableError):
            run_job(name)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_reconciliation_flags_only_date_with_missing_rows(built, built_once):
    affected_date = day("2026-02-01")
    assert reconcile(built).filter(~col("balanced")).count() == 0
    partial_df = built_once.read(METRIC_DETAIL.table, [affected_date]).limit(1)
    built.replace_partitions(METRIC_DETAIL.table, partial_df)
    mismatches_df = (
        reconcile(built)
        .filter(~col("balanced"))
        .select("subject", "stat_date", "dwd_rows")
    )
    assert to_sorted_tuples(mismatches_df) == [("metric", affected_date, 1)]


def test_cli_reports_tables_and_sql_commands_are_read_only(built, capsys):
    mtimes_before = get_file_mtimes(built.root)
    assert (
        cli.main(["reports", "--warehouse", built.root, "--month", "2026-02-01"]) == 0
    )
    assert cli.main(["tables", "--warehouse", built.root, "--prefix", "dws"]) == 0
    query = "SELECT max(log_date) FROM dws_nginx_daily"
    assert cli.main(["sql", query, "--warehouse", built.root]) == 0
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in [*REPORTS, "dws_alert_daily", "max(log_date)"]
    )
    assert get_file_mtimes(built.root) == mtimes_before


def test_incremental_load_of_late_files_matches_full_rebuild(spark, built, tmp_path):
    late_lines = {
        "zabbix_export": "new,cpu_pct,2026-01-31 16:00:00,9000",
        "nginx_access": "10.0.0.9,2026-04-02T00:00:00Z,GET,/api/new,1,500",
        "alert_tickets": "T0,2026-04-02 00:00:00,new,load,P0,,5",
        "host_meta": "new,,west,,",
    }
    (tmp_path / "late").mkdir()
    for feed, line in late_lines.items():
        (tmp_path / "late" / f"{feed}_01.csv").write_text(
            f"header\n{line}\nnot a row\n"
        )
    assert cli.main(["load", str(tmp_path / "late"), "--warehouse", built.root]) == 0
    assert built.read("quarantine_feed_lines").count() == len(late_lines)
    assert (day("2026-04-01"), "west", 1, 1, 0, 5.0) in to_sorted_tuples(
        built.read(ALERT_MONTHLY.table)
    )

    rebuilt = Warehouse(spark, str(shutil.copytree(built.root, tmp_path / "rebuilt")))
    build.resume_build(rebuilt, start_at="dwd")
    for name in DERIVED_TABLES:
        assert_tables_equal(built.read(name), rebuilt.read(name))


@pytest.mark.parametrize("name", ["feed_quality_profile", "dwd_layer_refresh"])
def test_jobs_accept_built_warehouse_as_source(spark, built_once, source, name):
    assert_tables_equal(
        get_all_jobs()[name](spark, built_once.root),
        run_sql(source, sql_definition(name)),
    )


def test_cli_switches_upstream_and_compacts_table(built, built_once, source, capsys):
    assert cli.main(["upstream", "--warehouse", built.root, "--use", "collector"]) == 1
    assert cli.main(["upstream", "--warehouse", built.root, "--use", "cleaned"]) == 0
    daily_table = "dws_host_metric_daily"
    assert_tables_equal(
        built.read(daily_table),
        run_sql(source, sql_definition("governed_metric_daily")),
    )
    assert cli.main(["upstream", "--warehouse", built.root, "--use"]) == 0
    assert (
        cli.main(["compact", daily_table, "--warehouse", built.root, "--max-rows", "3"])
        == 0
    )
    assert_tables_equal(built.read(daily_table), built_once.read(daily_table))
    assert "cleaned\nonly the feeds" in capsys.readouterr().out


def test_cli_load_requires_completed_build(warehouse, source, capsys):
    assert cli.main(["load", f"{source}/*.csv", "--warehouse", warehouse.root]) == 1
    assert "finish the build" in capsys.readouterr().err
    assert warehouse.tables() == []


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main(["jobs"]) == 0
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert (
        job_names and [name for name in job_names if f"| `{name}`" not in readme] == []
    )


def test_cli_reports_failed_step(warehouse, capsys):
    assert cli.main(["layer", "dws", "--warehouse", warehouse.root]) == 1
    assert "stopped in step dws" in capsys.readouterr().err


def test_cli_runs_job_with_options(spark, source, tmp_path):
    output_path = str(tmp_path / "result")
    command = ["run", "drop_outliers", "--data", source, "--output", output_path]
    assert cli.main([*command, "--set", "low=80", "--set", "high=80"]) == 0
    assert to_sorted_tuples(
        spark.read.parquet(output_path).select("value").distinct()
    ) == [(80.0,)]
    with pytest.raises(SystemExit):
        cli.main([*command, "--set", "middle=1"])
