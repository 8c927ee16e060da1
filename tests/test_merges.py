"""Tests for incremental table updates: deliveries, backfills, upserts, history and exports."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmart import Table
from fleetmart.jobs import sql_definition
from fleetmart.plans import (
    backfill,
    deliveries,
    host_history,
    maintenance,
    ticket_merge,
)
from fleetmart.plans.compaction import compact_table
from fleetmart.sources.csv_lines import read_lines
from tests import awkward_tables
from tests.support import (
    WriteFailure,
    add_parquet_file,
    assert_tables_equal,
    at,
    day,
    inject_write_failure,
    get_file_mtimes,
    frame,
    run_sql,
    to_sorted_tuples,
)

METRIC_TABLES = [
    "dwd_host_metric_dtl",
    "dws_host_metric_daily",
    "ads_host_availability",
    "ads_top_cpu_host_monthly",
]


def make_metric_file_rows(file_name, *lines):
    numbered_lines = enumerate(["header", *lines], start=1)
    return [
        (line_no, "zabbix_export", file_name, line_no, line)
        for line_no, line in numbered_lines
    ]


def as_line(sample):
    return ",".join("" if value is None else str(value) for value in sample)


def test_load_delivery_is_idempotent(spark, warehouse):
    file_a = make_metric_file_rows("a", "H1,cpu,,1", "H1,cpu,,1", "bad")
    file_b = make_metric_file_rows("b", "H1,cpu,,2")
    deliveries.load_delivery(warehouse, frame(spark, "feed_lines", file_a))
    deliveries.load_delivery(warehouse, frame(spark, "feed_lines", file_a + file_b))
    mtimes_before = get_file_mtimes(warehouse.root)
    deliveries.load_delivery(warehouse, frame(spark, "feed_lines", file_b))

    assert get_file_mtimes(warehouse.root) == mtimes_before
    assert to_sorted_tuples(warehouse.read("ods_zabbix_metric").select("value")) == [
        (1.0,),
        (1.0,),
        (2.0,),
    ]
    assert to_sorted_tuples(warehouse.read(deliveries.LINE_QUARANTINE)) == [
        (*file_a[3], "bad_fields")
    ]
    assert [
        row[1:5] for row in to_sorted_tuples(warehouse.read(deliveries.LOAD_LEDGER))
    ] == [
        ("a", 1, 2, 1),
        ("b", 2, 1, 0),
    ]


def test_loads_files_with_same_name_from_different_folders(spark, warehouse, tmp_path):
    def write_and_load(folder, value):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "zabbix_export.csv").write_text(
            f"header\nH1,cpu,,{value}\n"
        )
        deliveries.load_delivery(warehouse, read_lines(spark, str(tmp_path / folder)))

    for folder, value in [("monday", 1), ("tuesday", 2), ("monday", 1)]:
        write_and_load(folder, value)
    with pytest.raises(deliveries.ChangedFileError, match="monday/zabbix_export.csv"):
        write_and_load("monday", 3)
    assert to_sorted_tuples(warehouse.read("ods_zabbix_metric").select("value")) == [
        (1.0,),
        (2.0,),
    ]


def test_retrying_failed_load_does_not_duplicate_rows(spark, warehouse):
    file_a = make_metric_file_rows("a", "H1,cpu,2026-01-05 00:00:00,1")
    file_b = make_metric_file_rows("b", "H1,cpu,,2")
    with inject_write_failure(deliveries.LOAD_LEDGER.name), pytest.raises(WriteFailure):
        deliveries.load_delivery(warehouse, frame(spark, "feed_lines", file_a))
    for lines in (file_b, file_a):
        deliveries.load_delivery(warehouse, frame(spark, "feed_lines", lines))
    assert to_sorted_tuples(warehouse.read("ods_zabbix_metric").select("value")) == [
        (1.0,),
        (2.0,),
    ]


def test_backfill_matches_rebuild_and_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    timestamps = [at("2026-01-05"), at("2026-01-20"), at("2026-02-10"), None]
    existing_rows = [("H1", "cpu_pct", ts, 70.0) for ts in timestamps]
    late_rows = [
        ("H1", "cpu_pct", ts, 99.5)
        for ts in (timestamps[0], at("2026-03-31 16:00"), None)
    ]
    data_dir = tmp_path / "data"
    all_rows_dir = tmp_path / "all"
    add_parquet_file(data_dir, "zabbix_export", existing_rows)
    add_parquet_file(data_dir, "feed_lines", [])
    add_parquet_file(all_rows_dir, "zabbix_export", existing_rows + late_rows)

    def run_backfill():
        return backfill.late_metric_backfill(spark, str(data_dir), warehouse.root)

    run_backfill()
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(warehouse.root).items()
        if "=2026-01-20" in file or "=2026-02" in file
    }
    add_parquet_file(
        data_dir,
        "feed_lines",
        make_metric_file_rows("late", *map(as_line, late_rows), "bad"),
    )
    with inject_write_failure("ads_host_availability"), pytest.raises(WriteFailure):
        run_backfill()
    assert [row[-1] for row in to_sorted_tuples(run_backfill())] == [1, 1, 0, 0, 1]

    mtimes_after = get_file_mtimes(warehouse.root)
    assert unaffected_mtimes and unaffected_mtimes.items() <= mtimes_after.items()
    for table_name in METRIC_TABLES:
        assert_tables_equal(
            warehouse.read(table_name),
            run_sql(all_rows_dir, sql_definition(table_name)),
        )
    run_backfill()
    assert get_file_mtimes(warehouse.root) == mtimes_after


def test_ticket_merge_handles_out_of_order_and_overlapping_batches(
    spark, warehouse, awkward_dir
):
    tables = awkward_tables.generate_tables()
    initial_df = ticket_merge.build_initial_state(
        frame(spark, "alert_tickets", tables["alert_tickets"])
    )
    warehouse.replace(ticket_merge.TICKET_STATE, initial_df)
    changes_desc = sorted(tables["ticket_changes"], key=lambda change: -change[0])
    batches = [changes_desc[:80], changes_desc[80:], changes_desc[40:120]]
    for batch in batches:
        ticket_merge.merge_changes(warehouse, frame(spark, "ticket_changes", batch))
    expected = run_sql(awkward_dir, sql_definition("ticket_upsert"))
    assert_tables_equal(ticket_merge.current_tickets(warehouse), expected)

    delete_event = (999, "D", at("2026-01-01"), "T1", *[None] * 6)
    with inject_write_failure(ticket_merge.TICKET_STATE.name), pytest.raises(
        WriteFailure
    ):
        ticket_merge.merge_changes(
            warehouse, frame(spark, "ticket_changes", [delete_event])
        )
    assert_tables_equal(ticket_merge.current_tickets(warehouse), expected)


def test_ticket_update_rewrites_only_old_and_new_partitions(spark, warehouse):
    tickets = [(f"T{date}", at(f"2026-01-0{date}"), *[None] * 5) for date in (1, 2, 3)]
    ticket_merge.merge_export(warehouse, frame(spark, "alert_tickets", tickets))
    unaffected_mtimes = get_file_mtimes(
        f"{warehouse.data_path('ticket_state')}/local_date=2026-01-03"
    )
    update_df = frame(
        spark, "ticket_changes", [(5, "U", None, "T1", at("2026-01-02"), *[None] * 5)]
    )
    ticket_merge.merge_changes(warehouse, update_df)

    mtimes_after = get_file_mtimes(warehouse.root)
    assert unaffected_mtimes and unaffected_mtimes.items() <= mtimes_after.items()
    current_df = ticket_merge.current_tickets(warehouse)
    ticket_days_df = current_df.select(
        "ticket_id", F.day("created_at_utc"), "last_change_id"
    )
    assert to_sorted_tuples(ticket_days_df) == [
        ("T1", 2, 5),
        ("T2", 2, None),
        ("T3", 3, None),
    ]
    ticket_merge.merge_changes(warehouse, update_df)
    assert get_file_mtimes(warehouse.root) == mtimes_after


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_host_snapshots_merge_incrementally_in_any_order(
    spark, warehouse, awkward_dir, seed
):
    rows = awkward_tables.generate_tables()["host_snapshots"]
    snapshots_df = frame(spark, "host_snapshots", rows)
    dates = sorted({row[0] for row in rows})
    if seed:
        Random(seed).shuffle(dates)
    for date in dates:
        host_history.merge_exports(
            warehouse, snapshots_df.filter(col("snapshot_date") == date)
        )
    mtimes_before = get_file_mtimes(warehouse.root)
    host_history.merge_exports(warehouse, snapshots_df)

    assert get_file_mtimes(warehouse.root) == mtimes_before
    expected = run_sql(awkward_dir, sql_definition("host_history_merge"))
    assert_tables_equal(warehouse.read(host_history.HOST_HISTORY), expected)


def test_partition_with_only_outliers_is_not_overwritten(spark, warehouse, tmp_path):
    values_by_date = {
        "2026-01-05": [1.0, 200.0],
        "2026-02-05": [1.0, 200.0],
        "2026-02-06": [200.0],
    }
    rows = [
        ("H1", "cpu", at(date), value)
        for date in values_by_date
        for value in values_by_date[date]
    ]
    add_parquet_file(tmp_path, "zabbix_export", rows)
    for _ in range(2):
        totals_df = maintenance.sink_partitioned_by_date(
            spark, str(tmp_path), warehouse.root
        )
        assert to_sorted_tuples(totals_df.select("stat_date", "value_sum")) == [
            (day(date), Decimal(total))
            for date, total in zip(values_by_date, [201, 1, 200])
        ]


def test_month_cleanup_preserves_valid_late_arriving_rows(spark, warehouse, tmp_path):
    add_parquet_file(tmp_path, "zabbix_export", [("H1", "cpu", at("2026-02-05"), 1.0)])
    late_lines = [f"H1,cpu,2026-02-05 01:00:00,{value}" for value in (20, 300)]
    add_parquet_file(tmp_path, "feed_lines", make_metric_file_rows("late", *late_lines))
    backfill.late_metric_backfill(spark, str(tmp_path), warehouse.root)
    totals_df = maintenance.sink_partitioned_by_date(
        spark, str(tmp_path), warehouse.root
    )
    assert to_sorted_tuples(totals_df.select("row_cnt", "value_sum")) == [
        (2, Decimal(21))
    ]


def test_compaction_recovers_from_write_failures_and_minimizes_file_count(
    spark, warehouse
):
    table = Table("events", ("d",))
    large_partition = day("2026-01-05")
    small_partition = day("2026-01-06")
    rows = [
        (small_partition, 0),
        *((large_partition, n % 200) for n in range(250)),
        *((None, n) for n in range(9)),
    ]
    warehouse.replace(
        table, frame(spark, "d date, n int", rows).repartition(7), clustered=True
    )
    expected = to_sorted_tuples(warehouse.read(table))
    unaffected_mtimes = get_file_mtimes(
        f"{warehouse.data_path(table)}/d={small_partition}"
    )
    for successful_writes in (0, 1):
        with inject_write_failure(table.name, successful_writes), pytest.raises(
            WriteFailure
        ):
            compact_table(warehouse, table.name, max_rows=60)
        assert to_sorted_tuples(warehouse.read(table)) == expected

    counts_df = compact_table(warehouse, table.name, max_rows=100)
    assert to_sorted_tuples(counts_df) == [
        (None, 9, 1, 1),
        (large_partition, 250, 5, 3),
        (small_partition, 1, 1, 1),
    ]
    files = Path(warehouse.data_path(table)).rglob("*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [
        1,
        9,
        50,
        100,
        100,
    ]
    assert to_sorted_tuples(warehouse.read(table)) == expected
    mtimes_after = get_file_mtimes(warehouse.root)
    compact_table(warehouse, table.name, max_rows=100)
    assert (
        unaffected_mtimes.items()
        <= mtimes_after.items()
        == get_file_mtimes(warehouse.root).items()
    )


def test_compaction_removes_obsolete_and_temporary_files(spark, warehouse):
    table = Table("events", ("d",))
    rows = [(day("2026-01-05"), n) for n in range(20)]
    warehouse.replace(
        table, frame(spark, "d date, n int", rows).repartition(4), clustered=True
    )
    assert to_sorted_tuples(compact_table(warehouse, table.name)) == [
        (day("2026-01-05"), 20, 4, 1)
    ]
    assert len(list(Path(warehouse.root).rglob("*.parquet"))) == 1


def test_export_writes_each_row_once_and_respects_max_rows(
    spark, warehouse, awkward_dir
):
    maintenance.export_parquet(spark, awkward_dir, warehouse.root)
    totals_df = maintenance.export_parquet(
        spark, awkward_dir, warehouse.root, max_rows=300
    )
    expected_totals = run_sql(awkward_dir, sql_definition("export_totals"))
    assert_tables_equal(totals_df.drop("largest_file_rows"), expected_totals)

    files = list(Path(warehouse.root).rglob("*.parquet"))
    assert max(pq.read_metadata(file).num_rows for file in files) == 300
    assert to_sorted_tuples(totals_df.select("largest_file_rows").distinct()) == [
        (300,)
    ]
    expected_detail = run_sql(awkward_dir, sql_definition("dwd_host_metric_dtl"))
    assert_tables_equal(spark.read.parquet(*map(str, files)), expected_detail)
