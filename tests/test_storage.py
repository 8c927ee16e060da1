"""Test which data each table write mode preserves, overwrites or leaves untouched."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from fleetmart import Table, Warehouse
from fleetmart.session import materialize, new_shared_folder, run_concurrently
from fleetmart.storage.layouts import by_load, by_local_day
from fleetmart.storage.warehouse import UnmanagedFolderError, MissingTableError
from tests.support import (
    WriteFailure,
    at,
    day,
    inject_write_failure,
    get_file_mtimes,
    frame,
    to_sorted_tuples,
)

UNPARTITIONED_TABLE = Table("plain")
PARTITIONED_TABLE = Table("daily", ("d",))
MONDAY = day("2026-01-05")
TUESDAY = day("2026-01-06")


@pytest.fixture
def days(spark):
    return lambda *rows: frame(spark, "d date, v int", rows)


def make_failing_df(spark):
    return spark.range(9).select(
        when(col("id") < 8, "id").otherwise(raise_error("lost"))
    )


def test_create_if_absent_skips_existing_table_and_publish_overwrites(spark, warehouse):
    assert warehouse.create_if_absent(UNPARTITIONED_TABLE, lambda: spark.range(3))
    assert not warehouse.create_if_absent(UNPARTITIONED_TABLE, lambda: spark.range(9))
    assert warehouse.read("plain").count() == 3
    assert warehouse.publish(UNPARTITIONED_TABLE, spark.range(9)).count() == 9


def test_failed_write_does_not_create_table(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(UNPARTITIONED_TABLE, make_failing_df(spark))
    spark.range(5).write.mode("append").parquet(warehouse.path(UNPARTITIONED_TABLE))
    assert warehouse.tables() == []
    with pytest.raises(MissingTableError):
        warehouse.read(UNPARTITIONED_TABLE)
    assert warehouse.create_if_absent(UNPARTITIONED_TABLE, lambda: spark.range(3))
    assert to_sorted_tuples(warehouse.row_counts(warehouse.tables("pl"))) == [
        ("plain", 3)
    ]


def test_empty_partitioned_table_preserves_schema(warehouse, days):
    assert warehouse.publish(PARTITIONED_TABLE, days()).dtypes == [
        ("d", "date"),
        ("v", "int"),
    ]


def test_replace_partitions_leaves_other_partitions_untouched(warehouse, days):
    warehouse.replace(
        PARTITIONED_TABLE, days((MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3), (None, 4))
    )
    monday_mtimes = get_file_mtimes(
        f"{warehouse.data_path(PARTITIONED_TABLE)}/d={MONDAY}"
    )
    warehouse.replace_partitions(PARTITIONED_TABLE, days((TUESDAY, 5), (None, 6)))
    assert to_sorted_tuples(warehouse.read(PARTITIONED_TABLE)) == [
        (None, 6),
        (MONDAY, 1),
        (TUESDAY, 5),
    ]
    assert monday_mtimes and monday_mtimes == get_file_mtimes(
        f"{warehouse.data_path(PARTITIONED_TABLE)}/d={MONDAY}"
    )


def test_replace_drops_old_partitions_despite_dynamic_overwrite_mode(
    warehouse, days, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.replace(PARTITIONED_TABLE, days((MONDAY, 1)))
    assert to_sorted_tuples(
        warehouse.publish(PARTITIONED_TABLE, days((TUESDAY, 2)))
    ) == [(TUESDAY, 2)]


def test_read_prunes_unrequested_partitions(warehouse, days):
    warehouse.replace(PARTITIONED_TABLE, days((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    pruned_df = warehouse.read(PARTITIONED_TABLE, [MONDAY, None, day("2030-01-01")])
    assert to_sorted_tuples(pruned_df) == [(None, 3), (MONDAY, 1)]
    assert not any(str(TUESDAY) in file for file in pruned_df.inputFiles())
    assert warehouse.read(PARTITIONED_TABLE, []).count() == 0


def test_replace_partition_with_empty_df_clears_partition(warehouse, days):
    warehouse.replace(PARTITIONED_TABLE, days((MONDAY, 1), (TUESDAY, 2)))
    warehouse.replace_partition(PARTITIONED_TABLE, MONDAY, days())
    assert to_sorted_tuples(warehouse.read(PARTITIONED_TABLE)) == [(TUESDAY, 2)]


def test_derived_partition_columns_are_hidden_by_default(spark, warehouse):
    table = by_load(by_local_day("events", "t"))
    ts = at("2026-01-05 16:00")
    assert to_sorted_tuples(
        warehouse.publish(table, frame(spark, "t timestamp_ntz", [(ts,)]))
    ) == [(ts,)]
    assert to_sorted_tuples(warehouse.read(table, [TUESDAY], show_derived=True)) == [
        (ts, 0, TUESDAY)
    ]


def test_attached_files_are_not_modified(spark, warehouse, tmp_path):
    table = by_load(UNPARTITIONED_TABLE)
    external_path = str(tmp_path / "outside")
    spark.range(2).write.parquet(external_path)
    mtimes_before = get_file_mtimes(external_path)
    warehouse.attach(table, external_path, spark.range(1).schema)
    assert to_sorted_tuples(warehouse.read(table)) == [(0,), (1,)]
    warehouse.replace_partition(table, 1, spark.range(7, 8))
    assert to_sorted_tuples(warehouse.read(table)) == [(0,), (1,), (7,)]
    assert get_file_mtimes(external_path) == mtimes_before


def test_failed_replace_preserves_previous_version(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    for version in (1, 2, 3):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            warehouse.read(UNPARTITIONED_TABLE).selectExpr("id + 1 AS id"),
            notes={"n": version},
        )
        with pytest.raises(Exception, match="lost"):
            warehouse.replace(UNPARTITIONED_TABLE, make_failing_df(spark))
        assert to_sorted_tuples(warehouse.read(UNPARTITIONED_TABLE)) == [(version,)]
        assert warehouse.notes(UNPARTITIONED_TABLE) == {"n": version}


@pytest.mark.parametrize("good_writes", [0, 1, 2])
def test_rewrite_is_atomic_across_partitions(warehouse, days, good_writes):
    old_rows = [(None, 3), (MONDAY, 1), (TUESDAY, 2)]
    new_rows = [(MONDAY, 1), (TUESDAY, 12)]
    warehouse.replace(PARTITIONED_TABLE, days(*old_rows))
    monday_mtimes = get_file_mtimes(
        f"{warehouse.data_path(PARTITIONED_TABLE)}/d={MONDAY}"
    )
    updated_df = warehouse.read(PARTITIONED_TABLE, [TUESDAY]).withColumn(
        "v", col("v") + 10
    )
    with inject_write_failure(PARTITIONED_TABLE.name, good_writes), pytest.raises(
        WriteFailure
    ):
        warehouse.rewrite(
            PARTITIONED_TABLE, [TUESDAY, None], updated_df, {"done": True}
        )

    expected = (new_rows, {"done": True}) if good_writes else (old_rows, {})
    assert (
        to_sorted_tuples(warehouse.read(PARTITIONED_TABLE)),
        warehouse.notes(PARTITIONED_TABLE),
    ) == expected
    warehouse.finish_rewrite(PARTITIONED_TABLE)
    parquet_df = warehouse.spark.read.parquet(warehouse.data_path(PARTITIONED_TABLE))
    assert to_sorted_tuples(parquet_df.select("d", "v")) == expected[0]
    assert monday_mtimes and monday_mtimes == get_file_mtimes(
        f"{warehouse.data_path(PARTITIONED_TABLE)}/d={MONDAY}"
    )


def test_tables_are_queryable_by_name_after_moving_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(4))
    new_root = Path(warehouse.root).rename(tmp_path / "a new place")
    Warehouse(spark, str(new_root)).register_views()
    assert spark.sql("SELECT sum(id) FROM plain").first()[0] == 6


@pytest.mark.parametrize("name", ["", "..", "a/b", "A", "_fleetmart"])
def test_rejects_unsafe_table_names(name):
    with pytest.raises(ValueError):
        Table(name)


def test_unmanaged_directory_is_not_overwritten(spark, warehouse):
    spark.range(3).write.parquet(warehouse.path(UNPARTITIONED_TABLE))
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(UnmanagedFolderError):
        warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert Warehouse(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_materialize_limits_file_count_for_small_results(spark, configure, coalescing):
    configure({"spark.sql.shuffle.partitions": "300"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalescing})
    materialized_df = materialize(
        spark.range(2000).distinct().groupBy(col("id") % 1000).count()
    )
    assert materialized_df.count() == 1000
    assert len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_shared_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_run_concurrently_finishes_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 1, 2])
    assert sorted(results) == [3, 6]
