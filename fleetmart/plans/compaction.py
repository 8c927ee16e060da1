"""Compact the small files that repeated loads leave in a table, without changing its data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit

from fleetmart.layers.detail import METRIC_DETAIL, REQUEST_DETAIL
from fleetmart.operators.joins import lookup, union_by_name
from fleetmart.plans.maintenance import MAX_FILE_ROWS
from fleetmart.session import materialize, run_concurrently
from fleetmart.storage.packing import rows_per_file
from fleetmart.storage.warehouse import Table, Warehouse, collect_periods

_CONTROL_COLUMNS = {
    METRIC_DETAIL.table: "metric_value",
    REQUEST_DETAIL.table: "bytes_clean",
}


def compact_table(
    warehouse: Warehouse, name: str, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Compact each partition of a table into the fewest files of at most ``max_rows`` rows.

    Already compacted partitions are skipped, and the rest are rewritten in one atomic operation.
    Returns ``row_cnt``, ``files_before`` and ``files_after`` per partition, as read from storage.
    """
    table = Table(name, tuple(warehouse.levels(name)))
    if max_rows < 1 or len(table.partition_by) != 1:
        raise ValueError(
            f"max_rows must be positive, and {name} must have one level of folders"
        )
    (partition_col,) = table.partition_by

    def get_file_stats() -> DataFrame:
        sizes = rows_per_file(
            warehouse.read(table, show_derived=True), partition_col
        ).groupBy(partition_col)
        totals = sizes.agg(F.sum("_rows"), count("*"), F.max("_rows"))
        return materialize(totals.toDF(partition_col, "row_cnt", "files", "largest"))

    warehouse.finish_rewrite(table)
    before = get_file_stats()
    has_excess_files = col("files") > ceil(col("row_cnt") / max_rows)
    to_compact = collect_periods(
        before.filter(has_excess_files | (col("largest") > max_rows)), partition_col
    )
    df = warehouse.read_partitions(table, partition_col, to_compact)
    warehouse.rewrite(table, to_compact, df, max_file_rows=max_rows, clustered=True)
    counts = lookup(
        get_file_stats(),
        before.select(partition_col, col("files").alias("files_before")),
        [partition_col],
    )
    return counts.select(
        partition_col, "row_cnt", "files_before", col("files").alias("files_after")
    )


def compact_detail(warehouse: Warehouse, max_rows: int = MAX_FILE_ROWS) -> DataFrame:
    """Compact the metric and request detail tables and return control totals per date partition."""

    def compact(table: Table) -> DataFrame:
        (date_col,) = table.partition_by
        file_stats = compact_table(warehouse, table.name, max_rows)
        value_sum = F.sum(col(_CONTROL_COLUMNS[table]).cast("decimal(28,2)")).alias(
            "value_sum"
        )
        sums = warehouse.read(table, show_derived=True).groupBy(date_col).agg(value_sum)
        return lookup(file_stats, sums, [date_col]).select(
            lit(table.name).alias("table_name"),
            col(date_col).alias("stat_date"),
            *("row_cnt", "value_sum", "files_before", "files_after"),
        )

    return union_by_name(run_concurrently(warehouse.spark, compact, _CONTROL_COLUMNS))
