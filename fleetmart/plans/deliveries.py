"""Incremental feed loads: validate delivered lines and append the valid ones to the raw layer.

Each load gets the next load number and writes only to that number's partitions. Its files are
recorded in the ledger last, so a failed load is retried in place and a completed one never reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, bool_or, col, count_if, lit, xxhash64

from fleetmart.jobs import job
from fleetmart.layers.raw import RAW_TABLES
from fleetmart.operators.joins import lookup
from fleetmart.session import materialize, run_concurrently
from fleetmart.sources.csv_lines import OK, parse_valid_rows, validate_lines
from fleetmart.sources.inputs import read_input
from fleetmart.storage.layouts import FIRST_LOAD, LOAD_NO, by_load
from fleetmart.storage.warehouse import Table, Warehouse

LOAD_LEDGER = Table("loaded_files")
LINE_QUARANTINE = by_load(Table("quarantine_feed_lines"))

_FILE_KEY = ["feed", "file_name"]


class ChangedFileError(ValueError):
    """Raised when a delivered file has the path of a loaded file but different content."""


def last_load_number(warehouse: Warehouse) -> int:
    """Return the number of the last completed load."""
    return warehouse.notes(LOAD_LEDGER).get(LOAD_NO, FIRST_LOAD)


def load_delivery(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append valid lines from new files to their raw tables, and quarantine invalid lines.

    A file is identified by its feed and ``file_name``, which should be its full path. Already
    loaded files are skipped; if one's content has changed, the load fails before any write.
    """
    checksum = bit_xor(xxhash64("line_no", "raw_line")).alias("content")
    files = lines.filter(col("line_no") > 1).groupBy(_FILE_KEY).agg(checksum)
    existing_ledger = (
        warehouse.read(LOAD_LEDGER) if warehouse.exists(LOAD_LEDGER) else None
    )
    if existing_ledger is not None:
        loaded_files = existing_ledger.select(
            *_FILE_KEY, col("content").alias("loaded")
        )
        if (
            changed := lookup(files, loaded_files, _FILE_KEY)
            .filter("content != loaded")
            .first()
        ):
            raise ChangedFileError(
                f"{changed.file_name} was loaded before, with other content"
            )
        lines = lookup(lines, loaded_files, _FILE_KEY, "left_anti")
    validated = materialize(validate_lines(lines))
    feeds_present = validated.agg(
        *(bool_or(col("feed") == raw.feed.name) for raw in RAW_TABLES)
    ).first()
    if feeds_present[0] is None:
        return

    load_no = last_load_number(warehouse) + 1
    # Also write tables with no new rows, to clear partial output from an interrupted load.
    target_tables = [
        raw
        for raw, has_lines in zip(RAW_TABLES, feeds_present)
        if has_lines
        or (warehouse.exists(raw.table) and not warehouse.is_attached(raw.table))
    ]
    run_concurrently(
        warehouse.spark,
        lambda raw: raw.add_load(
            warehouse, load_no, parse_valid_rows(validated, raw.feed)
        ),
        target_tables,
    )
    rejected = validated.filter(col("verdict") != OK).drop("fields")
    warehouse.replace_partition(LINE_QUARANTINE, load_no, rejected)

    entries = validated.groupBy(_FILE_KEY).agg(
        lit(load_no).alias(LOAD_NO),
        count_if(col("verdict") == OK).alias("accepted_cnt"),
        count_if(col("verdict") != OK).alias("quarantined_cnt"),
        checksum,
    )
    ledger = (
        entries if existing_ledger is None else existing_ledger.unionByName(entries)
    )
    warehouse.replace(LOAD_LEDGER, ledger, notes={LOAD_NO: load_no})


@job
def csv_feed_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid CSV lines, quarantine invalid ones, and return each line's validation result."""
    lines = read_input(spark, data_dir, "feed_lines")
    load_delivery(Warehouse(spark, warehouse_dir), lines)
    return validate_lines(lines).select("line_id", "feed", "verdict")
