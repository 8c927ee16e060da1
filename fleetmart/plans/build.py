"""Build the full warehouse, run a single layer, or resume a failed build.

Each layer reads the stored tables of the previous one. Tables within a layer are independent and
are written concurrently. If a layer fails, the build stops before any downstream layer starts.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from fleetmart.jobs import job
from fleetmart.layers.derived import ensure_tables, get_or_build_warehouse
from fleetmart.layers.detail import DETAIL_TABLES
from fleetmart.layers.governance import CLEANED_METRICS
from fleetmart.layers.marts import MART_TABLES
from fleetmart.layers.raw import RAW_TABLES
from fleetmart.layers.reports import build_standard_reports
from fleetmart.layers.summary import SUMMARY_TABLES
from fleetmart.layers.upstream import CLEANED, chosen
from fleetmart.session import run_concurrently
from fleetmart.storage.warehouse import Table, Warehouse

LAYERS = {
    "ods": RAW_TABLES,
    "dwd": DETAIL_TABLES,
    "dws": SUMMARY_TABLES,
    "ads": MART_TABLES,
}
STEPS = (*LAYERS, "reports")

_log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when a build step fails. Subsequent steps are not started."""

    def __init__(self, step: str, cause: Exception) -> None:
        super().__init__(f"the build stopped in step {step}: {cause}")
        self.step = step


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[str] = STEPS,
    source_dir: str | None = None,
    multiline: bool | None = None,
) -> list[str]:
    """Run the given steps in order and return the names of the tables written.

    ``source_dir`` contains the CSV feeds; it and ``multiline`` apply only to the ``ods`` step.
    """
    if unknown := set(steps) - set(STEPS):
        raise ValueError(f"unknown steps {sorted(unknown)}; choose from {STEPS}")
    written_tables = []
    for step in steps:
        try:
            if step == "ods":
                tables = _ingest_feeds(warehouse, source_dir, multiline)
            elif step == "reports":
                tables = store_reports(warehouse, build_standard_reports(warehouse))
            else:
                tables = _refresh_layer(warehouse, step)
        except Exception as exc:
            raise BuildError(step, exc) from exc
        _log.info("step %s wrote %s", step, ", ".join(tables) or "nothing")
        written_tables += tables
    return written_tables


def build_warehouse(
    warehouse: Warehouse, source_dir: str, multiline: bool | None = None
) -> DataFrame:
    """Build all four layers and the reports from the CSV feeds, and return the table inventory."""
    run_steps(warehouse, STEPS, source_dir, multiline)
    return table_inventory(warehouse)


def resume_build(
    warehouse: Warehouse,
    source_dir: str | None = None,
    start_at: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Resume from ``start_at`` (default: the first unfinished step) and flag ``rebuilt`` tables."""
    remaining_steps = STEPS[STEPS.index(start_at or first_unfinished_step(warehouse)) :]
    written_tables = run_steps(warehouse, remaining_steps, source_dir, multiline)
    rebuilt = col("table_name").isin(written_tables).alias("rebuilt")
    return table_inventory(warehouse).select("layer", "table_name", rebuilt, "row_cnt")


def first_unfinished_step(warehouse: Warehouse) -> str:
    """Return the first layer with a missing, partially written or stale table, else ``reports``."""
    if not all(raw.is_landed(warehouse) for raw in RAW_TABLES):
        return "ods"
    if CLEANED in chosen(warehouse) and not CLEANED_METRICS.is_current(warehouse):
        return "dwd"
    for layer in ("dwd", "dws", "ads"):
        if not all(derived.is_current(warehouse) for derived in LAYERS[layer]):
            return layer
    return "reports"


def table_inventory(
    warehouse: Warehouse, layers: Sequence[str] = tuple(LAYERS)
) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_cnt`` of each stored table with a layer prefix."""
    names = [name for layer in layers for name in warehouse.tables(f"{layer}_")]
    layer = substring_index("table_name", "_", 1).alias("layer")
    return warehouse.row_counts(names).select(layer, "*")


def store_reports(warehouse: Warehouse, reports: Mapping[str, DataFrame]) -> list[str]:
    """Write the reports, overwriting any with the same name, and return their names."""
    store = _report_warehouse(warehouse)
    run_concurrently(
        warehouse.spark, lambda name: store.replace(Table(name), reports[name]), reports
    )
    return list(reports)


def stored_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the reports stored by the last build, keyed by name."""
    store = _report_warehouse(warehouse)
    return {name: store.read(name) for name in store.tables()}


def run_layer(
    warehouse: Warehouse,
    layer: str,
    source_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Run one layer and return row counts of the tables it wrote (all raw tables for ``ods``)."""
    written_tables = run_steps(warehouse, [layer], source_dir, multiline)
    return warehouse.row_counts(
        warehouse.tables("ods_") if layer == "ods" else written_tables
    )


@job
def dwd_layer_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the detail tables from the raw layer, using input tables for missing raw ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_tables(warehouse, data_dir, RAW_TABLES)
    return run_layer(warehouse, "dwd")


@job
def dws_layer_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily summaries from the detail tables, which are built only if missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_tables(warehouse, data_dir, DETAIL_TABLES)
    return run_layer(warehouse, "dws")


@job
def ads_layer_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the marts from the stored daily summaries, which are built only if missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_tables(warehouse, data_dir, SUMMARY_TABLES)
    return run_layer(warehouse, "ads")


@job
def layer_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each layer's tables with their row counts, building a warehouse if none is given."""
    return table_inventory(
        get_or_build_warehouse(spark, data_dir, warehouse_dir, *LAYERS.values())
    )


@job
def table_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    name: str = "dws_nginx_daily",
) -> DataFrame:
    """Read a warehouse table by name. If no warehouse is given, build the layer table first."""
    matches = [
        entry
        for tables in LAYERS.values()
        for entry in tables
        if entry.table.name == name
    ]
    return get_or_build_warehouse(spark, data_dir, warehouse_dir, matches).read(name)


def _ingest_feeds(
    warehouse: Warehouse, source_dir: str | None, multiline: bool | None
) -> list[str]:
    if source_dir is None:
        raise ValueError("the folder of the CSV feeds was not given")
    ingested_flags = run_concurrently(
        warehouse.spark,
        lambda raw: raw.land(warehouse, source_dir, multiline),
        RAW_TABLES,
    )
    return [raw.table.name for raw, is_new in zip(RAW_TABLES, ingested_flags) if is_new]


def _refresh_layer(warehouse: Warehouse, layer: str) -> list[str]:
    if layer == "dwd" and CLEANED in chosen(warehouse):
        CLEANED_METRICS.refresh(warehouse)
    run_concurrently(
        warehouse.spark, lambda derived: derived.refresh(warehouse), LAYERS[layer]
    )
    return [derived.table.name for derived in LAYERS[layer]]


def _report_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the report store, a separate directory that keeps reports out of table listings."""
    return Warehouse(warehouse.spark, warehouse.path("reports"))
