"""Maintain one current row per ticket from the ticket database's change log (CDC).

Tickets are partitioned by creation date, since most changes affect recent ones. A deleted ticket
stays in its partition as a tombstone with the change id of the delete, so an older change that
arrives out of order cannot restore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from fleetmart.functions.times import local_date
from fleetmart.jobs import job
from fleetmart.layers.detail import ALERT_DETAIL
from fleetmart.layers.marts import ALERT_MONTHLY
from fleetmart.layers.raw import RAW_HOSTS, RAW_TICKETS
from fleetmart.layers.reports import alert_overview
from fleetmart.layers.summary import ALERT_DAILY
from fleetmart.layers.upstream import MERGED_TICKETS, choose, chosen
from fleetmart.operators.joins import lookup
from fleetmart.operators.ranking import first_per_key
from fleetmart.plans.build import store_reports
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_input
from fleetmart.sources.schemas import TICKET_FEED
from fleetmart.storage.layouts import LOCAL_DAY
from fleetmart.storage.warehouse import Warehouse, collect_periods

TICKET_STATE = MERGED_TICKETS.table


def build_initial_state(tickets: DataFrame) -> DataFrame:
    """Deduplicate tickets by id, keeping the longest duration, then the greatest other values."""
    columns = TICKET_FEED.schema.names
    tie_breakers = [
        name for name in columns if name not in ("ticket_id", "duration_min")
    ]
    order = [desc_nulls_last(name) for name in ("duration_min", *tie_breakers)]
    valid_tickets = tickets.filter(col("ticket_id").isNotNull())
    return first_per_key(valid_tickets, ["ticket_id"], order).select(
        *columns,
        lit(None).cast("bigint").alias("last_change_id"),
        lit(False).alias("deleted"),
    )


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge changes into the stored state, keeping the highest change id per ticket."""
    latest_changes = first_per_key(changes, ["ticket_id"], [desc("change_id")]).select(
        *TICKET_FEED.schema.names,
        col("change_id").alias("last_change_id"),
        col("change_type").eqNullSafe("D").alias("deleted"),
    )
    _upsert_versions(warehouse, latest_changes)


def merge_export(warehouse: Warehouse, tickets: DataFrame) -> None:
    """Insert exported tickets that have neither a live row nor a tombstone in the stored state."""
    _upsert_versions(warehouse, build_initial_state(tickets))


def current_tickets(warehouse: Warehouse) -> DataFrame:
    """Return the current tickets, excluding deleted ones."""
    return MERGED_TICKETS.shaped(warehouse.read(TICKET_STATE))


@job
def ticket_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the ticket table, which is seeded from the export."""
    warehouse = _with_ticket_state(Warehouse(spark, warehouse_dir), data_dir)
    merge_changes(warehouse, read_input(spark, data_dir, "ticket_changes"))
    return current_tickets(warehouse)


@job
def ticket_changes_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate ticket changes to the monthly alert summary, and return it with its prior totals.

    Subsequent refreshes also build the alert tables from the merged tickets.
    """
    warehouse = _with_ticket_state(Warehouse(spark, warehouse_dir), data_dir)
    RAW_HOSTS.ensure(warehouse, data_dir)
    choose(warehouse, chosen(warehouse) | {MERGED_TICKETS})
    join_keys = ["stat_month", "datacenter"]
    total = col("total_alerts").alias("alerts_before")
    prior_totals = materialize(
        _current_monthly_alerts(warehouse).select(*join_keys, total)
    )

    merge_changes(warehouse, read_input(spark, data_dir, "ticket_changes"))
    monthly = _current_monthly_alerts(warehouse)
    store_reports(warehouse, {"report_alert_overview": alert_overview(monthly)})
    return lookup(monthly, prior_totals, join_keys).fillna({"alerts_before": 0})


def _with_ticket_state(warehouse: Warehouse, data_dir: str) -> Warehouse:
    if not warehouse.exists(TICKET_STATE):
        merge_export(warehouse, RAW_TICKETS.rows(warehouse, data_dir))
    return warehouse


def _current_monthly_alerts(warehouse: Warehouse) -> DataFrame:
    for derived in (ALERT_DETAIL, ALERT_DAILY, ALERT_MONTHLY):
        if not derived.is_current(warehouse):
            derived.refresh(warehouse)
    return ALERT_MONTHLY.stored(warehouse)


def _upsert_versions(warehouse: Warehouse, versions: DataFrame) -> None:
    """Atomically upsert the ticket versions that are newer than the stored ones.

    A single join against two state columns finds them, and only affected partitions are rewritten.
    """
    if warehouse.create_if_absent(TICKET_STATE, lambda: versions):
        return
    existing = warehouse.read(TICKET_STATE, show_derived=True).select(
        "ticket_id", struct("last_change_id", LOCAL_DAY).alias("old")
    )
    is_new = col("old").isNull()
    old_day = col("old")[LOCAL_DAY]
    created_day = local_date(col("created_at_utc"))
    max_change_id = greatest("last_change_id", "old.last_change_id")
    upserts = materialize(
        versions.join(existing, "ticket_id", "left")
        .filter(is_new | ~max_change_id.eqNullSafe(col("old.last_change_id")))
        .withColumn(
            LOCAL_DAY, when(col("deleted") & ~is_new, old_day).otherwise(created_day)
        )
        .withColumn("old", when(is_new, col(LOCAL_DAY)).otherwise(old_day))
    )
    days = collect_periods(upserts, explode(array(LOCAL_DAY, "old")))
    unchanged = warehouse.read(TICKET_STATE, days, show_derived=True).join(
        upserts, "ticket_id", "anti"
    )
    warehouse.rewrite(TICKET_STATE, days, unchanged.unionByName(upserts.drop("old")))
