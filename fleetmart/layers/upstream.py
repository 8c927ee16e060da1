"""Upstream sources for the detail layer: raw feeds and any selected optional sources.

The selection is persisted in the warehouse, so every later refresh, backfill and audit uses it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from fleetmart.layers.raw import (
    RAW_HOSTS,
    RAW_METRICS,
    RAW_REQUESTS,
    RAW_TICKETS,
    RawTable,
)
from fleetmart.operators.joins import union_by_name
from fleetmart.sources.log_export import COLLECTOR_REQUESTS
from fleetmart.sources.monitor_history import MONITOR_METRICS
from fleetmart.sources.timeseries import TIMESERIES_METRICS
from fleetmart.storage.layouts import by_local_day
from fleetmart.storage.warehouse import Days, MissingTableError, Table, Warehouse
from fleetmart.vocabulary import MAIN_METRICS

_SELECTED_SOURCES_TABLE = Table("chosen_upstream")


@dataclass(frozen=True)
class OptionalSource:
    """An opt-in source table and the transform that conforms it to a feed's schema."""

    name: str
    table: Table
    shaped: Callable[[DataFrame], DataFrame] = lambda df: df


def _filter_supported_metrics(samples: DataFrame) -> DataFrame:
    """Keep samples of the main metrics whose values fit ``decimal(6,2)``.

    External systems also store counters and uptimes, which don't suit the detail layer's type.
    """
    fits_decimal = col("value").try_cast("decimal(6,2)").isNotNull()
    return samples.filter(col("itemid").isin(*MAIN_METRICS) & fits_decimal)


MONITOR = OptionalSource("monitor", MONITOR_METRICS, _filter_supported_metrics)
TIMESERIES = OptionalSource("timeseries", TIMESERIES_METRICS, _filter_supported_metrics)
COLLECTOR = OptionalSource("collector", COLLECTOR_REQUESTS)
CLEANED = OptionalSource(
    "cleaned",
    by_local_day("clean_ods_zabbix_metric", "clock_utc"),
    lambda df: df.withColumnRenamed("value_cleaned", "value"),
)
MERGED_TICKETS = OptionalSource(
    "merged_tickets",
    by_local_day("ticket_state", "created_at_utc"),
    lambda df: df.filter(~col("deleted")).drop("deleted"),
)
OPTIONAL_SOURCES = {
    source.name: source
    for source in (MONITOR, TIMESERIES, COLLECTOR, CLEANED, MERGED_TICKETS)
}


def chosen(warehouse: Warehouse) -> set[OptionalSource]:
    """Return the selected sources that supplement or replace the feeds (empty by default)."""
    return {
        OPTIONAL_SOURCES[name]
        for name in warehouse.notes(_SELECTED_SOURCES_TABLE).get("names", ())
    }


def choose(warehouse: Warehouse, sources: Iterable[OptionalSource]) -> None:
    """Replace the selection of optional sources, effective from the next refresh.

    Each source table must already exist, except the cleaned table, which a refresh builds.
    """
    sources = set(sources)
    for source in sources - {CLEANED}:
        if not warehouse.exists(source.table):
            raise MissingTableError(
                f"store {source.table.name} before choosing {source.name}"
            )
    if sources != chosen(warehouse):
        names = sorted(source.name for source in sources)
        name_col = explode(lit(names).cast("array<string>")).alias("name")
        warehouse.replace(
            _SELECTED_SOURCES_TABLE,
            warehouse.spark.range(1).select(name_col),
            notes={"names": names},
        )


@dataclass(frozen=True)
class Upstream:
    """A detail layer input that conforms to a feed's schema.

    Reads ``instead`` if selected; otherwise unions the raw table with selected ``further`` sources.
    """

    raw: RawTable
    further: tuple[OptionalSource, ...] = ()
    instead: OptionalSource | None = None

    def derive(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's Parquet input table. Optional sources don't apply without a warehouse."""
        return self.raw.derive(spark, data_dir)

    def tables(self, warehouse: Warehouse) -> list[Table]:
        """Return the warehouse tables that ``stored`` reads."""
        return [source.table for source in self._parts(warehouse)]

    def stored(self, warehouse: Warehouse, days: Days | None = None) -> DataFrame:
        """Read the stored sources, optionally filtered by local date."""
        return self._combined(warehouse, days, lambda: self.raw.stored(warehouse, days))

    def rows(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Read the stored sources, falling back to the input table if the feed hasn't landed."""
        return self._combined(
            warehouse, None, lambda: self.raw.rows(warehouse, data_dir)
        )

    def _parts(self, warehouse: Warehouse) -> list[RawTable | OptionalSource]:
        selected = chosen(warehouse)
        if self.instead in selected:
            return [self.instead]
        return [self.raw, *(source for source in self.further if source in selected)]

    def _combined(
        self,
        warehouse: Warehouse,
        days: Days | None,
        read_feed: Callable[[], DataFrame],
    ) -> DataFrame:
        return union_by_name(
            (
                read_feed()
                if source is self.raw
                else source.shaped(warehouse.read(source.table, days))
            )
            for source in self._parts(warehouse)
        ).select(self.raw.feed.schema.names)


HOSTS = Upstream(RAW_HOSTS)
UNCLEANED_SAMPLES = Upstream(RAW_METRICS, (MONITOR, TIMESERIES))
SAMPLES = Upstream(RAW_METRICS, (MONITOR, TIMESERIES), instead=CLEANED)
REQUESTS = Upstream(RAW_REQUESTS, (COLLECTOR,))
TICKETS = Upstream(RAW_TICKETS, instead=MERGED_TICKETS)
