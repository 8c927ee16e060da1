"""Raw layer (ODS): unmodified feeds with their source column names and UTC timestamps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.times import LOCAL_ZONE, REQUEST_ZONE
from fleetmart.sources.csv_files import feed_path, store_feed
from fleetmart.sources.inputs import find_input, read_input
from fleetmart.sources.schemas import (
    HOST_FEED,
    METRIC_FEED,
    REQUEST_FEED,
    TICKET_FEED,
    Feed,
)
from fleetmart.storage.gathering import shuffle_by_key
from fleetmart.storage.layouts import LOCAL_DAY, by_load, by_local_day
from fleetmart.storage.warehouse import Days, MissingTableError, Table, Warehouse

_AWAITS_FEED = "awaits_feed"


@dataclass(frozen=True)
class RawTable:
    """A source feed and its landing table.

    The feed is the initial load, and later deliveries are incremental loads. If an incremental
    load arrives first, the table is created and marked as awaiting its initial load.
    """

    table: Table
    feed: Feed

    def is_landed(self, warehouse: Warehouse) -> bool:
        """Return whether the table contains its initial load."""
        return warehouse.exists(self.table) and _AWAITS_FEED not in warehouse.notes(
            self.table
        )

    def land(
        self, warehouse: Warehouse, source_dir: str, multiline: bool | None = None
    ) -> bool:
        """Ingest the feed's CSV files and return True, or return False if it has already landed."""
        if self.is_landed(warehouse):
            return False

        def write_table(df: DataFrame) -> None:
            warehouse.replace(self.table, self._with_deliveries(warehouse, df))

        store_feed(
            warehouse.spark,
            feed_path(source_dir, self.feed),
            self.feed,
            write_table,
            multiline,
        )
        return True

    def add_load(self, warehouse: Warehouse, load_no: int, df: DataFrame) -> None:
        """Write ``df`` as an incremental load, overwriting the ``load_no`` partition."""
        if not warehouse.exists(self.table):
            warehouse.replace(self.table, df.limit(0), notes={_AWAITS_FEED: True})
        warehouse.replace_partition(self.table, load_no, df)

    def derive(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed from its Parquet input table."""
        return read_input(spark, data_dir, self.feed.name)

    def stored(self, warehouse: Warehouse, days: Days | None = None) -> DataFrame:
        """Read the stored table, optionally filtered by local date. The feed must have landed."""
        if not self.is_landed(warehouse):
            raise MissingTableError(
                f"{self.feed.name} has not landed in {warehouse.root}"
            )
        return warehouse.read(self.table, days)

    def rows(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Read all loads, falling back to the input table if the initial load is missing."""
        if self.is_landed(warehouse):
            return self.stored(warehouse)
        df = self._with_deliveries(warehouse, self.derive(warehouse.spark, data_dir))
        return df.select(self.feed.schema.names)

    def ensure(self, warehouse: Warehouse, data_dir: str) -> None:
        """Use the input table as the initial load if none exists, avoiding a copy if possible."""
        spark = warehouse.spark
        warehouse.attach(
            self.table, find_input(spark, data_dir, self.feed.name), self.feed.schema
        )
        if not self.is_landed(warehouse):
            df = self._with_deliveries(warehouse, self.derive(spark, data_dir))
            warehouse.replace(self.table, df)

    def gathered_by_day(self, df: DataFrame) -> DataFrame:
        """Shuffle a date-partitioned feed to colocate rows with the same local date."""
        return shuffle_by_key(self.table.with_derived(df), [LOCAL_DAY]).select(
            df.columns
        )

    def _with_deliveries(self, warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
        if not warehouse.exists(self.table):
            return feed_df
        incremental_df = warehouse.read(self.table, show_derived=True)
        return self.table.with_derived(feed_df).unionByName(incremental_df)


def _make_raw_table(feed: Feed) -> RawTable:
    return RawTable(by_load(Table(feed.raw_table)), feed)


def _make_daily_raw_table(feed: Feed, timezone: str) -> RawTable:
    return RawTable(
        by_load(by_local_day(feed.raw_table, feed.time_column, timezone)), feed
    )


RAW_HOSTS = _make_raw_table(HOST_FEED)
RAW_METRICS = _make_daily_raw_table(METRIC_FEED, LOCAL_ZONE)
RAW_REQUESTS = _make_daily_raw_table(REQUEST_FEED, REQUEST_ZONE)
RAW_TICKETS = _make_raw_table(TICKET_FEED)
RAW_TABLES = (RAW_HOSTS, RAW_METRICS, RAW_REQUESTS, RAW_TICKETS)
