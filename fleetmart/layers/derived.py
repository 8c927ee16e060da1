"""Tables derived from upstream tables by a transform."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmart.layers.raw import RawTable
from fleetmart.layers.upstream import Upstream
from fleetmart.session import run_concurrently
from fleetmart.storage.warehouse import Days, Table, Warehouse


@dataclass(frozen=True)
class DerivedTable:
    """A materialized table, the transform that computes it, and the transform's inputs.

    ``row_by_row`` marks a narrow transform of a single input. It preserves the input's clustering
    by date, so the output can be written without repartitioning.

    ``to_store`` is equivalent to ``transform`` but cheaper when the full result is written. Other
    query plans use ``transform``, which allows predicate pushdown.
    """

    table: Table
    transform: Callable[..., DataFrame]
    inputs: tuple[Upstream | DerivedTable, ...]
    row_by_row: bool = False
    to_store: Callable[..., DataFrame] | None = None

    def derive(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Compute the table from the Parquet inputs without materializing intermediate tables."""
        return self.transform(
            *(source.derive(spark, data_dir) for source in self.inputs)
        )

    def tables(self, warehouse: Warehouse) -> list[Table]:
        """Return the warehouse tables that ``stored`` reads."""
        return [self.table]

    def stored(self, warehouse: Warehouse, days: Days | None = None) -> DataFrame:
        """Read the materialized table, optionally filtered to the given local dates."""
        return warehouse.read(self.table, days)

    def rows(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Read the table if it exists; otherwise compute it lazily from its inputs."""
        if warehouse.exists(self.table):
            return self.stored(warehouse)
        return self.transform(
            *(source.rows(warehouse, data_dir) for source in self.inputs)
        )

    def publish(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> DataFrame:
        """Overwrite only this table from the nearest materialized or input tables and return it."""
        warehouse = Warehouse(spark, warehouse_dir)
        self._replace(
            warehouse, [source.rows(warehouse, data_dir) for source in self.inputs]
        )
        return self.stored(warehouse)

    def ensure(self, warehouse: Warehouse, data_dir: str) -> None:
        """Build the table from the nearest materialized or input tables if it does not exist."""
        if not warehouse.exists(self.table):
            self._replace(
                warehouse, [source.rows(warehouse, data_dir) for source in self.inputs]
            )

    def refresh(self, warehouse: Warehouse) -> None:
        """Fully refresh the table from its materialized inputs."""
        self._replace(warehouse, [source.stored(warehouse) for source in self.inputs])

    def refresh_days(self, warehouse: Warehouse, days: Days) -> None:
        """Recompute only the partitions derived from the given local dates of the inputs."""
        df = self._rows_to_store(
            source.stored(warehouse, days) for source in self.inputs
        )
        warehouse.replace_partitions(self.table, df, clustered=self.row_by_row)

    def is_current(self, warehouse: Warehouse) -> bool:
        """Return whether the table was built from its current inputs and none has changed since."""
        sources = self._source_names(warehouse)
        return warehouse.notes(self.table).get("made_from") == sources and all(
            warehouse.finished_at(name) <= warehouse.finished_at(self.table)
            for name in filter(warehouse.exists, sources)
        )

    def _source_names(self, warehouse: Warehouse) -> list[str]:
        return [
            table.name for source in self.inputs for table in source.tables(warehouse)
        ]

    def _rows_to_store(self, inputs: Iterable[DataFrame]) -> DataFrame:
        return (self.to_store or self.transform)(*inputs)

    def _replace(self, warehouse: Warehouse, inputs: list[DataFrame]) -> None:
        sources = self._source_names(warehouse)
        is_clustered = all(
            warehouse.exists(name) and not warehouse.is_attached(name)
            for name in sources
        )
        if (
            self.row_by_row
            and not is_clustered
            and isinstance(self.inputs[0], Upstream)
        ):
            # Cluster by date before the transform: raw rows are narrower and cheaper to shuffle.
            inputs = [self.inputs[0].raw.gathered_by_day(inputs[0])]
            is_clustered = True
        df = self._rows_to_store(inputs)
        metadata = {"made_from": sources}
        warehouse.replace(
            self.table, df, clustered=self.row_by_row and is_clustered, notes=metadata
        )


def ensure_tables(
    warehouse: Warehouse, data_dir: str, tables: Iterable[RawTable | DerivedTable]
) -> None:
    """Create any missing tables concurrently. The tables must not depend on each other."""
    run_concurrently(
        warehouse.spark, lambda table: table.ensure(warehouse, data_dir), tables
    )


def get_or_build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *layers: Iterable[RawTable | DerivedTable],
) -> Warehouse:
    """Return the given warehouse as is, or build a new one with ``layers``, for read-only jobs."""
    warehouse = Warehouse(spark, warehouse_dir)
    for tables in () if warehouse_dir else layers:
        ensure_tables(warehouse, data_dir, tables)
    return warehouse
