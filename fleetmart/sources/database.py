"""Parallel reads of a relational database through JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetmart.storage.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options``, such as credentials, are passed to the JDBC source.

    ``connections`` caps the concurrent connections per read, which limits the database load.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32
    fetch_size: int = 10_000

    def read(self, spark: SparkSession, table: str, split_column: str) -> DataFrame:
        """Read each row of a table once, range-partitioned on an integer or timestamp column.

        The column's min and max are queried first. They only set the partition stride: the first
        and last partitions are open-ended, and the first includes rows where the column is null.
        """
        bounds_query = (
            f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}"
        )
        lower_bound, upper_bound = self._load(spark, query=bounds_query).first()
        if lower_bound is None:
            return self._load(spark, dbtable=table)
        return self._load(
            spark,
            dbtable=table,
            partitionColumn=split_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(self.connections),
        )

    def land(
        self, warehouse: Warehouse, table: str, split_column: str, target: Table
    ) -> DataFrame:
        """Overwrite ``target`` with an unchanged copy of a database table and return it."""
        return warehouse.publish(
            target, self.read(warehouse.spark, table, split_column)
        )

    def _load(self, spark: SparkSession, **options: str) -> DataFrame:
        settings = {
            "fetchsize": str(self.fetch_size),
            **self.options,
            "url": self.url,
            **options,
        }
        return spark.read.load(format="jdbc", **settings)
