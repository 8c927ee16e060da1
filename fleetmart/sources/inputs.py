"""Readers for Parquet input tables, each a ``<table>.parquet`` file or directory.

For batch jobs the data directory may also be a warehouse, whose raw tables supply the four feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.schemas import FEEDS, SCHEMAS
from fleetmart.storage.files import Folder
from fleetmart.storage.warehouse import Warehouse

BATCH_BYTES = 64 * 1024**3


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def find_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve an input's path for batch reads, preferring the feed's raw table if it exists."""
    warehouse = Warehouse(spark, data_dir)
    for feed in FEEDS:
        if feed.name == name and warehouse.exists(feed.raw_table):
            return warehouse.data_path(feed.raw_table)
    return input_path(data_dir, name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(find_input(spark, data_dir, name))
        .select(schema.names)
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream, limiting each micro-batch to ``batch_bytes``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    if Folder(spark, data_dir).is_file(f"{name}.parquet"):
        # The file stream source treats a plain path as a directory, so use a glob for a single file.
        name = f"{{{name}}}"
    return reader.parquet(input_path(data_dir, name))
