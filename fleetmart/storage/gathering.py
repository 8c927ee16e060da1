"""Shuffle and reduce by key, packing rows into Parquet blocks to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fleetmart.session import exceeds_one_task

TableStep = Callable[[pa.Table], pa.Table]

_BLOCK_COLUMN = "_block"
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "compression_level": 6,
    "write_statistics": False,
}
_BUFFER_BYTES = 16 * 1024**2
_TIME_TYPES = (TimestampNTZType, TimestampType)
_PLAIN_TYPES = (BooleanType, DateType, NumericType, StringType, *_TIME_TYPES)


def time_columns(schema: StructType) -> list[str]:
    """Return the timestamp columns, which should be written without dictionary encoding.

    Their cardinality is too high to benefit from a dictionary, which also stops the compressor from
    exploiting prefixes shared by adjacent values. Disabling it roughly halves their size.
    """
    return [field.name for field in schema if isinstance(field.dataType, _TIME_TYPES)]


def shuffle_by_key(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by low-cardinality keys, splitting skewed keys unless ``num_partitions`` is set.

    Spark's row-based shuffle format is three times the size of Parquet, so large tables of
    primitive columns are shuffled as Parquet blocks, each holding rows for a single key.
    """

    def repartition(df: DataFrame) -> DataFrame:
        return (
            df.repartition(num_partitions, *keys)
            if num_partitions
            else df.hint("rebalance", *keys)
        )

    all_primitive = all(
        isinstance(field.dataType, _PLAIN_TYPES) for field in rows.schema
    )
    if not (all_primitive and exceeds_one_task(rows)):
        return repartition(rows)
    return _unpack_blocks(repartition(_pack_blocks(rows, list(keys))), rows.schema)


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    combine: TableStep,
    finalize: TableStep,
    schema: StructType,
) -> DataFrame:
    """Aggregate each key's rows into rows of ``schema``, shuffling them as Parquet blocks.

    ``combine`` is a schema-preserving partial aggregation. It runs map-side and again while merging
    blocks, so a large group is never fully in memory. ``finalize`` receives the combined result.
    """

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, remaining_bytes = [], _BUFFER_BYTES
        for batch in batches:
            for block in batch[_BLOCK_COLUMN]:
                if remaining_bytes <= 0:
                    buffer = [combine(pa.concat_tables(buffer))]
                    remaining_bytes = _BUFFER_BYTES + buffer[0].nbytes
                file = pq.ParquetFile(pa.BufferReader(block.as_buffer()))
                buffer.append(file.read(use_threads=False))
                remaining_bytes -= buffer[-1].nbytes
        yield from finalize(combine(pa.concat_tables(buffer))).to_batches()

    blocks = _pack_blocks(rows, list(keys), combine)
    return blocks.groupBy(*keys).applyInArrow(merge_blocks, schema.toNullable())


def _pack_blocks(
    rows: DataFrame, keys: list[str], combine: TableStep | None = None
) -> DataFrame:
    dictionary_columns = [
        name for name in rows.columns if name not in time_columns(rows.schema)
    ]

    # Nested functions are pickled by value, so executors do not need this package installed.
    def encode_blocks(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        table = (combine(table) if combine else table).combine_chunks()
        indexed_keys = table.select(keys).append_column("_row", [np.arange(len(table))])
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "list")]
        )
        blocks = []
        for row_indices in groups["_row_list"]:
            sink = pa.BufferOutputStream()
            group = table.take(row_indices.values)
            pq.write_table(
                group, sink, use_dictionary=dictionary_columns, **_BLOCK_WRITE_OPTIONS
            )
            blocks.append(sink.getvalue().to_pybytes())
        return (
            groups.select(keys)
            .append_column(_BLOCK_COLUMN, pa.array(blocks, pa.binary()))
            .to_batches()
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield from encode_blocks(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from encode_blocks(buffer)

    schema = StructType([rows.schema[key] for key in keys]).add(
        _BLOCK_COLUMN, BinaryType()
    )
    return rows.mapInArrow(pack, schema.toNullable())


def _unpack_blocks(blocks: DataFrame, schema: StructType) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch[_BLOCK_COLUMN]:
                file = pq.ParquetFile(pa.BufferReader(block.as_buffer()))
                yield from file.iter_batches(10_000, use_threads=False)

    return blocks.mapInArrow(unpack, schema.toNullable())
