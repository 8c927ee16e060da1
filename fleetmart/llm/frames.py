"""Shared DataFrame helpers for building keys, materializing steps and adding result columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetmart.llm.texts import chunk_slices
from fleetmart.operators.joins import lookup
from fleetmart.session import materialize

DOC_KEY_COLS = ["doc_id", "variant"]

_STEP_SETTINGS = {
    # A materialized step's shuffle files are never reused, so a job only needs enough disk for
    # its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process 1 MB at a time, and each batch is buffered several times before reaching them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build an (id, text hash) key that distinguishes documents with null or duplicate ids."""
    return {"doc_id": col(id_col).cast("long"), "variant": xxhash64(text_col)}


def sanitize_text(text_col: str) -> Column:
    """Cast a column to a string named ``text``, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(col(text_col).cast("string")).alias("text")


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``DOC_KEY_COLS`` and the sanitized ``text`` column."""
    key = document_key(id_col, text_col)
    return docs.select(
        *(column.alias(name) for name, column in key.items()), sanitize_text(text_col)
    )


def wrap_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct, alongside ``doc_id`` and ``text``.

    This prevents columns added later from overwriting the originals.
    """
    doc_id = col(id_col).cast("long")
    text = col(text_col)
    return docs.select(
        struct("*").alias("row"), doc_id.alias("doc_id"), text.alias("text")
    )


def digest(*columns: Column | str) -> Column:
    """Return a non-null 128-bit fingerprint of the given columns."""
    return array(*(xxhash64(lit(seed), *columns) for seed in (0, 1)))


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of a column, or 0 if it has no non-null values."""
    return df.agg(F.sum(column)).first()[0] or 0


def stored(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and read it back."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _STEP_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(df)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def attach(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``results`` onto ``df``, with nulls for unmatched rows.

    ``join_keys`` maps each key column of ``results`` to an expression over ``df``. Result columns
    replace existing columns of the same name.
    """
    temp_names = {name: temp_column_name() for name in join_keys}
    value_cols = [name for name in results.columns if name not in join_keys]
    keyed = df.withColumns(
        {temp_names[name]: column for name, column in join_keys.items()}
    ).drop(*value_cols)
    joined = lookup(
        keyed, results.withColumnsRenamed(temp_names), list(temp_names.values())
    )
    return joined.drop(*temp_names.values())


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to each chunk of texts."""
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_in_chunks(*inputs: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for chunk in chunk_slices(inputs[0]):
            outputs = compute(*(column[chunk] for column in inputs))
            arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip(outputs, fields)
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(parts)

    # The UDF is deterministic, but is marked otherwise so a later filter cannot evaluate it twice.
    compute_udf = arrow_udf(compute_in_chunks, output_schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, compute_udf(text, *extra_cols))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )
