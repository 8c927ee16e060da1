"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections.abc import Iterable
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmart.sources.schemas import SCHEMAS


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is an input table name or a DDL string."""
    spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def add_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    folder = Path(data_dir, f"{table_name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{len(os.listdir(folder))}.parquet"
    # Streams ignore dotfiles, so write to one and rename it to avoid exposing a partial file.
    pq.write_table(make_arrow_table(table_name, rows), folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)


class WriteFailure(OSError):
    """Simulated write error raised by ``inject_write_failure``."""


def inject_write_failure(table_name: str, after: int = 0) -> AbstractContextManager:
    """Allow ``after`` writes to a table, then fail later ones once their data files are written."""
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count()

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if table_name in Path(path).parts and next(write_counter) >= after:
            raise WriteFailure(table_name)

    return mock.patch.object(DataFrameWriter, "parquet", write_then_fail)


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted ascending with nulls first."""
    return sorted(_rows(df.toArrow()), key=_order)


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the mtime of every file under ``folder``, for asserting that nothing was modified."""
    files = filter(Path.is_file, Path(folder).rglob("*"))
    return {str(file): file.stat().st_mtime_ns for file in files}


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    actual_table, expected_table = _sort_rows(actual_table), _sort_rows(expected_table)
    for name in actual_table.column_names:
        if (
            actual_table[name]
            .cast(expected_table[name].type)
            .equals(expected_table[name])
        ):
            continue
        pairs = zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
        for i, (left, right) in enumerate(pairs):
            assert _is_close(left, right), [
                _rows(table.slice(i, 1)) for table in (actual_table, expected_table)
            ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder the rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _order(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right
