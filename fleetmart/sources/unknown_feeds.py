"""Schema inference for CSV files without a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from fleetmart.functions.numbers import NUMBER_PATTERN
from fleetmart.functions.times import parse_utc
from fleetmart.operators.joins import union_by_name
from fleetmart.session import run_concurrently
from fleetmart.sources.csv_files import read_csv
from fleetmart.storage.warehouse import Table, Warehouse

# One bit flag per value format, so a column's formats can be aggregated with bitwise OR.
_INTEGER, _NUMBER, _TIMESTAMP, _TEXT = 1, 2, 4, 8
_KIND_BY_TYPE = {
    "long": "integer",
    "double": "number",
    "timestamp_ntz": "timestamp",
    "string": "text",
}
_SAMPLE_ROWS = 100


def read_inferred(
    spark: SparkSession, path: str, delimiter: str = ",", multiline: bool | None = None
) -> DataFrame:
    """Read CSV files of unknown schema, casting each column to the first type that fits all values.

    The candidates are bigint, double, UTC ``timestamp_ntz`` and string. Spark's built-in inference
    is more lenient (it parses ``7d`` as a number) and depends on the session time zone.
    """
    raw_df = read_csv(spark, path, multiline, delimiter=delimiter)
    df = _rename_by_position(raw_df)
    # A single unparseable value makes a column a string, so sampling the first rows excludes most
    # columns from the full scan. The remaining columns are inferred from all of their values.
    formats = _detect_column_formats(df.limit(_SAMPLE_ROWS), df.columns)
    formats |= _detect_column_formats(
        df, [name for name in formats if not formats[name] & _TEXT]
    )
    typed_columns = [
        _cast_to_inferred_type(col(name), formats[name]) for name in df.columns
    ]
    return df.select(typed_columns).toDF(*raw_df.columns)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the position, name, kind and non-null count of each column in an inferred table."""
    renamed_df = _rename_by_position(df)
    column_stats = [
        struct(
            lit(position).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(_KIND_BY_TYPE[field.dataType.typeName()]).alias("kind"),
            count(name).alias("filled_cnt"),
        )
        for position, (field, name) in enumerate(
            zip(df.schema, renamed_df.columns), start=1
        )
    ]
    return renamed_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def ingest_inferred(warehouse: Warehouse, paths: Mapping[str, str]) -> DataFrame:
    """Write each feed to ``inferred_<feed>`` with inferred types and return its column profile."""

    def ingest_feed(feed: str) -> DataFrame:
        df = read_inferred(warehouse.spark, paths[feed])
        published_df = warehouse.publish(Table(f"inferred_{feed}"), df)
        return describe_columns(published_df).select(lit(feed).alias("feed"), "*")

    return union_by_name(run_concurrently(warehouse.spark, ingest_feed, paths))


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, since headers may contain dots and other special characters."""
    return df.toDF(*(f"field_{index}" for index in range(len(df.columns))))


def _detect_column_formats(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    format_masks = [
        coalesce(bit_or(_detect_format(col(name))), lit(0)).alias(name)
        for name in columns
    ]
    return df.agg(*format_masks).first().asDict() if columns else {}


def _detect_format(text: Column) -> Column:
    return (
        when(
            text.rlike(r"\A[+-]?\d+\z") & text.try_cast("bigint").isNotNull(), _INTEGER
        )
        .when(
            text.rlike(rf"\A(?:{NUMBER_PATTERN}|(?i:nan|[+-]?inf(?:inity)?))\z"),
            _NUMBER,
        )
        .when(parse_utc(text).isNotNull(), _TIMESTAMP)
        .when(text.isNotNull(), _TEXT)
    )


def _cast_to_inferred_type(text: Column, format_mask: int) -> Column:
    if format_mask == _INTEGER:
        return text.cast("bigint")
    if format_mask in (_NUMBER, _NUMBER | _INTEGER):
        return text.cast("double")
    return parse_utc(text) if format_mask == _TIMESTAMP else text
