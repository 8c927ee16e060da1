"""Strict readers for the CSV feeds: UTF-8 files with a header and a declared schema."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fleetmart.functions.times import parse_utc
from fleetmart.operators.joins import union_by_name
from fleetmart.sources.schemas import Feed


def feed_path(source_dir: str, feed: Feed) -> str:
    """Return a feed's source path, ``<feed>.csv``, which may be a file or a directory."""
    return f"{source_dir}/{feed.name}.csv"


def read_csv(
    spark: SparkSession,
    path: str,
    multiline: bool | None,
    schema: StructType | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read standard CSV in FAILFAST mode.

    Multiline reads are not splittable, so they are only used for files with line breaks in quoted
    fields. If set, ``multiline`` applies to all files; otherwise multiline files are detected by
    scanning for unclosed quotes.
    """

    def read_files(paths: list[str], is_multiline: bool) -> DataFrame:
        reader = spark.read.options(
            header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
        return reader.csv(paths, schema, sep=delimiter, multiLine=is_multiline)

    multiline_by_file = (
        _detect_multiline_files(spark, path) if multiline is None else {}
    )
    if not any(multiline_by_file.values()):
        return read_files([path], bool(multiline))
    return union_by_name(
        read_files(
            [
                file
                for file in multiline_by_file
                if multiline_by_file[file] == is_multiline
            ],
            is_multiline,
        )
        for is_multiline in sorted(set(multiline_by_file.values()))
    )


def store_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    write_fn: Callable[[DataFrame], None],
    multiline: bool | None = None,
) -> None:
    """Pass a feed to ``write_fn``, which must write every column, using one scan if possible.

    In single-line mode, a record with a line break has missing fields and fails the read, unless
    the break is in a final string column. Feeds without one only run multiline detection on failure.
    """
    if multiline is None and feed.schema[-1].dataType != StringType():
        try:
            return write_fn(read_feed(spark, path, feed, multiline=False))
        except (Py4JJavaError, PySparkException):
            if not any(_detect_multiline_files(spark, path).values()):
                raise
    return write_fn(read_feed(spark, path, feed, multiline))


def read_feed(
    spark: SparkSession, path: str, feed: Feed, multiline: bool | None = None
) -> DataFrame:
    """Read a feed's files unchanged, except that empty strings become null.

    A header or type mismatch fails the read, which prevents silent data loss.
    See ``read_csv`` for ``multiline``.
    """
    read_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name == feed.time_column
                else field
            )
            for field in feed.schema
        ]
    )
    df = read_csv(spark, path, multiline, read_schema)
    if feed.time_column is None:
        return df
    raw_time = col(feed.time_column)
    parse_error = raise_error(concat(lit(f"unreadable {feed.time_column}: "), raw_time))
    parsed_time = when(raw_time.isNotNull(), coalesce(parse_utc(raw_time), parse_error))
    return df.withColumn(feed.time_column, parsed_time)


def _detect_multiline_files(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each file's glob-escaped path to whether any of its lines ends inside quotes."""
    line = col("value")
    num_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    files = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(bool_or(num_quotes % 2 == 1))
    )
    return {
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)): is_multiline
        for uri, is_multiline in files.collect()
    }
