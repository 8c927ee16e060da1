"""Strict validation of raw CSV lines.

Spark's CSV parser repairs malformed quotes and accepts many timestamp and number formats.
Quarantined lines need a rejection reason, so lines are validated with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from fleetmart.functions.times import CLOCK_PATTERN, DATE_PATTERN
from fleetmart.operators.sequences import running_total
from fleetmart.sources.schemas import FEEDS, SCHEMAS, Feed

OK = "ok"
BAD_FIELDS = "bad_fields"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"

# A field is either quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERNS = {"long": r"-?\d+", "double": r"-?\d+(?:\.\d+)?"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as numbered lines, taking the feed from the file name, e.g. ``host_meta_07.csv``.

    ``file_name`` is the full path, since files in different directories often share a name.
    Large files are read and numbered in parallel.
    """
    feed_names = "|".join(feed.name for feed in FEEDS)
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        regexp_extract("_metadata.file_name", rf"\A(?:{feed_names})", 0).alias("feed"),
        col("_metadata.file_path").alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").alias("raw_line"),
        lit(1).alias("one"),
    )
    numbered_lines = running_total(lines, ["file_name"], "place", "one", "line_no")
    return numbered_lines.select(SCHEMAS["feed_lines"].names)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add ``fields`` and ``verdict`` columns to the rest.

    ``lines`` must have ``feed``, ``line_no`` and ``raw_line``. The verdict is the first match among
    ``bad_fields`` (unknown feed, stray quote or wrong field count), ``bad_time``, ``bad_number``
    and ``ok``. Empty fields become null and are valid.
    """
    line = col("raw_line")
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1),
    )
    num_fields = size("fields")
    verdicts = [
        when(
            (col("feed") == feed.name) & (num_fields == len(feed.schema)),
            _validate_fields(feed),
        )
        for feed in FEEDS
    ]
    return (
        lines.filter(col("line_no") > 1)
        .withColumn("fields", transform(fields, _unquote))
        .withColumn("verdict", coalesce(*verdicts, lit(BAD_FIELDS)))
    )


def parse_valid_rows(validated_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's valid lines into rows with the feed's schema."""
    return validated_lines.filter(
        (col("feed") == feed.name) & (col("verdict") == OK)
    ).select(
        *(
            get("fields", index).cast(field.dataType).alias(field.name)
            for index, field in enumerate(feed.schema)
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _validate_fields(feed: Feed) -> Column:
    separator, zone = ("T", "Z") if feed.iso_times else (" ", "")
    time_pattern = f"{DATE_PATTERN}{separator}{CLOCK_PATTERN}{zone}"
    time_checks, number_checks = [], []
    for index, field in enumerate(feed.schema):
        text = get("fields", index)
        type_name = field.dataType.typeName()
        if field.name == feed.time_column:
            time_checks.append(
                when(_is_malformed(text, time_pattern, type_name), BAD_TIME)
            )
        elif type_name in _NUMBER_PATTERNS:
            number_checks.append(
                when(
                    _is_malformed(text, _NUMBER_PATTERNS[type_name], type_name),
                    BAD_NUMBER,
                )
            )
    return coalesce(*time_checks, *number_checks, lit(OK))


def _is_malformed(text: Column, pattern: str, type_name: str) -> Column:
    is_valid = text.rlike(rf"\A{pattern}\z") & text.try_cast(type_name).isNotNull()
    return text.isNotNull() & ~is_valid
