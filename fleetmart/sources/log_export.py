"""Ingestion of a log collector's JSON lines into the request feed schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from fleetmart.functions.times import parse_utc
from fleetmart.jobs import job
from fleetmart.session import materialize
from fleetmart.sources.exports import insert_new_rows
from fleetmart.sources.inputs import read_input
from fleetmart.sources.schemas import REQUEST_FEED
from fleetmart.storage.layouts import by_local_day
from fleetmart.storage.warehouse import Table, Warehouse

COLLECTOR_REQUESTS = by_local_day("ods_collector_log", "timestamp_utc")
LOG_QUARANTINE = Table("quarantine_log_lines")

# The JSON path of each request feed column, with dots separating nested fields.
COLUMN_PATHS = {
    "remote_addr": "source.ip",
    "timestamp_utc": "@timestamp",
    "method": "http.request.method",
    "url": "url.original",
    "bytes": "http.response.bytes",
    "status": "http.response.status_code",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_KEY = "_end_of_line"

# Match a JSON number that the parser would reformat, such as 1e3 or 12.70, and the text before it.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
)
_LOSSY_NUMBER_PREFIX_PATTERN = (
    rf'(?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+'
)


def parse_log_lines(
    lines: DataFrame, column_paths: Mapping[str, str] = COLUMN_PATHS
) -> DataFrame:
    """Parse ``raw_line``, adding the request feed's columns and a ``readable`` flag.

    A line is readable if it is exactly one JSON object. Missing keys, invalid timestamps and
    non-integer statuses become null.
    """
    types_by_path = {
        column_paths[name]: VariantType() if name == "status" else StringType()
        for name in REQUEST_FEED.schema.names
    }
    line = col("raw_line")
    document = from_json(_quote_lossy_numbers(line), _nested_schema(types_by_path))
    parsed = lines.withColumn("_document", when(_is_single_json_object(line), document))
    values = {
        name: reduce(Column.getField, column_paths[name].split("."), col("_document"))
        for name in REQUEST_FEED.schema.names
    }
    values["timestamp_utc"] = parse_utc(values["timestamp_utc"], separators="T")
    values["status"] = _parse_bigint(values["status"])
    values["readable"] = col("_document").isNotNull()
    return parsed.select(
        *lines.columns, *(value.alias(name) for name, value in values.items())
    )


def ingest_log_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    column_paths: Mapping[str, str] = COLUMN_PATHS,
) -> DataFrame:
    """Insert valid lines into the raw table and quarantine malformed ones, parsing only once.

    Lines already stored with the same ID and content are skipped.
    """
    is_valid = col("readable")
    parsed = parse_log_lines(lines, column_paths)
    parsed = materialize(
        parsed.withColumn("raw_line", when(~is_valid, col("raw_line")))
    )
    malformed_lines = parsed.filter(~is_valid).select(lines.columns)
    insert_new_rows(warehouse, LOG_QUARANTINE, malformed_lines, malformed_lines.columns)
    requests = parsed.filter(is_valid).drop("raw_line", "readable")
    return insert_new_rows(warehouse, COLLECTOR_REQUESTS, requests, requests.columns)


@job
def ingest_log_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a log collector's export into its raw table, in UTC, and quarantine malformed lines."""
    lines = read_input(spark, data_dir, "log_export")
    return ingest_log_lines(Warehouse(spark, warehouse_dir), lines)


def _is_single_json_object(line: Column) -> Column:
    """Check whether a line is exactly one well-formed JSON object.

    Parsing the fields is not enough: Spark ignores text after the first value and recovers from
    syntax errors inside the objects it extracts. Instead, the line is wrapped in an array and
    followed by a sentinel, which parses as the second element only if the line is well-formed.
    """
    sentinel = xxhash64(line).cast("string")
    json_array = concat(lit("["), line, lit(f',{{"{_END_KEY}":"'), sentinel, lit('"}]'))
    elements = from_json(json_array, f"array<struct<{_END_KEY}:string>>", _STRICT_JSON)
    return line.rlike(r"\A\s*\{") & get(elements, 1)[_END_KEY].eqNullSafe(sentinel)


def _quote_lossy_numbers(line: Column) -> Column:
    """Quote numbers that the JSON parser would otherwise reformat. Most lines have none."""
    quoted = regexp_replace(
        line, rf"\G({_LOSSY_NUMBER_PREFIX_PATTERN})({_LOSSY_NUMBER_PATTERN})", '$1"$2"'
    )
    return when(line.rlike(rf":\s*+{_LOSSY_NUMBER_PATTERN}"), quoted).otherwise(line)


def _nested_schema(types_by_path: Mapping[str, DataType]) -> StructType:
    schema = StructType()
    for path, data_type in types_by_path.items():
        *parents, leaf = path.split(".")
        struct = schema
        for key in parents:
            if key not in struct.names:
                struct.add(key, StructType())
            struct = struct[key].dataType
        struct.add(leaf, data_type)
    return schema


def _parse_bigint(value: Column) -> Column:
    """Cast a JSON integer or a string of digits to bigint; return null for anything else."""
    is_integer = to_json(value).rlike(r'\A(?:-?\d+|"\d+")\z')
    return when(is_integer, value.try_cast("string").try_cast("bigint"))
