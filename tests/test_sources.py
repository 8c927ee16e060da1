"""Test the source readers on synthetic input, some of it deliberately malformed."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import DataFrameReader

from fleetmart import Table
from fleetmart.layers.raw import RAW_HOSTS, RAW_METRICS
from fleetmart.sources.csv_files import read_feed
from fleetmart.sources.csv_lines import parse_valid_rows, validate_lines, read_lines
from fleetmart.sources.database import Database
from fleetmart.sources.log_export import (
    COLUMN_PATHS,
    LOG_QUARANTINE,
    ingest_log_lines,
    parse_log_lines,
)
from fleetmart.sources.monitor_history import ingest_monitor_history
from fleetmart.sources.schemas import HOST_FEED, METRIC_FEED, REQUEST_FEED
from fleetmart.sources.timeseries import timeseries_samples
from fleetmart.sources.unknown_feeds import ingest_inferred, read_inferred
from tests.support import at, frame, to_sorted_tuples

METRIC_HEADER = "hostid,itemid,clock_utc,value\n"


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text):
        path = tmp_path / "feed.csv"
        path.write_bytes(text.encode())
        return str(path)

    return write_csv


def make_log_export_df(spark, *lines):
    return frame(spark, "log_export", enumerate(lines))


def test_read_feed_preserves_text_and_precision(spark, csv_file):
    body = ' H1 ,"a,""b""\\",2026-03-08 02:30:00.000001,0.30000000000000004\r\n#2,"",,NaN\r\n'
    rows = to_sorted_tuples(
        read_feed(spark, csv_file("﻿" + METRIC_HEADER + body), METRIC_FEED)
    )
    assert rows[0] == (" H1 ", 'a,"b"\\', at("2026-03-08 02:30:00.000001"), 0.1 + 0.2)
    assert rows[1][:3] == ("#2", None, None) and math.isnan(rows[1][3])


def test_request_timestamps_are_normalized_to_utc(spark, csv_file):
    header = ",".join(REQUEST_FEED.schema.names)
    path = csv_file(
        f"{header}\na,2026-01-05T13:07:00Z,,,-,\nb,2026-01-05T15:07:00+02:00,,,1e3,\n"
    )
    df = read_feed(spark, path, REQUEST_FEED).select("timestamp_utc", "bytes")
    assert to_sorted_tuples(df) == [
        (at("2026-01-05 13:07"), "-"),
        (at("2026-01-05 13:07"), "1e3"),
    ]


def test_csv_is_splittable_unless_multiline(spark, csv_file, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    single_line_df = read_feed(
        spark, csv_file(METRIC_HEADER + '"H1",cpu,,1\n' * 99), METRIC_FEED
    )
    assert single_line_df.rdd.getNumPartitions() > 1 and single_line_df.count() == 99
    multiline_df = read_feed(
        spark, csv_file(METRIC_HEADER + '"H\n1",cpu,,1\n' * 99), METRIC_FEED
    )
    assert to_sorted_tuples(multiline_df) == [("H\n1", "cpu", None, 1.0)] * 99


def test_multiline_file_leaves_other_files_splittable(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    feed_dir = tmp_path / "zabbix_export.csv"
    feed_dir.mkdir()
    (feed_dir / "plain.csv").write_text(METRIC_HEADER + "H1,cpu,,1\n" * 99)
    (feed_dir / "odd [1].csv").write_text(METRIC_HEADER + '"H\n1",cpu,,1\n' * 99)
    df = read_feed(spark, str(feed_dir), METRIC_FEED)
    partition_counts_df = (
        df.selectExpr("hostid", "spark_partition_id()")
        .distinct()
        .groupBy("hostid")
        .count()
    )
    assert to_sorted_tuples(partition_counts_df) == [("H\n1", 1), ("H1", 6)]
    assert RAW_METRICS.land(warehouse, str(tmp_path))
    assert (
        to_sorted_tuples(warehouse.read(RAW_METRICS.table)) == to_sorted_tuples(df)
        and df.count() == 198
    )


def test_single_line_records_are_ingested_in_one_scan(warehouse, tmp_path, monkeypatch):
    (tmp_path / "zabbix_export.csv").write_text(METRIC_HEADER + '"H""1",cpu,,1\n')
    monkeypatch.delattr(DataFrameReader, "text")
    assert RAW_METRICS.land(warehouse, str(tmp_path))


def test_preserves_newline_in_last_string_column(warehouse, tmp_path):
    header = ",".join(HOST_FEED.schema.names)
    (tmp_path / "host_meta.csv").write_text(f'{header}\nH1,,,,"a\nH2,,,,b"\n')
    RAW_HOSTS.land(warehouse, str(tmp_path))
    assert to_sorted_tuples(warehouse.read(RAW_HOSTS.table)) == [
        ("H1", None, None, None, "a\nH2,,,,b")
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (METRIC_HEADER + "H1,cpu,2026-02-30 00:00:00,1\n", "unreadable clock_utc"),
        (METRIC_HEADER + "H1,cpu,,high\n", "MALFORMED"),
        (METRIC_HEADER + "H1,cpu,,1,extra\n", "MALFORMED"),
        ("itemid,hostid,clock_utc,value\ncpu,H1,,1\n", "header does not conform"),
    ],
)
def test_read_feed_raises_on_schema_mismatch(spark, csv_file, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_feed(spark, csv_file(text), METRIC_FEED).collect()


def test_schema_inference_selects_first_type_matching_all_values(warehouse, csv_file):
    columns = {
        "whole": ("integer", "+7", "-9223372036854775808"),
        "too.big": ("number", "7", "9223372036854775808"),
        "floats": ("number", "1e3", "-Infinity"),
        "times": ("timestamp", "2026-03-08 02:30:00", "2026-01-05T13:07:00.5Z"),
        "dash": ("text", "7", "-"),
        "suffix": ("text", "7", "7d"),
        "padded": ("text", "7", " 7"),
        "mixed": ("text", "7", "2026-01-05 13:07:00"),
        "blank": ("text", "", ""),
    }
    expected_types, first_row, second_row = zip(*columns.values())
    path = csv_file(
        "\n".join(",".join(row) for row in (columns, first_row, second_row))
    )
    assert to_sorted_tuples(ingest_inferred(warehouse, {"odd": path})) == [
        ("odd", position, name, type_name, 0 if name == "blank" else 2)
        for position, (name, type_name) in enumerate(
            zip(columns, expected_types), start=1
        )
    ]
    assert to_sorted_tuples(warehouse.read("inferred_odd"))[1][:4] == (
        7,
        7.0,
        1e3,
        at("2026-03-08 02:30"),
    )


def test_schema_inference_scans_all_rows(spark, csv_file):
    df = read_inferred(spark, csv_file("a,b,c\n" + "1,1,1\n" * 5000 + "1,1.5,n/a\n"))
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]


def test_schema_inference_supports_custom_delimiter(spark, csv_file):
    assert to_sorted_tuples(
        read_inferred(spark, csv_file("a;b\n1;x,y\n"), delimiter=";")
    ) == [(1, "x,y")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    feed_by_file = {"host_meta_1.csv": "host_meta", "notes.txt": ""}
    for name in feed_by_file:
        (tmp_path / name).write_text("".join(f"{n}\n\n" for n in range(1, 200, 2)))
    assert to_sorted_tuples(read_lines(spark, str(tmp_path)).drop("line_id")) == sorted(
        (feed, f"file:{tmp_path / name}", n, str(n) if n % 2 else "")
        for name, feed in feed_by_file.items()
        for n in range(1, 201)
    )


def test_validate_lines_classifies_valid_and_malformed_lines(spark):
    timestamp = "2026-01-05 13:07:00"
    expected = {
        f"H1,cpu,{timestamp},-1.5": "ok",
        f'"H,""1""\\","",{timestamp}.25,"7"': "ok",
        ",,,": "ok",
        '"' + 'x""' * 50_000 + '",,,': "ok",
        "": "bad_fields",
        f"H1,cpu,{timestamp}": "bad_fields",
        f'H1,"cpu,{timestamp},1': "bad_fields",
        f'H1, "cpu",{timestamp},1': "bad_fields",
        "hostid,itemid,clock_utc,value": "bad_time",
        f"H1,cpu,{timestamp} ,1": "bad_time",
        "H1,cpu,2026-01-05 23:59:60,1": "bad_time",
        f"H1,cpu,{timestamp},+1": "bad_number",
        f"H1,cpu,{timestamp},1.": "bad_number",
        f"H1,cpu,{timestamp},1\r": "bad_number",
    }
    lines = [
        (n, METRIC_FEED.name, "f", n, line)
        for n, line in enumerate(["head", *expected], 1)
    ]
    validated_df = validate_lines(frame(spark, "feed_lines", lines))
    assert (
        dict(to_sorted_tuples(validated_df.select("raw_line", "verdict"))) == expected
    )
    assert ('H,"1"\\', None, at(f"{timestamp}.25"), 7.0) in to_sorted_tuples(
        parse_valid_rows(validated_df, METRIC_FEED)
    )
    assert parse_valid_rows(validated_df, HOST_FEED).count() == 0


def test_ingests_valid_json_objects_and_quarantines_other_lines(spark, warehouse):
    valid_lines = ["{}", ' { "source" : 5 , "url" : { "original" : "\\u002fa" } } ']
    invalid_lines = [
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{},{}]",
        "{} x",
        '{"a":NaN}',
        '{"a":1.}',
        '{"a":',
    ]
    ingested_df = ingest_log_lines(
        warehouse, make_log_export_df(spark, *valid_lines, *invalid_lines)
    )
    assert to_sorted_tuples(ingested_df.select("line_id", "url")) == [
        (0, None),
        (1, "/a"),
    ]
    assert [
        line for _, line in to_sorted_tuples(warehouse.read(LOG_QUARANTINE))
    ] == invalid_lines


def test_preserves_json_number_literals(spark):
    statuses = {
        "200": 200,
        "-5": -5,
        "1e3": None,
        "12.70": None,
        "200.0": None,
        "1" * 30: None,
    }
    template = '{"u":"\\":1.0,","http":{"response":{"bytes": %s ,"status_code":%s}}}'
    parsed_df = parse_log_lines(
        make_log_export_df(spark, *(template % (n, n) for n in statuses))
    )
    assert dict(to_sorted_tuples(parsed_df.select("bytes", "status"))) == statuses


def test_parses_large_json_with_custom_column_mapping(spark):
    url = '/api/"' * 100_000
    line = json.dumps({"trace": [{"at": 1.5}] * 20_000, "path": url})
    parsed_df = parse_log_lines(
        make_log_export_df(spark, line), {**COLUMN_PATHS, "url": "path"}
    )
    assert to_sorted_tuples(parsed_df.select("url")) == [(url,)]


def test_timeseries_uses_first_label_and_deduplicates_blocks(spark):
    labels = [{"name": "node", "value": host} for host in ("first", "second")]
    block = (1, labels, [{"ts_ms": -1, "value": math.inf}, None])
    blocks_df = frame(spark, "timeseries_export", [block, block, (2, labels, [])])
    assert to_sorted_tuples(
        timeseries_samples(blocks_df, {"hostid": "node", "itemid": "__name__"})
    ) == [
        (1, 1, "first", None, at("1969-12-31 23:59:59.999"), None),
        (1, 2, "first", None, None, None),
    ]


@pytest.mark.parametrize("history", [[(1, 10, 5.0, 1999), (2, 70, -1.0, 0)], []])
def test_jdbc_partition_bounds_use_column_min_and_max(
    spark, warehouse, monkeypatch, history
):
    """Check the options passed to Spark's JDBC source, which is stubbed with temp views."""
    frame(spark, "monitor_history", history).createOrReplaceTempView("history")
    frame(spark, "monitor_items", [(1, "H1", "cpu_pct")]).createOrReplaceTempView(
        "items"
    )
    read_options = {}

    def fake_load(_reader, **options):
        assert (options["format"], options["url"], options["user"]) == (
            "jdbc",
            "jdbc:x",
            "reader",
        )
        read_options[options.get("dbtable")] = options
        return spark.sql(options.get("query") or f"SELECT * FROM {options['dbtable']}")

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    # The JDBC URL and user are dummy values.
    source = Database("jdbc:x", {"user": "reader"}, connections=4)
    ingested_df = ingest_monitor_history(
        spark, source, history_table="history", items_table="items"
    )

    partitioning = [
        read_options["history"].get(key)
        for key in ("partitionColumn", "lowerBound", "upperBound")
    ]
    assert partitioning == (["clock", "10", "70"] if history else [None] * 3)
    expected = [
        (1, "H1", "cpu_pct", at("1970-01-01 00:00:10.000001"), 5.0),
        (2, None, None, at("1970-01-01 00:01:10"), -1.0),
    ]
    assert to_sorted_tuples(ingested_df) == expected[: len(history)]
    assert (
        to_sorted_tuples(source.land(warehouse, "history", "clock", Table("ods_copy")))
        == history
    )
