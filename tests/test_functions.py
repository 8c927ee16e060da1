"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from fleetmart.functions import numbers, text, times
from tests.support import at, day, frame


def assert_function_outputs(spark, data_type, function, cases):
    df = frame(spark, f"x {data_type}", [(value,) for value in cases])
    actual = df.select(function(col("x"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize(
    ("zone", "winter", "summer_1988"),
    [
        ("+08:00", "2026-02-01 00:00", "1988-07-01 23:30"),
        ("Asia/Shanghai", "2026-02-01 00:00", "1988-07-02 00:30"),
        ("-03:30", "2026-01-31 12:30", "1988-07-01 12:00"),
        ("Europe/Berlin", "2026-01-31 17:00", "1988-07-01 17:30"),
    ],
)
def test_local_time_and_date_use_given_time_zone(spark, zone, winter, summer_1988):
    cases = {
        at("2026-01-31 16:00"): at(winter),
        at("1988-07-01 15:30"): at(summer_1988),
    }
    assert_function_outputs(
        spark,
        "timestamp_ntz",
        lambda x: times.local_time(x, zone),
        {**cases, None: None},
    )
    dates = {utc: local.date() for utc, local in cases.items()}
    assert_function_outputs(
        spark,
        "timestamp_ntz",
        lambda x: times.local_date(x, zone),
        {**dates, None: None},
    )


def test_local_date_rolls_over_exactly_at_midnight(spark):
    cases = {
        at("2026-01-31 15:59:59.999999"): day("2026-01-31"),
        at("1969-12-31 15:59:59.999999"): day("1969-12-31"),
        at("1969-12-31 16:00"): day("1970-01-01"),
    }
    assert_function_outputs(spark, "timestamp_ntz", times.local_date, cases)


def test_timestamps_in_session_dst_gap_are_preserved(spark):
    dst_gap_ts = at("2026-03-08 02:30:00.000001")
    cases = {
        dst_gap_ts: at("2026-03-08 02:00"),
        at("1969-12-31 23:59"): at("1969-12-31 23:00"),
    }
    cases[None] = None
    assert_function_outputs(
        spark, "timestamp_ntz", lambda x: times.floor_timestamp(x, times.HOUR), cases
    )
    assert_function_outputs(
        spark,
        "timestamp_ntz",
        times.as_instant,
        {dst_gap_ts: dst_gap_ts.replace(tzinfo=dt.UTC)},
    )


def test_parse_utc_applies_offsets_and_returns_null_for_invalid_input(spark):
    cases = {
        "2026-01-05T13:07:00Z": at("2026-01-05 13:07"),
        "2026-01-05 13:07:00.1234569": at("2026-01-05 13:07:00.123456"),
        "2026-01-01T02:00:00+05:30": at("2025-12-31 20:30"),
        "2026-01-01T02:00:00.5-00:30": at("2026-01-01 02:30:00.5"),
    }
    invalid_inputs = [
        "2026-02-30T00:00:00Z",
        "2026-01-05",
        "2026-01-05T13:07:00+25:00",
        "",
        None,
    ]
    assert_function_outputs(
        spark, "string", times.parse_utc, cases | dict.fromkeys(invalid_inputs)
    )


def test_byte_count_rounds_numbers_and_defaults_to_zero(spark):
    cases = {
        "512": 512,
        " 512 ": 512,
        "12.7": 13,
        "2.5": 3,
        "-2.5": -3,
        "1e3": 1000,
        "-1": -1,
    }
    cases |= {"9223372036854775807": 2**63 - 1, "-9223372036854775808.4": -(2**63)}
    zero_cases = [
        "-",
        "",
        None,
        "7kB",
        "4,096",
        "\t5",
        "5\n",
        "NaN",
        "9223372036854775807.5",
    ]
    zero_cases += ["0.49999999999999999999", "1e999999999", "1e-999999999", "１２"]
    assert_function_outputs(
        spark, "string", numbers.byte_count, cases | dict.fromkeys(zero_cases, 0)
    )


def test_round_to_two_decimals_uses_shortest_decimal_representation(spark):
    cases = {1.005: "1.01", 2.675: "2.68", -2.375: "-2.38", 9999.994: "9999.99"}
    expected = {value: Decimal(rounded) for value, rounded in cases.items()} | {
        None: None
    }
    assert_function_outputs(
        spark, "double", lambda x: numbers.round_to_two_decimals(x, 6), expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", [9999.995, -1e4, math.nan, math.inf])
def test_round_to_two_decimals_raises_on_overflow_or_non_finite(
    spark, configure, ansi, value
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        frame(spark, "x double", [(value,)]).select(
            numbers.round_to_two_decimals(col("x"), 6)
        ).collect()


def test_percentage_rounds_half_up(spark):
    cases = {
        (40, 61): 65.57,
        (40, 60): 66.67,
        (201, 20000): 1.01,
        (0, 5): 0.0,
        (0, 0): None,
    }
    assert_function_outputs(
        spark, "struct<a:long,b:long>", lambda x: numbers.percentage(x.a, x.b), cases
    )


def test_round_half_away_tolerates_floating_point_error(spark):
    cases = {1.0049999999999: 1.01, -1.0049999999999: -1.01, 1.00499: 1.0}
    assert_function_outputs(
        spark, "double", lambda x: numbers.round_half_away(x, 2), cases
    )


def test_masked_host_id(spark):
    cases = {
        "H01234": "H01***",
        "x7": "H7***",
        "": "H***",
        "a🧦éz": "H🧦é***",
        None: None,
    }
    assert_function_outputs(spark, "string", text.masked_host_id, cases)


def test_url_route(spark):
    cases = {
        "/api/shelf/7/31?x=1/2": "/api/shelf/{id}/{id}",
        "/api/v2/7/#8": "/api/v2/{id}/",
        "/api/7a/７": "/api/7a/７",
    }
    assert_function_outputs(spark, "string", text.url_route, cases)
