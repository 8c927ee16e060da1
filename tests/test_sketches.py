"""Test that sketches stay within their error bounds, including on high-cardinality inputs."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from fleetmart.analytics import sketches
from fleetmart.jobs import sql_definition
from fleetmart.sources.inputs import input_path, read_input
from tests.support import add_parquet_file, assert_tables_equal, run_sql, get_sample_dir


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write inputs whose distinct hosts, clients, URLs and values far exceed sketch capacity."""
    input_dir = str(tmp_path_factory.mktemp("large"))
    ts_expr = "timestamp_ntz'2026-01-30' + make_dt_interval(0, 0, 0, id)"
    # Three URLs fall just above, at and just below the heavy-hitter thresholds.
    url_expr = "CASE WHEN id % 1000 < 11 THEN 'a' WHEN id % 1000 < 21 THEN 'b' "
    url_expr += "WHEN id % 1000 < 29 THEN 'c' ELSE string(id) END"
    exprs_by_table = {
        "nginx_access": f"string(id % 90001) remote_addr; {ts_expr} timestamp_utc; {url_expr} url; "
        "if(id % 3 = 0, 500L, 200L) status",
        "alert_tickets": f"string(id) ticket_id; {ts_expr} created_at_utc; string(id % 90001) host_id",
        "zabbix_export": f"'H1' hostid; 'cpu' itemid; {ts_expr} clock_utc; exp(9 * sin(id)) value",
    }
    for name, exprs in exprs_by_table.items():
        spark.range(300_000).selectExpr(exprs.split(";")).write.parquet(
            input_path(input_dir, name)
        )
    add_parquet_file(input_dir, "host_meta", [])
    return input_dir


@pytest.fixture(params=["non_finite_dir", "large_dir", "sample"])
def data_dir(request):
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    return request.getfixturevalue(request.param)


def index_by_key(table, key_width):
    return {
        tuple(row.values())[:key_width]: tuple(row.values())[key_width:]
        for row in table.to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "definition", "key_width"),
    [
        (sketches.approx_affected_hosts, "exact_affected_hosts", 4),
        (sketches.approx_distinct_clients, "exact_distinct_clients", 2),
    ],
)
def test_distinct_counts_are_within_error_bounds(
    spark, data_dir, job, definition, key_width
):
    approx = index_by_key(job(spark, data_dir).toArrow(), key_width)
    exact = index_by_key(run_sql(data_dir, sql_definition(definition)), key_width)
    assert approx.keys() == exact.keys()
    for key, estimates in approx.items():
        assert estimates == pytest.approx(exact[key], rel=0.05)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    original_df = read_input(spark, large_dir, "nginx_access")
    duplicated_df = original_df.union(original_df).repartition(5)
    assert_tables_equal(
        *(
            sketches.estimate_rolling_clients(df).drop("req_cnt")
            for df in (original_df, duplicated_df)
        )
    )


def test_percentiles_are_within_rank_error_bounds(spark, data_dir):
    approx = index_by_key(
        sketches.approx_metric_percentiles(spark, data_dir).toArrow(), 3
    )
    exact = index_by_key(run_sql(data_dir, sql_definition("sorted_monthly_values")), 3)
    assert approx.keys() == exact.keys()
    for key, (count, *estimates) in approx.items():
        (values,) = exact[key]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert bisect_left(values, estimate) / count <= quantile + 0.01
            assert bisect_right(values, estimate) / count >= quantile - 0.01


def test_heavy_hitter_urls_are_within_error_bounds(spark, data_dir):
    approx = index_by_key(sketches.approx_heavy_urls(spark, data_dir).toArrow(), 2)
    exact = index_by_key(run_sql(data_dir, sql_definition("exact_url_counts")), 2)
    heavy_hitters = {
        key for key, (count, total) in exact.items() if count * 100 >= total
    }
    assert heavy_hitters and heavy_hitters <= approx.keys()
    for key, (estimate, month_total) in approx.items():
        count, total = exact[key]
        assert month_total == total and count >= 0.009 * total
        assert abs(estimate - count) <= 0.001 * total
