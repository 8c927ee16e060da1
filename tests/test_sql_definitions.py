"""Test that every job with an SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmart.jobs import get_all_jobs, sql_definition, sql_files
from tests.support import assert_tables_equal, run_sql, get_sample_dir

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]

# Metric jobs that filter out or retain non-finite values such as NaN, which fail the detail layer.
NON_FINITE_TOLERANT_JOBS = [
    "alert_metric_context",
    "clean_ods_zabbix_metric",
    "drop_outliers",
    "feed_quality_profile",
    "governed_metric_daily",
    "governed_warehouse_build",
    "host_daily_health",
    "metric_collection_gaps",
    "metric_hourly_resample",
    "multi_source_metric_daily",
    "stream_host_latest_state",
    "stream_metric_dedup",
]

CASES = [
    *(("awkward", name) for name in JOBS_WITH_SQL),
    *(("non_finite", name) for name in NON_FINITE_TOLERANT_JOBS),
    *(("sample", name) for name in JOBS_WITH_SQL),
    *(("empty", name) for name in JOBS_WITH_SQL),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, non_finite_dir, empty_dir):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    dataset_dirs = {
        "awkward": awkward_dir,
        "non_finite": non_finite_dir,
        "sample": get_sample_dir("sf0.001"),
        "empty": empty_dir,
    }

    def assert_job_matches_sql(dataset, job_name):
        expected = run_sql(dataset_dirs[dataset], sql_definition(job_name))
        assert (
            expected.num_rows or dataset != "awkward"
        ), "the awkward tables miss this job"
        assert_tables_equal(JOBS[job_name](spark, dataset_dirs[dataset]), expected)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(assert_job_matches_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL))
def test_jobs_without_sql_accept_empty_tables(spark, empty_dir, name):
    # The forecast always returns one row for each hour of the week.
    expected_count = 168 if name == "api_traffic_forecast" else 0
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_count
