"""Detect API availability drops and rank anomalous hosts, metrics and alerts as root causes.

Each candidate is scored by its distance from its own baseline, in standard deviations, during the
drop and the preceding hour. A host that is always noisy or busy is therefore not flagged. The
scores help prioritise triage; they show temporal correlation, not causation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    timestamp_add,
    when,
)

from fleetmart.facts import (
    filter_api_requests,
    filter_finite_samples,
    compute_hourly_means,
    aggregate_by_local_hour,
    filter_valid_tickets,
    request_count_aggs,
    with_datacenter,
)
from fleetmart.functions.numbers import round_for_comparison
from fleetmart.functions.times import HOUR, hours_between
from fleetmart.jobs import job
from fleetmart.layers.marts import request_availability
from fleetmart.operators.joins import lookup, union_by_name
from fleetmart.operators.runs import merge_spans
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_inputs
from fleetmart.vocabulary import PERCENT_METRICS

# An hour is part of a drop if it meets all three thresholds: error count, error rate above the
# baseline, and standard deviations above the expected count.
_MIN_ERRORS = 3
_MIN_EXTRA_RATE = 0.02
_MIN_DEVIATIONS = 4
# Minimum hours outside drop windows to establish a baseline; minimum score to report a candidate.
_MIN_CALM_HOURS, _MIN_SCORE = 12, 2
# Metrics are heavy-tailed, so z-scores are modelled as Student's t with these degrees of freedom.
_TAIL_DEGREES_OF_FREEDOM = 8


def detect_availability_drops(hourly: DataFrame) -> DataFrame:
    """Find consecutive local hours with anomalously many errors, given hourly request counts."""
    requests = col("req_cnt")
    errors = col("err5xx_cnt")
    base_rate = col("usual_rate")
    excess_errors = errors - requests * base_rate
    anomalies = (
        hourly.withColumn("usual_rate", hourly.agg(avg(errors / requests)).scalar())
        .filter(errors >= _MIN_ERRORS)
        .filter(excess_errors >= _MIN_EXTRA_RATE * requests)
        .filter(
            excess_errors
            >= _MIN_DEVIATIONS * sqrt(requests * base_rate * (1 - base_rate))
        )
        .withColumns(
            {"drop_start": col("ts_hour"), "drop_end": col("ts_hour") + lit(HOUR)}
        )
    )
    count_cols = ["req_cnt", "err5xx_cnt"]
    drops = merge_spans(
        anomalies, [], "drop_start", "drop_end", shortest=HOUR, summed=count_cols
    )
    return drops.select("*", request_availability())


def rank_root_causes(
    requests: DataFrame,
    samples: DataFrame,
    tickets: DataFrame,
    hosts: DataFrame,
    n: int = 5,
) -> DataFrame:
    """Return the top ``n`` candidates per drop and kind, or one row of nulls for a drop with none.

    An ``alert`` candidate is an alert type in a datacenter, and a ``metric`` candidate is one
    series on a host; ``signal`` holds the alert type or metric name. A ``host`` candidate combines
    the scores of the host's ticket count (reported in ``observed`` and ``expected``), its most
    anomalous metric, and the highest-scoring alert storm in its datacenter.
    """
    traffic = aggregate_by_local_hour(
        filter_api_requests(requests), "timestamp_utc", [], *request_count_aggs()
    )
    hourly = materialize(traffic)
    drops = materialize(detect_availability_drops(hourly))
    drop_windows = _drop_window_hours(drops)
    total_hours = hourly.agg(
        hours_between(F.min("ts_hour"), F.max("ts_hour")) + 1
    ).scalar()

    alerts = filter_valid_tickets(tickets).select(
        "ticket_id", "host_id", "created_at_utc", col("alert_type").alias("signal")
    )
    alerts = with_datacenter(alerts.distinct(), hosts)
    storm_scores = _score_ticket_bursts(
        alerts, ["datacenter", "signal"], drop_windows, total_hours
    )
    metric_scores = materialize(_score_metric_anomalies(samples, drop_windows))
    host_scores = _score_host_anomalies(
        _score_ticket_bursts(alerts, ["host_id"], drop_windows, total_hours),
        metric_scores,
    )
    scores_by_kind = {
        "host": _with_datacenter_score(
            with_datacenter(host_scores, hosts), storm_scores
        ),
        "metric": with_datacenter(metric_scores, hosts),
        "alert": storm_scores,
    }
    candidates = union_by_name(
        df.withColumn("suspect_kind", lit(kind)) for kind, df in scores_by_kind.items()
    )
    return drops.join(_top_candidates(candidates, n), "drop_start", "left")


@job
def incident_root_cause(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Rank hosts, metrics and alerts as root cause candidates for each API availability drop."""
    tables = ("nginx_access", "zabbix_export", "alert_tickets", "host_meta")
    return rank_root_causes(*read_inputs(spark, data_dir, *tables), n)


def _drop_window_hours(drops: DataFrame) -> DataFrame:
    """Explode each drop into one row per hour, including the preceding hour.

    Drops are never adjacent, so each hour belongs to at most one drop.
    """
    duration = hours_between(col("drop_start"), col("drop_end"))
    exploded = drops.withColumn("step", explode(sequence(lit(-1), duration - 1)))
    hour = timestamp_add("HOUR", "step", "drop_start")
    return exploded.select(
        "drop_start", hour.alias("ts_hour"), (duration + 1).alias("watched_hours")
    )


def _score_ticket_bursts(
    alerts: DataFrame, keys: Sequence[str], drop_windows: DataFrame, total_hours: Column
) -> DataFrame:
    """Score each key's ticket count in a drop window against its baseline for that duration."""
    hourly = aggregate_by_local_hour(
        alerts, "created_at_utc", keys, count("*").alias("tickets")
    )
    totals = hourly.groupBy(*keys).agg(F.sum("tickets").alias("all_tickets"))
    window_counts = (
        lookup(hourly, drop_windows, ["ts_hour"], "inner")
        .groupBy("drop_start", "watched_hours", *keys)
        .agg(F.sum("tickets").cast("double").alias("observed"))
    )
    observed = col("observed")
    expected = col("expected")
    # The square root of the Poisson deviance approximates a z-score even for a count of one.
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    return (
        lookup(window_counts, totals, keys)
        .withColumn("expected", col("all_tickets") * col("watched_hours") / total_hours)
        .filter(observed > expected)
        .withColumn("score", sqrt(F.abs(deviance)))
        .filter(col("score") >= _MIN_SCORE)
    )


def _score_metric_anomalies(samples: DataFrame, drop_windows: DataFrame) -> DataFrame:
    """Score each series' most extreme hour per drop against its baseline outside drop windows."""
    out_of_range = col("metric_name").isin(*PERCENT_METRICS) & ~col("value").between(
        0, 100
    )
    hourly = compute_hourly_means(filter_finite_samples(samples).filter(~out_of_range))
    series_window = Window.partitionBy("host_id", "signal")
    baseline_value = when(col("drop_start").isNull(), col("observed"))
    expected = col("expected")
    # The lower bound prevents an unbounded score when a constant series changes slightly.
    stddev = greatest("spread", F.abs(expected) / 100, lit(0.01))
    z_score = (col("observed") - expected) / stddev
    return (
        lookup(hourly, drop_windows, ["ts_hour"])
        .withColumnsRenamed({"metric_name": "signal", "avg_value": "observed"})
        .withColumns(
            {
                "calm_hours": count(baseline_value).over(series_window),
                "expected": avg(baseline_value).over(series_window),
                "spread": stddev_pop(baseline_value).over(series_window),
            }
        )
        .filter(col("drop_start").isNotNull() & (col("calm_hours") >= _MIN_CALM_HOURS))
        .withColumn(
            "score",
            sqrt(
                _TAIL_DEGREES_OF_FREEDOM * log1p(z_score**2 / _TAIL_DEGREES_OF_FREEDOM)
            ),
        )
        .filter(col("score") >= _MIN_SCORE)
        .groupBy("drop_start", "host_id", "signal")
        .agg(F.max(struct("score", "observed", "expected")).alias("worst"))
        .select("drop_start", "host_id", "signal", "worst.*")
    )


def _score_host_anomalies(
    burst_scores: DataFrame, metric_scores: DataFrame
) -> DataFrame:
    """Sum each host's ticket burst score and its highest metric anomaly score."""
    keys = ["drop_start", "host_id"]
    top_metrics = metric_scores.groupBy(keys).agg(
        F.max(struct("score", "signal")).alias("worst")
    )
    detail_aggs = [
        F.max(name).alias(name) for name in ("signal", "observed", "expected")
    ]
    scores = union_by_name([burst_scores, top_metrics.select(*keys, "worst.*")])
    return scores.groupBy(keys).agg(F.sum("score").alias("score"), *detail_aggs)


def _with_datacenter_score(
    host_scores: DataFrame, storm_scores: DataFrame
) -> DataFrame:
    """Include the datacenter's top alert storm as a third host score, using Stouffer's method."""
    keys = ["drop_start", "datacenter"]
    top_storms = (
        storm_scores.dropna(subset=keys)
        .groupBy(keys)
        .agg(F.max("score").alias("storm"))
    )
    combined_score = (col("score") + coalesce("storm", lit(0))) / math.sqrt(3)
    return lookup(host_scores, top_storms, keys).withColumn("score", combined_score)


def _top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    id_cols = ["host_id", "datacenter", "signal"]
    stat_cols = ["observed", "expected", "score"]
    window = Window.partitionBy("drop_start", "suspect_kind").orderBy(
        desc("score"), *id_cols
    )
    return (
        candidates.filter(col("score") >= _MIN_SCORE)
        .withColumn("score", round_for_comparison(col("score")))
        .withColumn("suspect_rank", row_number().over(window))
        .filter(col("suspect_rank") <= n)
        .select("drop_start", "suspect_kind", "suspect_rank", *id_cols, *stat_cols)
    )
