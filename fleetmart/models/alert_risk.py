"""Predict the probability that a host raises an alert the next day."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    lit,
    log,
    log1p,
    unix_date,
    when,
)

from fleetmart.facts import filter_percent_samples, filter_valid_tickets
from fleetmart.functions.numbers import deterministic_mean
from fleetmart.functions.times import local_date
from fleetmart.jobs import job
from fleetmart.models.weights import (
    INTERCEPT,
    SCORING_START,
    load_weights,
    store_weights,
)
from fleetmart.operators.joins import union_by_name
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_inputs
from fleetmart.storage.warehouse import Table, Warehouse
from fleetmart.vocabulary import CPU, DISK, OVERLOAD_PCT

RISK_MODEL = Table("model_alert_risk")

FEATURES = (
    "cpu_mean",
    "cpu_peak",
    "overload_share",
    "disk_pressure",
    "tickets_today",
    "alert_days_this_week",
    "usual_alert_odds",
)

_LABEL_COLUMN = "alerted_next_day"


def host_day_features(samples: DataFrame, tickets: DataFrame) -> DataFrame:
    """Build ``FEATURES`` and the label for each host-day with CPU samples.

    Only the label uses future data.
    """
    cpu = when(col("metric_name") == CPU, col("value"))
    disk = when(col("metric_name") == DISK, col("value"))
    events = union_by_name(
        [filter_percent_samples(samples, CPU, DISK), filter_valid_tickets(tickets)]
    )
    stat_date = local_date(coalesce("clock_utc", "created_at_utc")).alias("stat_date")
    host_days = events.groupBy(stat_date, "host_id").agg(
        (deterministic_mean(cpu) / 100).alias("cpu_mean"),
        (F.max(cpu) / 100).alias("cpu_peak"),
        avg((cpu >= OVERLOAD_PCT).cast("int")).alias("overload_share"),
        # 0 at or below 80% disk usage, rising linearly to 1 at 100%.
        (greatest(F.max(disk) - 80, lit(0)) / 20).alias("disk_pressure"),
        count("ticket_id").alias("tickets"),
    )

    host_window = Window.partitionBy("host_id").orderBy(unix_date("stat_date"))
    alert_days = count_if(col("tickets") > 0)
    no_alert_days = count_if(col("tickets") == 0)
    # Smooth with a weak prior of one alert day in ten, which a host's history soon outweighs.
    historical_odds = (alert_days.over(host_window) + 0.5) / (
        no_alert_days.over(host_window) + 4.5
    )
    return (
        host_days.withColumns(
            {
                "tickets_today": log1p("tickets"),
                "alert_days_this_week": alert_days.over(host_window.rangeBetween(-6, 0))
                / 7,
                "usual_alert_odds": log(historical_odds),
                _LABEL_COLUMN: alert_days.over(host_window.rangeBetween(1, 1)) > 0,
            }
        )
        .filter(col("cpu_mean").isNotNull())
        .select("stat_date", "host_id", _LABEL_COLUMN, *FEATURES)
    )


def train_risk_model(host_days: DataFrame, cutoff_date: dt.date) -> dict[str, float]:
    """Fit a logistic regression on host-days whose label was known before ``cutoff_date``."""
    train_df = host_days.filter(date_add("stat_date", 1) < cutoff_date)
    num_positive, num_negative = train_df.agg(
        count_if(_LABEL_COLUMN), count_if(~col(_LABEL_COLUMN))
    ).first()
    if not num_positive or not num_negative:
        return {INTERCEPT: math.log((num_positive + 1) / (num_negative + 1))}
    examples = train_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col(_LABEL_COLUMN).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01).fit(examples)
    return {INTERCEPT: model.intercept, **dict(zip(FEATURES, model.coefficients))}


def score_risk(host_days: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add the predicted probability as ``risk`` and drop the feature columns."""
    log_odds = sum(
        (col(name) * weights.get(name, 0.0) for name in FEATURES),
        lit(weights[INTERCEPT]),
    )
    return host_days.withColumn("risk", 1 / (1 + exp(-log_odds))).drop(*FEATURES)


@job
def next_day_alert_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: dt.date = SCORING_START,
) -> DataFrame:
    """Train and store a next-day alert model on days before ``start``, then score the rest."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = read_inputs(spark, data_dir, "zabbix_export", "alert_tickets")
    host_days = materialize(host_day_features(*inputs))
    store_weights(warehouse, RISK_MODEL, train_risk_model(host_days, start))
    return score_risk(
        host_days.filter(col("stat_date") >= start), load_weights(warehouse, RISK_MODEL)
    )
