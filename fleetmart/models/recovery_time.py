"""Predict the recovery time of a new alert.

Durations are roughly log-normal, and each ticket feature has a multiplicative effect on them.
The model is therefore a ridge regression of ``ln(1 + minutes)`` on the features.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    concat,
    explode,
    expm1,
    from_json,
    hour,
    lit,
    log1p,
    pmod,
    stddev_pop,
    transform,
    weekday,
    when,
)

from fleetmart.facts import with_owner
from fleetmart.functions.times import local_date, local_time
from fleetmart.jobs import job
from fleetmart.models.weights import (
    INTERCEPT,
    SCORING_START,
    load_weights,
    store_weights,
)
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_inputs
from fleetmart.storage.warehouse import Table, Warehouse
from fleetmart.vocabulary import RESOLVED

RECOVERY_MODEL = Table("model_recovery_time")

# Feature hashing bounds the model size regardless of feature cardinality.
NUM_HASH_BUCKETS = 2**16
# L2 regularisation strength, as a pseudo-count of tickets in which a feature had no effect.
_PRIOR_TICKETS = 3


def ticket_features(tickets: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return distinct tickets with their creation-time features, and ``actual_min`` if resolved."""
    created_at = local_time(col("created_at_utc"))
    features = {
        **{
            name: col(name)
            for name in ("alert_type", "severity", "datacenter", "biz_line")
        },
        "night": hour(created_at) < 8,
        "weekend": weekday(created_at) >= 5,
    }
    tokens = [
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    ]
    is_resolved = (col("status") == RESOLVED) & (col("duration_min") >= 0)
    valid = tickets.filter(
        col("ticket_id").isNotNull() & col("created_at_utc").isNotNull()
    )
    return with_owner(valid.distinct(), hosts).select(
        "ticket_id",
        "created_at_utc",
        when(is_resolved, col("duration_min")).alias("actual_min"),
        array_compact(array(*tokens)).alias("traits"),
    )


def train_recovery_model(tickets: DataFrame) -> dict[str, float]:
    """Fit a weight per hash bucket on resolved tickets. Return an empty dict if there are none."""
    buckets = _hash_features().cast("array<string>").alias("slots")
    train_df = tickets.select(buckets, log1p("actual_min").alias("label")).dropna()
    count, mean, stddev = train_df.agg(
        F.count("*"), avg("label"), stddev_pop("label")
    ).first()
    if not stddev:
        return {INTERCEPT: mean} if count else {}
    vocab = sorted(
        bucket for (bucket,) in train_df.select(explode("slots")).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(vocab, "slots", "features")
    # Spark divides the penalty by the standard deviation of the label.
    penalty = _PRIOR_TICKETS / count * stddev
    ridge = LinearRegression(
        solver="l-bfgs", regParam=penalty, standardization=False, maxIter=500
    )
    model = ridge.fit(encoder.transform(train_df))
    return {INTERCEPT: model.intercept, **dict(zip(vocab, model.coefficients))}


def predict_recovery(tickets: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Replace ``traits`` with ``predicted_min``, which is null only if the model has no weights."""
    bucket_weights = [weights.get(str(bucket), 0) for bucket in range(NUM_HASH_BUCKETS)]
    coefs = from_json(lit(json.dumps(bucket_weights)), "array<double>")
    intercept = lit(weights.get(INTERCEPT)).cast("double")
    log_minutes = aggregate(
        _hash_features(), intercept, lambda acc, bucket: acc + coefs[bucket]
    )
    minutes = expm1(when(log_minutes < 0, 0.0).otherwise(log_minutes))
    return tickets.withColumn("predicted_min", minutes).drop("traits")


@job
def recovery_time_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: dt.date = SCORING_START,
) -> DataFrame:
    """Train and store a recovery time model on tickets before ``start``, then score the rest."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = read_inputs(spark, data_dir, "alert_tickets", "host_meta")
    tickets = materialize(ticket_features(*inputs))
    is_train = local_date(col("created_at_utc")) < start
    store_weights(
        warehouse, RECOVERY_MODEL, train_recovery_model(tickets.filter(is_train))
    )
    return predict_recovery(
        tickets.filter(~is_train), load_weights(warehouse, RECOVERY_MODEL)
    )


def _hash_features() -> Column:
    return transform(
        "traits", lambda feature: pmod(F.hash(feature), lit(NUM_HASH_BUCKETS))
    )
