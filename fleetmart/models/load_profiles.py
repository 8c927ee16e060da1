"""Cluster hosts by their daily CPU usage profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, count, lit, sqrt, when

from fleetmart.facts import filter_percent_samples
from fleetmart.functions.numbers import deterministic_mean
from fleetmart.functions.times import local_time
from fleetmart.jobs import job
from fleetmart.models.clustering import k_means, nearest_centroid, squared_distance
from fleetmart.operators.joins import lookup
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_input
from fleetmart.storage.warehouse import Table, Warehouse
from fleetmart.vocabulary import CPU

TYPICAL_PROFILES = Table("model_load_profiles")

_HOURS = range(24)


def daily_profiles(samples: DataFrame) -> DataFrame:
    """Compute mean CPU usage by local hour of day for each host with samples in all 24 hours."""
    hourly_means = [F.max(when(col("hour") == hour, col("mean"))) for hour in _HOURS]
    return (
        filter_percent_samples(samples, CPU)
        .groupBy("host_id", F.hour(local_time(col("clock_utc"))).alias("hour"))
        .agg(deterministic_mean(col("value")).alias("mean"))
        .groupBy("host_id")
        .agg(array(*hourly_means).alias("profile"), count("*").alias("hours"))
        .filter(col("hours") == len(_HOURS))
        .drop("hours")
    )


def cluster_profiles(profiles: DataFrame, clusters: int = 5) -> DataFrame:
    """Add a ``cluster_id`` from the best of several k-means runs. Cluster 0 has the lowest load."""
    profiles = materialize(profiles)
    centroids = k_means(profiles, "host_id", "profile", clusters)
    sorted_centroids = sorted(centroids, key=lambda centroid: (sum(centroid), centroid))
    return profiles.withColumn(
        "cluster_id", nearest_centroid(col("profile"), sorted_centroids)
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Compute the host count and mean profile of each cluster."""
    hourly_means = [deterministic_mean(col("profile")[hour]) for hour in _HOURS]
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("host_cnt"), array(*hourly_means).alias("mean_profile")
    )


@job
def host_load_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Cluster hosts by daily CPU profile and publish each cluster's mean profile.

    Return each host's mean CPU usage, cluster id and distance from its cluster's mean profile.
    """
    profiles = daily_profiles(read_input(spark, data_dir, "zabbix_export"))
    clustered = cluster_profiles(profiles, clusters)
    cluster_summary = Warehouse(spark, warehouse_dir).publish(
        TYPICAL_PROFILES, summarize_clusters(clustered)
    )
    profile_sum = aggregate("profile", lit(0.0), lambda acc, x: acc + x)
    return lookup(clustered, cluster_summary, ["cluster_id"]).select(
        "host_id",
        (profile_sum / len(_HOURS)).alias("mean_cpu_pct"),
        "cluster_id",
        sqrt(squared_distance(col("profile"), col("mean_profile"))).alias("distance"),
    )
