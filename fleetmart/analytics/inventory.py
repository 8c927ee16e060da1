"""Host inventory coverage and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fleetmart.functions.text import normalize_identifier
from fleetmart.jobs import job
from fleetmart.operators.components import with_component_label
from fleetmart.operators.joins import lookup, union_by_name
from fleetmart.sources.inputs import read_inputs


def audit_host_coverage(
    hosts: DataFrame, samples: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Count inventory records, samples and tickets per host id, and flag coverage issues."""
    host_records = union_by_name(
        [
            hosts.select("host_id", lit(True).alias("listed")),
            samples.select(
                col("hostid").alias("host_id"), lit(True).alias("sample"), "clock_utc"
            ),
            tickets.select("host_id", lit(True).alias("ticket")),
        ]
    )
    finding = (
        when(col("listed_cnt") == 0, "unlisted")
        .when(col("sample_cnt") == 0, "unmonitored")
        .when(col("listed_cnt") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        host_records.filter(col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            *(
                count(kind).alias(f"{kind}_cnt")
                for kind in ("listed", "sample", "ticket")
            ),
            F.max("clock_utc").alias("last_sample_utc"),
        )
        .withColumn("finding", finding)
    )


def resolve_host_identities(host_records: DataFrame) -> DataFrame:
    """Group host ids that ever shared an IP address or host name, directly or transitively."""
    valid_records = host_records.filter(col("host_id").isNotNull())
    identifiers = (
        valid_records.unpivot("host_id", ["ip", "host_name"], "kind", "trait")
        .withColumn("trait", normalize_identifier(col("trait")))
        .filter(col("trait") != "")
    )
    components = with_component_label(
        valid_records.select("host_id").distinct(), "host_id", identifiers, "machine"
    )
    summaries = components.groupBy("machine").agg(
        F.min("host_id").alias("machine_id"), count("*").alias("id_cnt")
    )
    return lookup(components, summaries, ["machine"]).drop("machine")


@job
def inventory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that are active but unlisted, listed but unmonitored, or listed more than once."""
    return audit_host_coverage(
        *read_inputs(spark, data_dir, "host_meta", "zabbix_export", "alert_tickets")
    )


@job
def host_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link host ids that belong to the same machine across rebuilds."""
    return resolve_host_identities(
        union_by_name(read_inputs(spark, data_dir, "host_meta", "host_snapshots"))
    )
