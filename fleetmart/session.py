"""Spark session configuration and helpers for staging intermediate results on shared storage."""

from __future__ import annotations

import math
import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_BYTES_SETTING = "spark.fleetmart.taskBytes"

_SMALL_FILE_BYTES = 16 * 1024**2

# Settings that control task size. Each is capped at the task byte limit divided by its divisor.
_TASK_SIZE_DIVISORS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.files.openCostInBytes": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
}
_task_size_lock = threading.Lock()
_bounded_action_counts: Counter[SparkSession] = Counter()
_original_size_settings: dict[SparkSession, dict[str, str | None]] = {}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No watermark evicts streaming state, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Inputs are small in local mode, where Spark's defaults would leave most cores idle.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(2 * (os.cpu_count() or 4)),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for these jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetmart").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's checkpoint directory.

    The checkpoint directory is required, except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmart-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def coalesce_small_output(df: DataFrame) -> DataFrame:
    """Reduce the partition count when the inputs are small, to avoid writing many small files.

    Adaptive query execution normally handles this. If its coalescing is disabled, the result is
    repartitioned, which preserves the parallelism of the upstream stages.
    """
    spark = df.sparkSession
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        return df
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_files = max(spark.sparkContext.defaultParallelism, size // _SMALL_FILE_BYTES)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_files) if num_files < shuffle_partitions else df


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the size of ``df``'s input files; see ``bounded_tasks``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    scans = (leaf for leaf in leaf_nodes if leaf.nodeName() == "LogicalRelation")
    size = sum(int(str(scan.stats().sizeInBytes())) for scan in scans)
    return math.ceil(size / _task_bytes(df.sparkSession))


def exceeds_one_task(df: DataFrame) -> bool:
    """Return whether ``df``'s input files exceed the byte limit for a single task."""
    return estimate_task_count(df) > 1


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit each task's compressed input to ``spark.fleetmart.taskBytes`` (default 16 MB).

    Narrow rows expand to about 30 times their on-disk size when sorted for a date-partitioned write
    or a percentile, so Spark's default of 128 MB would spill. The original settings are restored
    when the last thread sharing the session exits the context.
    """
    with _task_size_lock:
        if not _bounded_action_counts[spark]:
            max_bytes = _task_bytes(spark)
            _original_size_settings[spark] = {
                key: spark.conf.get(key, None) for key in _TASK_SIZE_DIVISORS
            }
            for key, original in _original_size_settings[spark].items():
                limit = max_bytes // _TASK_SIZE_DIVISORS[key]
                spark.conf.set(
                    key,
                    (
                        min(limit, _parse_byte_size(spark, original))
                        if original
                        else limit
                    ),
                )
        _bounded_action_counts[spark] += 1
    try:
        yield
    finally:
        with _task_size_lock:
            _bounded_action_counts[spark] -= 1
            if not _bounded_action_counts[spark]:
                del _bounded_action_counts[spark]
                for key, original in _original_size_settings.pop(spark).items():
                    if original is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, original)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back.

    The result has no lineage, survives executor loss, and has accurate sizes for join planning.
    """
    spark = df.sparkSession
    path = new_shared_folder(spark, "stage")
    coalesce_small_output(df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs use cores large ones leave idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _task_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(spark, spark.conf.get(TASK_BYTES_SETTING, "16m"))


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
