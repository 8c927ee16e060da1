"""Pack small fixed-size records into binary rows to reduce shuffle overhead.

Some operators emit a record for nearly every word in a corpus. Shuffling one row per record would
cost several times the record size, so each task packs records for the same bucket into one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from fleetmart.llm.arrays import run_offsets
from fleetmart.llm.texts import Texts

PACKED_SCHEMA = "bucket int, records binary"
BUCKET_RECORDS = 500_000

_MIN_BUCKETS = 256


def bucket_count(expected_records: float) -> int:
    """Return a bucket count large enough for each bucket to fit comfortably in task memory."""
    return max(_MIN_BUCKETS, math.ceil(expected_records / BUCKET_RECORDS))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using only its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def pack_records(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order].astype(np.int32)
    offsets = run_offsets(bucket)
    packed = Texts(records.take(order).view(np.uint8), offsets * records.itemsize)
    return pa.record_batch({"bucket": bucket[offsets[:-1]], "records": packed.column()})


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group packed rows by bucket.

    Buckets are assigned to partitions round-robin, since hashing a few hundred keys causes skew.
    """
    num_partitions = min(
        num_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def iter_record_chunks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield a bucket's records in chunks of bounded size, even if a hot key skews the bucket."""
    buffers, num_records = [], 0
    for batch in batches:
        buffers.append(Texts.of(batch["records"]).data)
        num_records += len(buffers[-1]) // dtype.itemsize
        if num_records >= BUCKET_RECORDS:
            yield np.concatenate(buffers).view(dtype)
            buffers, num_records = [], 0
    if buffers:
        yield np.concatenate(buffers).view(dtype)
