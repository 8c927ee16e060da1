"""Test that bucketing uses one balanced shuffle and processes skewed anchors in bounded batches."""

from __future__ import annotations

from pyspark.sql.functions import col, spark_partition_id

from fleetmart.llm import buckets, texts
from tests.llm import test_substring_dedup, test_suffix_dedup
from tests.llm.corpora import row_counter, random_text


def test_partitions_buckets_evenly_with_single_shuffle(spark, capsys):
    packed_df = spark.range(256).select(col("id").cast("int").alias("bucket"))
    partitioned_df = buckets.group_by_bucket(packed_df, 256).applyInArrow(
        lambda table: table, packed_df.schema
    )
    partitioned_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert set(row_counter(partitioned_df, spark_partition_id()).values()) == {32}


def test_deduplicates_passage_shared_by_all_documents_with_small_batches(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(buckets, "BUCKET_RECORDS", 10)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    passage = random_text(1, 55)
    rows = [
        (37 * n % 101, f"{random_text(n, n % 9)} {passage} {random_text(n % 5, 4)}")
        for n in range(100)
    ]
    for test_module, window_size in [
        (test_substring_dedup, 50),
        (test_suffix_dedup, 100),
    ]:
        assert test_module.by_operator(spark, rows) == test_module.by_brute_force(
            rows, window_size
        )
