"""Queries that apply the operators to a directory of corpus tables stored as ``<table>.parquet``.

Each query takes a Spark session and that directory, and processes full tables with the operators'
default parameters. Where an operator rewrites a text, the query returns its digest instead.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    when,
)

from fleetmart.llm.decontamination import find_contamination
from fleetmart.llm.embedding_dedup import cluster_by_embedding
from fleetmart.llm.frames import stored
from fleetmart.llm.jaccard_join import cluster_by_jaccard
from fleetmart.llm.language_id import identify_language, train_language_id
from fleetmart.llm.lm_scoring import score_texts, train_language_model
from fleetmart.llm.mixing import mix_sources
from fleetmart.llm.substring_dedup import remove_repeated_passages
from fleetmart.llm.suffix_dedup import remove_repeated_bytes
from fleetmart.llm.toxicity import score_toxicity, train_toxicity
from fleetmart.llm.warc import read_archive, write_archive
from fleetmart.operators.joins import lookup
from fleetmart.session import new_shared_folder
from fleetmart.sources.inputs import input_path


def sql_definition(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for a query. Not every query has one."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a corpus table, optionally selecting only ``columns``."""
    return spark.read.parquet(input_path(data_dir, name)).select(*columns or "*")


def held_out(num_folds: int, test_fold: int) -> Column:
    """Return whether a row is in the test fold, based on the CRC-32 of its ``doc_id``.

    The result is null for a null id, which excludes the row from both the training and test sets.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds == test_fold).alias(
        "held_out"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, by default in a new shared directory, and read the records back."""
    output_dir = archive_dir or new_shared_folder(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), output_dir)
    size = length("payload").cast("long")
    records = stored(
        read_archive(spark, output_dir).withColumn("size", size).drop("payload", "url")
    )
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("response_id"),
        struct("page_id", "size").alias("response"),
    )
    keyed_records = records.withColumn(
        "response_id", coalesce("refers_to", "record_id")
    )
    return lookup(keyed_records, responses, ["response_id"]).select(
        "page_id",
        col("response.size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    is_test = held_out(4, 2)
    model = train_language_id(docs.filter(~is_test))
    return identify_language(docs, model).select(
        "doc_id", is_test, "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents and count links at a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = cluster_by_jaccard(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    is_canonical = col("doc_id").eqNullSafe(col("class_id"))
    return clusters.select("doc_id", "class_id", "n_links", is_canonical.alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    is_test = held_out(5, 0)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").filter(~is_test))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_test,
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label and count links at a cosine similarity threshold of 0.98."""
    clusters = cluster_by_embedding(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    is_canonical = col("vec_id").eqNullSafe(col("class_id"))
    return clusters.select(
        "vec_id",
        "n_links",
        col("class_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix, weighting sources by the square root of their size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trigram and unigram scores for all documents, holding out a seventh from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    is_test = held_out(7, 2)
    model = train_language_model(docs.filter(~is_test))
    return score_texts(docs, model).select(
        "doc_id",
        is_test,
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents and return per-document stats."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    deduped_text = coalesce("kept_text", lit(""))
    single_spaced = trim(regexp_replace(deduped_text, r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )
