"""Test the queries on sample tables against reference SQL, brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
import io
import pickle
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from fleetmart.llm import queries
from tests.llm import test_jaccard_join, test_suffix_dedup
from tests.llm.corpora import row_counter
from tests.support import assert_tables_equal, get_sample_dir

TABLES = ["documents", "labels", "benchmark", "pages", "embeddings"]
QUERIES = [
    queries.archived_pages,
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.document_toxicity,
    queries.near_duplicate_embeddings,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.repeated_bytes,
    queries.language_model_scores,
    queries.repeated_passages,
]


def read_sample_table(name, scale="sf0.001"):
    return pq.read_table(Path(get_sample_dir(scale), f"{name}.parquet"))


def read_sample_documents(scale="sf0.001"):
    return [
        (row["doc_id"], row["text"])
        for row in read_sample_table("documents", scale).to_pylist()
    ]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "name", ["archived_pages", "benchmark_contamination", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, read_sample_table(table, "sf0.01"))
        expected = connection.sql(queries.sql_definition(name)).to_arrow_table()
    assert_tables_equal(
        getattr(queries, name)(spark, get_sample_dir("sf0.01")), expected
    )


def test_near_duplicate_documents(spark):
    result_df = queries.near_duplicate_documents(spark, get_sample_dir("sf0.001"))
    expected = test_jaccard_join.by_brute_force(read_sample_documents())
    assert row_counter(result_df, "doc_id", "n_links", "class_id") == expected
    assert result_df.filter("kept").count() == len(
        {class_id for *_, class_id in expected}
    )


def test_repeated_bytes(spark):
    expected = test_suffix_dedup.by_brute_force(read_sample_documents(), 100)
    assert row_counter(
        queries.repeated_bytes(spark, get_sample_dir("sf0.001")), "*"
    ) == Counter(
        (*counts, hashlib.sha256(deduped_bytes).hexdigest())
        for *counts, deduped_bytes in expected
    )


def test_held_out_language_accuracy(spark):
    data_dir = get_sample_dir("sf0.01")
    labels_df = queries.read_table(spark, data_dir, "documents", "doc_id", "lang")
    predictions = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in predictions)
    is_correct = [
        row.lang_pred == row.lang
        for row in predictions
        if row.held_out and row.lang_pred != "und"
    ]
    assert (
        len(predictions) == labels_df.count()
        and sum(is_correct) >= 0.99 * len(is_correct) > 200
    )


def test_held_out_toxicity_precision_and_recall(spark):
    data_dir = get_sample_dir("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.document_toxicity(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = row_counter(predictions_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_trigram_model_outperforms_unigram_model_on_held_out_texts(spark):
    scored_df = queries.language_model_scores(spark, get_sample_dir("sf0.01"))
    training_texts = [
        text
        for doc_id, text in read_sample_documents("sf0.01")
        if assign_fold(doc_id, 7) != 2
    ]
    num_tokens = sum(len(text.encode().split()) + 1 for text in training_texts)
    assert row_counter(scored_df.filter("not held_out"), "train_tokens") == {
        (num_tokens,): len(training_texts)
    }
    score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0


class IsolatedUnpickler(pickle.Unpickler):
    """Unpickler that simulates an executor without fleetmart installed or any broadcast variables."""

    def find_class(self, module, name):
        assert not module.startswith("fleetmart"), f"a task imports {module}.{name}"
        if (module, name) == ("pyspark.core.broadcast", "_from_id"):
            return int
        return super().find_class(module, name)


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_input_and_serializes_self_contained_tasks(
    spark, tmp_path, monkeypatch, query
):
    def dump_and_load(serializer, task, original_dumps=CloudPickleSerializer.dumps):
        pickled = original_dumps(serializer, task)
        IsolatedUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_load)
    for name in TABLES:
        pq.write_table(read_sample_table(name)[:0], tmp_path / f"{name}.parquet")
    assert not query(spark, str(tmp_path)).collect()
