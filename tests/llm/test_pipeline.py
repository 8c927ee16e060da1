"""Test that each pipeline stage removes exactly the content injected for it."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetmart.llm.frames import stored
from tests.llm.corpora import (
    row_counter,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support import make_arrow_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ARTICLE = random_text(1001, 300)
PASSAGE = random_text(1002, 60)
QUESTION = random_text(1003, 20)

CLEAN_DOCS = {
    **{doc_id: random_text(doc_id, 80) for doc_id in range(30)},
    **{doc_id: random_text(doc_id, 80, "абвгдежз") for doc_id in range(30, 60)},
    100: ARTICLE,
    110: f"{random_text(110, 70)} {PASSAGE}",
}
# Documents that each of the first four stages should drop, in stage order.
INJECTED_DOCS = [
    {90: "12 + 30 = 42", 91: None},
    {101: ARTICLE, 102: replace_random_words(ARTICLE, 1, 2)},
    {112: PASSAGE},
    {120: f"{random_text(120, 100)} {QUESTION}"},
]
DOCS_WITH_PASSAGE = {111: f"{PASSAGE}\n{random_text(111, 70)}"}


def add_metadata_columns(rows):
    return [
        (
            doc_id,
            text,
            text and ("aa" if text.isascii() else "bb"),
            ["web", None][i % 5 == 0],
            None,
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = make_arrow_table("item_id long, text string", [(1, QUESTION)])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_its_injected_documents(spark, data_dir):
    texts = (
        CLEAN_DOCS
        | DOCS_WITH_PASSAGE
        | {doc_id: text for cases in INJECTED_DOCS for doc_id, text in cases.items()}
    )
    docs_df = input_df = documents(spark, add_metadata_columns(texts.items()), SCHEMA)
    for (name, stage), injected_docs in zip(corpus_pipeline.STAGES, INJECTED_DOCS):
        docs_df = stored(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in injected_docs
        }
        assert row_counter(docs_df, "doc_id") == Counter(
            (doc_id,) for doc_id in texts
        ), name
        assert docs_df.dtypes == input_df.dtypes
    expected = {
        (doc_id, text, len(text))
        for doc_id, text in (CLEAN_DOCS | {111: random_text(111, 70)}).items()
    }
    assert row_counter(docs_df, "doc_id", "text", "n_chars").keys() == expected


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.filter_languages, 9),
        (corpus_pipeline.deduplicate_documents, 11),
        (corpus_pipeline.deduplicate_passages, 13),
        (corpus_pipeline.decontaminate, 13),
        (corpus_pipeline.mix, 13),
    ],
)
def test_stage_handles_edge_case_rows(spark, data_dir, stage, kept):
    docs_df = documents(spark, add_metadata_columns(edge_case_rows()), SCHEMA)
    assert row_counter(stage(spark, docs_df, data_dir), "score", "row") == {
        ("extra", "extra"): kept
    }


@pytest.mark.parametrize(
    "texts", [CLEAN_DOCS | INJECTED_DOCS[1], {}], ids=["corpus", "empty"]
)
def test_pipeline_end_to_end(spark, data_dir, texts):
    pq.write_table(
        make_arrow_table(SCHEMA, add_metadata_columns(texts.items())),
        f"{data_dir}/documents.parquet",
    )
    corpus_pipeline.main([data_dir, f"{data_dir}/mix"])
    output_rows = pq.read_table(f"{data_dir}/mix").to_pylist()
    assert [row["position"] for row in output_rows] == list(
        range(len(texts.keys() & CLEAN_DOCS.keys()))
    )
    assert all(CLEAN_DOCS[row["doc_id"]] == row["text"] for row in output_rows)
