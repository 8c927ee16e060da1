"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the output of the previous stage, and the corpus data directory.
All stages but the last preserve their input columns, including any extra ones, and every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetmart.llm.decontamination import drop_contaminated
from fleetmart.llm.frames import stored
from fleetmart.llm.jaccard_join import drop_near_duplicates
from fleetmart.llm.language_id import keep_languages, train_language_id
from fleetmart.llm.mixing import mix_sources
from fleetmart.llm.queries import read_table
from fleetmart.llm.substring_dedup import without_repeated_passages
from fleetmart.session import build_session, coalesce_small_output


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and keep documents likely to be in a known language.

    Documents whose text is null or has no letters are dropped. Documents without a ``lang`` label
    are classified like any other.
    """
    return keep_languages(docs, train_language_id(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return coalesce_small_output(drop_near_duplicates(docs))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update ``n_chars``.

    Documents that lose all their words are dropped. Those with a null text or id pass through.
    """
    deduplicated = without_repeated_passages(docs)
    return coalesce_small_output(
        deduplicated.withColumn("n_chars", length("text").cast("long"))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Null texts are kept."""
    return coalesce_small_output(
        drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build an ordered training mix, weighting each source by the square root of its size.

    The mix has as many documents as the input. A null source is treated as a source of its own.
    """
    return coalesce_small_output(mix_sources(docs))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the training mix."""
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for language-model training"
    )
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the mix, as Parquet in order of position"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    run(spark, args.data).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
