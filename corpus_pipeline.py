"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airshed.llm.decontamination import drop_contaminated
from airshed.llm.frames import stepwise
from airshed.llm.language_id import drop_rejected, train_identifier
from airshed.llm.line_dedup import dedup_lines
from airshed.llm.queries import tokenize_documents
from airshed.llm.simhash import drop_near_duplicates
from airshed.llm.tables import read_corpus_table
from airshed.scratch import materialize
from airshed.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents, and drop documents in unrecognized languages."""
    return drop_rejected(docs, train_identifier(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line of ten or more characters only in the first document containing it, and update `n_chars`."""
    return dedup_lines(docs, min_chars=10, with_counts=False).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        shingle_words=5,
        threshold=0.8,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids, and verify that they decode to the original text."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the cluster's shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with stepwise(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.output)
