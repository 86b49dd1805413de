"""Prepare training sequences from raw documents: quality filtering, deduplication, PII masking and packing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared

The corpus directory contains `documents.parquet` and `labels.parquet`. Each stage writes its output as Parquet to a
subdirectory named after the stage, and the next stage reads it back.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from smelthouse.llm import jobs, line_dedup, minhash, pii
from smelthouse.session import build_session
from smelthouse.storage.scratch import scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply a quality filter trained on the labels in `sf_dir`. Documents with no words are dropped."""
    quality_filter = jobs.fit_quality_filter(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return quality_filter.score(docs).where("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line. Drop documents that lose every line, but keep those already empty."""
    deduplicated = line_dedup.deduplicate_lines(docs)
    return _recompute_n_chars(
        deduplicated.where("n_removed = 0 OR n_removed < n_lines")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Documents with no words or no ID are kept."""
    return minhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its entity type. All documents are kept, and null text stays null."""
    return _recompute_n_chars(pii.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence: a chunk of one document with its token `ids`. Null text counts as empty."""
    return jobs.build_training_sequences(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. `output` defaults to the session's shared scratch directory."""
    output = output or scratch_folder(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
