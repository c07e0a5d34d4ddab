"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. The data directory contains the tables
``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's output from a Parquet
table, so losing an executor recomputes at most part of one stage.

The first four stages preserve all input columns. Null text is treated as empty, so null, empty and blank texts
are duplicates of one another. Deduplication keeps the smallest ``doc_id`` (nulls last), and only one of any
identical rows. Rows that share an ID are evaluated independently by their text. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.corpus import in_fold, read_corpus_table
from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.exact_dedup import drop_exact_duplicates
from reeltally.llm.genetic_packing import pack_documents
from reeltally.llm.quality import drop_low_quality
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.scratch import IterationState, scope
from reeltally.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the pairwise ranking model. A third of the labels are held out for evaluation."""
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs, sequence_length=2048)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_overlaps),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting each stage's intermediate tables when it finishes."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState(spark, "pipeline")
    for _, stage in STAGES:
        with scope(spark):
            docs = state.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
