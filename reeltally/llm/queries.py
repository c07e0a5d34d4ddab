"""Queries that run the corpus operators with default settings on the tables in a data directory.

Models are trained on a subset of the documents. The rest are flagged as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    greatest,
    lit,
    sha2,
    size,
    transform,
)

from reeltally.llm.corpus import in_fold, read_corpus_table
from reeltally.llm.decontamination import flag_contaminated
from reeltally.llm.exact_dedup import find_exact_duplicates
from reeltally.llm.genetic_packing import pack_documents
from reeltally.llm.kneser_ney import score_texts, train_language_model
from reeltally.llm.labelers import PII_KINDS
from reeltally.llm.language import identify_languages, train_language_identifier
from reeltally.llm.personal_data import find_personal_data
from reeltally.llm.quality import score_quality
from reeltally.llm.simhash import find_near_duplicates
from reeltally.llm.token_shards import read_token_shards, write_token_shards
from reeltally.scratch import create_work_folder

# The id of <|endoftext|> in the default tokenizer.
END_OF_TEXT = 50256


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _with_held_out_flag(rows: DataFrame, held_out: Column) -> DataFrame:
    return rows.select("doc_id", held_out.alias("held_out"), *rows.columns[1:])


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of those marked ``certain``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _count_spans_of_kind(certain_spans, kind.name)
            for kind in PII_KINDS
            if kind.strict
        ),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two thirds of the corpus."""
    held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _with_held_out_flag(
        score_quality(_read_documents(spark, data_dir), labels), held_out
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and number of language switches, training on two thirds of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = identify_languages(
        documents, train_language_identifier(documents.filter(~held_out))
    )
    return _with_held_out_flag(
        predictions.withColumn("n_switches", greatest(size("spans") - 1, lit(0))).drop(
            "spans"
        ),
        held_out,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to 2 changed words."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of 2,048-token sequences, and read every sequence back."""
    folder = create_work_folder(spark, "token-shards")
    write_token_shards(_read_documents(spark, data_dir), folder, end_id=END_OF_TEXT)
    return read_token_shards(spark, folder)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a trigram model trained on 90% of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    columns = [
        "doc_id",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    ]
    return _with_held_out_flag(score_texts(documents, model).select(columns), held_out)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return the position of each document chunk."""
    return pack_documents(_read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster, linked by Hamming distance up to 4."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("text_hash")
