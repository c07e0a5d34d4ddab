"""Data quality checks for raw input text files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, split, when

from reeltally.functions.demographics import gender_code
from reeltally.functions.text import trim
from reeltally.scratch import materialize
from reeltally.sinks.files import write_table
from reeltally.sources.parsing import (
    classify_movies,
    classify_ratings,
    classify_users,
    keep_rejected_text,
    filter_rejected,
)
from reeltally.sources.text_files import Paths, read_lines

INPUTS = ("ratings", "movies", "users")

# Patterns that identify movie lines and rating lines, respectively.
YEAR_IN_PARENTHESES = r"\([0-9]{4}\)"
PLAIN_SCORE_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def _union_inputs(*columns: str, **inputs: DataFrame) -> DataFrame:
    """Union the given columns of all inputs, tagging each row with its source in an ``input`` column."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("input"), *columns) for name, df in inputs.items()),
    )


def input_line_audit(
    spark: SparkSession,
    *,
    ratings: Paths,
    movies: Paths,
    users: Paths,
    quarantine: str,
    replace: bool = False
) -> DataFrame:
    """Count every file's lines by verdict, and write the malformed ones to a quarantine table."""
    classified_lines = _union_inputs(
        "file_name",
        "verdict",
        "line_text",
        ratings=classify_ratings(read_lines(spark, ratings)),
        movies=classify_movies(read_lines(spark, movies)),
        users=classify_users(read_lines(spark, users)),
    )
    classified_lines = materialize(keep_rejected_text(classified_lines), "verdicts")
    write_table(filter_rejected(classified_lines), quarantine, replace=replace)
    return classified_lines.groupBy("input", "file_name", "verdict").agg(
        count("*").alias("line_count")
    )


def detect_misplaced_files(
    *, ratings: DataFrame, movies: DataFrame, users: DataFrame, **aggregates: Column
) -> DataFrame:
    """Infer each file's record type from the majority of its lines, and flag files passed as the wrong input.

    The inputs are DataFrames of raw lines. Without this check, a users file passed as movies would load
    without errors and produce a report in which every title is M or F. Any named ``aggregates`` are also
    computed per file, which saves the caller a second scan.
    """
    lines = _union_inputs(
        "file_name", "line_text", ratings=ratings, movies=movies, users=users
    )
    record_type = (
        when(gender_code(trim(get("fields", 1))).isNotNull(), "users")
        .when(col("line_text").rlike(YEAR_IN_PARENTHESES), "movies")
        .when(trim(get("fields", 2)).rlike(PLAIN_SCORE_PATTERN), "ratings")
    )
    classified_lines = lines.withColumn(
        "fields", split("line_text", ",", 4)
    ).withColumn("shape", record_type)
    per_file = classified_lines.groupBy("input", "file_name").agg(
        count_if(trim("line_text") != "").alias("line_count"),
        *(count_if(col("shape") == name).alias(name) for name in INPUTS),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    inferred_type = coalesce(
        *(when(col(name) * 2 > col("line_count"), name) for name in INPUTS)
    )
    is_misplaced = coalesce(inferred_type != col("input"), lit(False))
    return per_file.select(
        "input",
        "file_name",
        "line_count",
        inferred_type.alias("looks_like"),
        is_misplaced.alias("misplaced"),
        *aggregates,
    )


def misplaced_input_check(
    spark: SparkSession, *, ratings: Paths, movies: Paths, users: Paths
) -> DataFrame:
    """Flag text files that were passed as the wrong input."""
    return detect_misplaced_files(
        ratings=read_lines(spark, ratings),
        movies=read_lines(spark, movies),
        users=read_lines(spark, users),
    )
