"""Word counts. Matching is exact: sensitive to case, punctuation and accents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    posexplode,
    size,
    when,
    zeroifnull,
)

from reeltally.functions.scores import avg_rating
from reeltally.functions.text import words
from reeltally.operators.dimensions import titles
from reeltally.operators.ratings import movie_totals


def tokenize(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one ``word`` row per word."""
    return df.select(explode(words(column)).alias("word"))


def word_count(df: DataFrame, column: str = "line_text") -> DataFrame:
    """Count the occurrences of each word in a text column. Also supports streaming DataFrames."""
    return tokenize(df, column).groupBy("word").agg(count("*").alias("word_count"))


def _explode_words_with_mentions(df: DataFrame, column: str) -> DataFrame:
    """Explode each text into one row per word, plus one row per distinct word with ``mention`` set to true.

    Counting the ``mention`` rows gives the document frequency without shuffling (word, document) pairs.
    """
    tokens = posexplode(concat("words", array_distinct("words"))).alias(
        "position", "word"
    )
    exploded = (
        df.withColumn("words", words(column))
        .withColumn("length", size("words"))
        .select("*", tokens)
    )
    return exploded.withColumn("mention", col("position") >= col("length"))


def document_word_count(documents: DataFrame, column: str = "text") -> DataFrame:
    """Return each word's total count and document frequency. Each input row is one document."""
    mention = col("mention")
    per_word = _explode_words_with_mentions(documents, column).groupBy("word")
    return per_word.agg(
        count_if(~mention).alias("word_count"),
        count_if(mention).alias("document_count"),
    )


def title_word_ratings(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Return each title word's total count, its movie count and the rating statistics of those movies."""
    mention = col("mention")
    rated_titles = titles(movies).join(movie_totals(ratings), "movie_id", "left")
    per_word = _explode_words_with_mentions(rated_titles, "title").groupBy("word")
    stats = per_word.agg(
        count_if(~mention).alias("word_count"),
        count_if(mention).alias("movie_count"),
        F.sum(when(mention, col("score_units"))).alias("score_units"),
        zeroifnull(F.sum(when(mention, col("rating_count")))).alias("rating_count"),
    )
    return stats.select(
        "word", "word_count", "movie_count", "rating_count", avg_rating()
    )
