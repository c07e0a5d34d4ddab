"""Parse comma-separated rating, movie and user lines into typed rows.

Each input has three layers:

* ``classify_*`` keeps every line and adds the typed columns, a ``field_count`` and a status (``verdict``);
* ``parse_*`` returns the typed columns of the accepted lines;
* ``read_*`` reads and parses text files.

Loading, auditing and quarantining therefore share the same validation rules, and a malformed line never
fails a job. IDs remain strings, so ``7`` and ``007`` are distinct. Lines are not deduplicated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    element_at,
    get,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from reeltally.functions.catalog import parse_genres
from reeltally.functions.scores import is_finite
from reeltally.functions.text import (
    null_if_empty,
    parse_decimal,
    parse_epoch_seconds,
    parse_integer,
    split_fields,
    trim,
)
from reeltally.sources.text_files import Paths, read_lines

# Header line prefixes. Headers are dropped anywhere in a file, since shards may be concatenated.
USER_HEADERS = ("userId", "UserID")
MOVIE_HEADERS = ("movieId", "MovieID")

# Statuses of accepted lines and of lines rejected as malformed. Lines with the other two statuses,
# "blank" and "header", are skipped without being treated as errors.
ACCEPTED_STATUSES = ("ok", "no_age")
REJECTED_STATUSES = ("too_few_fields", "bad_rating")

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
MOVIE_COLUMNS = ("movie_id", "title", "genres")
USER_COLUMNS = ("user_id", "gender", "age", "occupation", "zip_code")


def _split_lines(lines: DataFrame, split_fn: Callable[[str], Column]) -> DataFrame:
    """Add the trimmed ``line`` and its ``fields``."""
    return lines.withColumn("line", trim("line_text")).withColumn(
        "fields", split_fn("line")
    )


def _field(index: int) -> Column:
    return trim(get("fields", index))


def _precheck_status(min_fields: int, header_prefixes: Sequence[str]) -> Column:
    """Build a ``when`` chain, for callers to extend, that flags blank lines, headers and lines with too few fields."""
    line = col("line")
    status = when(line == "", "blank")
    for prefix in header_prefixes:
        status = status.when(line.startswith(prefix), "header")
    return status.when(size("fields") < min_fields, "too_few_fields")


def _select_classified_columns(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    validation_columns: Sequence[Column],
    typed_columns: dict[str, Column],
) -> DataFrame:
    """Select the passthrough and validation columns, then add ``field_count`` and the remaining typed columns.

    A single-row generator blocks predicate pushdown. With a plain projection, Spark would inline the
    expressions into every downstream filter and parse each line several times.
    ``typed_columns`` are added after the generator so that unused ones can be pruned.
    """
    parsed = df.select(
        *passthrough_columns, inline(array(struct("fields", *validation_columns)))
    )
    return parsed.withColumns({"field_count": size("fields"), **typed_columns}).drop(
        "fields"
    )


def classify_ratings(
    lines: DataFrame,
    *,
    min_fields: int = 3,
    header_prefixes: Sequence[str] = USER_HEADERS
) -> DataFrame:
    """Classify ``user, movie, rating, epoch seconds`` lines. Ratings must be finite; invalid timestamps become null."""
    score = col("score")
    df = (
        _split_lines(lines, split_fields)
        .withColumn("score", _field(2))
        .withColumn("score", parse_decimal(score))
    )
    status = (
        _precheck_status(min_fields, header_prefixes)
        .when(is_finite(score), "ok")
        .otherwise("bad_rating")
    )
    typed_columns = {
        "user_id": _field(0),
        "movie_id": _field(1),
        "rated_at": parse_epoch_seconds(_field(3)),
    }
    return _select_classified_columns(
        df,
        lines.columns,
        [status.alias("verdict"), score.alias("rating")],
        typed_columns,
    )


def classify_movies(
    lines: DataFrame,
    *,
    min_fields: int = 2,
    header_prefixes: Sequence[str] = MOVIE_HEADERS
) -> DataFrame:
    """Classify ``movie, title, genres`` lines. The title extends to the last comma, so it may contain commas."""
    df = _split_lines(lines, lambda line: split(line, ","))
    status = _precheck_status(min_fields, header_prefixes).otherwise("ok")
    title_field_count = size("fields") - 2
    typed_columns = {
        "movie_id": _field(0),
        "title": trim(
            array_join(F.slice("fields", 2, greatest(title_field_count, lit(1))), ",")
        ),
        "genres": parse_genres(
            when(title_field_count > 0, element_at("fields", -1)).otherwise("")
        ),
    }
    return _select_classified_columns(
        df, lines.columns, [status.alias("verdict")], typed_columns
    )


def classify_users(
    lines: DataFrame,
    *,
    min_fields: int = 2,
    header_prefixes: Sequence[str] = USER_HEADERS
) -> DataFrame:
    """Classify ``user, gender, age, occupation, zip code`` lines. Users with an unparseable age are still accepted."""
    age = col("age")
    df = _split_lines(lines, split_fields).withColumn("age", parse_integer(_field(2)))
    status = (
        _precheck_status(min_fields, header_prefixes)
        .when(age.isNull(), "no_age")
        .otherwise("ok")
    )
    typed_columns = {
        "user_id": _field(0),
        "gender": _field(1),
        "occupation": null_if_empty(_field(3)),
        "zip_code": null_if_empty(_field(4)),
    }
    return _select_classified_columns(
        df, lines.columns, [status.alias("verdict"), age], typed_columns
    )


def filter_accepted(classified: DataFrame) -> DataFrame:
    """Return the classified lines that passed validation."""
    return classified.filter(col("verdict").isin(*ACCEPTED_STATUSES))


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the classified lines that were rejected as malformed."""
    return classified.filter(col("verdict").isin(*REJECTED_STATUSES))


def keep_rejected_text(classified: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on all but the rejected lines, making the result cheap to persist."""
    return classified.withColumn(
        "line_text", when(col("verdict").isin(*REJECTED_STATUSES), col("line_text"))
    )


def parse_ratings(lines: DataFrame, **rules) -> DataFrame:
    """Parse lines into typed ratings. ``rules`` are passed to :func:`classify_ratings`."""
    return filter_accepted(classify_ratings(lines, **rules)).select(*RATING_COLUMNS)


def parse_movies(lines: DataFrame, **rules) -> DataFrame:
    """Parse lines into typed movies. ``rules`` are passed to :func:`classify_movies`."""
    return filter_accepted(classify_movies(lines, **rules)).select(*MOVIE_COLUMNS)


def parse_users(lines: DataFrame, **rules) -> DataFrame:
    """Parse lines into typed users. ``rules`` are passed to :func:`classify_users`."""
    return filter_accepted(classify_users(lines, **rules)).select(*USER_COLUMNS)


def read_ratings(spark: SparkSession, paths: Paths, **rules) -> DataFrame:
    """Read typed ratings from any number of text shards."""
    return parse_ratings(read_lines(spark, paths, named=False), **rules)


def read_movies(spark: SparkSession, paths: Paths, **rules) -> DataFrame:
    """Read typed movies from text files."""
    return parse_movies(read_lines(spark, paths, named=False), **rules)


def read_users(spark: SparkSession, paths: Paths, **rules) -> DataFrame:
    """Read typed users from text files."""
    return parse_users(read_lines(spark, paths, named=False), **rules)
