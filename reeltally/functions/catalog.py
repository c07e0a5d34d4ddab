"""Column expressions for genre lists and release years."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from reeltally.functions.text import null_if_empty

# Match a pipe-delimited genre without surrounding whitespace, and the year suffix of a title.
GENRE_PATTERN = r"[^|\x00-\x20](?:[^|]*[^|\x00-\x20])?"
YEAR_SUFFIX_PATTERN = r"\(([0-9]{4})\)\z"


def remove_empty_genres(genres: Column | str) -> Column:
    """Remove null and empty entries from a genre array, preserving order, case and duplicates."""
    return F.filter(genres, lambda genre: genre != "")


def parse_genres(field: Column) -> Column:
    """Parse a string such as ``Action| Drama`` into an array of trimmed, non-blank genres."""
    return regexp_extract_all(field, lit(GENRE_PATTERN), 0)


def extract_release_year(title: Column | str) -> Column:
    """Extract the year as a string from a title suffix such as ``(1999)``, or null if there is none."""
    return null_if_empty(regexp_extract(title, YEAR_SUFFIX_PATTERN, 1))


def release_decade(title: Column | str) -> Column:
    """Return a title's release decade, such as ``1990s``, or ``unknown``."""
    return coalesce(
        concat(extract_release_year(title).substr(1, 3), lit("0s")), lit("unknown")
    )
