"""Trimming, splitting, tokenising and number parsing for raw text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract_all,
    rtrim,
    split,
    timestamp_seconds,
    when,
)

# The space and all ASCII control characters below it (0x00-0x20).
TRIMMED_CHARACTERS = "".join(map(chr, range(ord(" ") + 1)))

# Accepted formats for words, ratings, ages and timestamps.
WORD_PATTERN = r"[^ \t\n\r\f]+"
DECIMAL_PATTERN = (
    r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters, including tabs and carriage returns."""
    return btrim(text, lit(TRIMMED_CHARACTERS))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_fields(line: Column | str, limit: int = -1) -> Column:
    """Split on commas, dropping trailing empty fields. Quotes are treated as literal characters.

    With ``limit``, return at most that many fields; the last contains the rest of the line.
    """
    return split(rtrim(line, lit(",")), ",", limit)


def words(text: Column | str) -> Column:
    """Tokenise on spaces, tabs, line breaks and form feeds, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def parse_decimal(field: Column) -> Column:
    """Parse an ASCII decimal as a double, or null if invalid. Values that overflow become infinite."""
    return when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def parse_integer(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or null if invalid."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def parse_epoch_seconds(field: Column) -> Column:
    """Parse up to ten ASCII digits as a timestamp, or null if invalid. The limit rejects epoch milliseconds."""
    return when(
        field.rlike(EPOCH_SECONDS_PATTERN), timestamp_seconds(field.try_cast("long"))
    )
