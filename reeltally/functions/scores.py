"""Deterministic rating sums and means, independent of row order.

Summing doubles such as 4.13 gives slightly different results under different partitionings, which
breaks ties nondeterministically and can change a printed digit. Ratings are therefore summed in fixed
point, as ten-thousandths of a star ("units"). These sums are exact up to about 10^11 ratings per group,
and beyond that lose precision like any double. The mean is a single division, so equal means compare
equal. Units are scaled down by a power of two, which is lossless, so that even sums of the largest
finite scores don't overflow.

A pair of ``score_units`` and ``rating_count`` columns is called *totals*. Totals are additive,
which allows pre-aggregation before joins and incremental updates to stored results.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    rint,
    try_divide,
    try_multiply,
    var_samp,
    when,
    zeroifnull,
)

UNITS_PER_STAR = 10_000.0
UNIT_SCALE = 2.0**-64
TOTALS_SCHEMA = "score_units double, rating_count bigint"

# Minimum rating count for a movie to be ranked, and minimum rating that counts as "liked".
MIN_RATINGS = 5
MIN_LIKED_RATING = 4.0


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Uses a range predicate to allow pushdown to Parquet scans."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(number), number)


def half_stars(score: Column) -> Column:
    """Round a score down to a multiple of 0.5."""
    rounded = rint(score)
    return (
        when(rounded > score, rounded - 0.5)
        .when(score - rounded == 0.5, score)
        .otherwise(rounded)
    )


def round_score(score: Column) -> Column:
    """Round to two decimals, with ties away from zero: 4.125 gives 4.13, and 2.675 gives 2.68.

    Spark's ``round`` allocates a decimal object, so it is skipped for scores that need no rounding.
    """
    return when(rint(score * 100) / 100 == score, score).otherwise(F.round(score, 2))


def to_score_units(score: Column) -> Column:
    """Convert a score to scaled units. Scores with at most four decimals map to a whole number of units."""
    units = rint(score * UNITS_PER_STAR)
    return when(units / UNITS_PER_STAR == score, units * UNIT_SCALE).otherwise(
        score * (UNITS_PER_STAR * UNIT_SCALE)
    )


def single_rating_totals() -> dict[str, Column]:
    """Return the totals columns for a single row's ``rating``."""
    return {"score_units": to_score_units(col("rating")), "rating_count": lit(1)}


def totals(score: Column | None = None) -> list[Column]:
    """Return expressions that aggregate scores, by default the ``rating`` column, into totals."""
    score = col("rating") if score is None else score
    return [
        F.sum(to_score_units(score)).alias("score_units"),
        F.count(score).alias("rating_count"),
    ]


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum totals. Null totals count as no ratings."""
    return [
        F.sum("score_units").alias("score_units"),
        zeroifnull(F.sum("rating_count")).alias("rating_count"),
    ]


def mean_from_totals(
    units: Column | str = "score_units", count: Column | str = "rating_count"
) -> Column:
    """Compute the mean rating from totals, or null if there are no ratings."""
    return try_divide(units, try_multiply(count, lit(UNITS_PER_STAR * UNIT_SCALE)))


def avg_rating() -> Column:
    """Derive the ``avg_rating`` column from totals."""
    return mean_from_totals().alias("avg_rating")


def exact_mean(score: Column) -> Column:
    """Return an aggregate for the mean of the non-null scores, or null if there are none."""
    return mean_from_totals(F.sum(to_score_units(score)), F.count(score))


def sample_variance(score: Column) -> Column:
    """Return an aggregate for the sample variance (n-1): exactly 0 for equal scores, null for fewer than two."""
    all_equal = (F.count(score) > 1) & (F.min(score) == F.max(score))
    return when(all_equal, 0.0).otherwise(var_samp(score))
