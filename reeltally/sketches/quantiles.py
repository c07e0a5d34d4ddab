"""Approximate percentiles of user activity, using quantile sketches to avoid a sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, count, inline, lit, percentile_approx

from reeltally.functions.scores import mean_from_totals, totals
from reeltally.operators.dimensions import user_demographics
from reeltally.operators.ratings import filter_valid_ratings

PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_rater_quantiles(
    ratings: DataFrame,
    *,
    users: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of per-user rating count and mean rating for each age band.

    The relative rank error within a band is at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    user_totals = (
        filter_valid_ratings(ratings, "user_id").groupBy("user_id").agg(*totals())
    )
    by_age_band = user_totals.join(
        user_demographics(users).dropna(subset="age_band"), "user_id"
    ).groupBy("age_band")
    summaries = by_age_band.agg(
        lit(list(percentiles)).alias("pct"),
        count("*").alias("user_count"),
        percentile_approx("rating_count", fractions, accuracy).alias(
            "approx_rating_count"
        ),
        percentile_approx(mean_from_totals(), fractions, accuracy).alias(
            "approx_avg_rating"
        ),
    )
    percentile_values = inline(
        arrays_zip("pct", "approx_rating_count", "approx_avg_rating")
    )
    return summaries.select("age_band", "user_count", percentile_values).select(
        summaries.columns
    )
