"""Genre, gender and age metrics before and after a delivery, computed in one pass over the ratings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from reeltally.functions.catalog import remove_empty_genres
from reeltally.functions.demographics import age_band, gender_code
from reeltally.functions.scores import mean_from_totals, totals
from reeltally.operators.joins import lookup
from reeltally.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings

FIGURES_SCHEMA = (
    "report string, subject string, audience string, "
    "count_before bigint, avg_before double, count_after bigint, avg_after double"
)


class TableChange(NamedTuple):
    """Snapshots of a dimension table before and after a delivery. Keys are unique and never deleted."""

    before: DataFrame
    after: DataFrame


def _join_before_after(
    change: TableChange, key: str, attributes: Column, prefix: str
) -> DataFrame:
    before, after = (
        df.select(key, attributes.alias(f"{prefix}_{snapshot}"))
        for snapshot, df in zip(TableChange._fields, change)
    )
    return after.join(before, key, "left")


def _report_grouping_keys(movie: Column, user: Column) -> Column:
    """Return the array of grouping keys a rating contributes to. Callers must drop keys with a null ``audience``."""

    def build_key(report: str, subject: Column, audience: Column) -> Column:
        return struct(
            lit(report).alias("report"),
            subject.alias("subject"),
            audience.alias("audience"),
        )

    genre_keys = transform(
        coalesce(movie["genres"], array()),
        lambda genre: build_key("genre", genre, lit("all")),
    )
    gender_key = build_key("gender", col("movie_id"), user["gender"])
    age_key = build_key(
        "age", col("movie_id"), when(movie.isNotNull(), user["age_band"])
    )
    return concat(genre_keys, array(gender_key, age_key))


def restate_figures(
    stored: DataFrame, delivered: DataFrame, *, movies: TableChange, users: TableChange
) -> DataFrame:
    """Compute rating counts and means per genre, per movie and gender, and per catalogued movie and age band.

    The *before* metrics use the ``stored`` ratings with the previous movie and user snapshots. The *after* metrics
    use all ratings with the new snapshots, so a changed genre, gender or age also reclassifies historical ratings.
    A group with no ratings in one snapshot has a count and mean of 0 for that snapshot.
    """
    ratings = stored.select(*USER_MOVIE_KEY, "rating", lit(True).alias("stored"))
    ratings = filter_valid_ratings(
        ratings.union(delivered.select(*USER_MOVIE_KEY, "rating", lit(False))),
        "movie_id",
    )
    demographics = struct(
        gender_code(col("gender")).alias("gender"),
        age_band(col("age")).alias("age_band"),
    )
    with_user = lookup(
        ratings,
        _join_before_after(users, "user_id", demographics, "rater"),
        "user_id",
        "left",
    )
    rating_totals = with_user.groupBy(
        "movie_id", "stored", "rater_before", "rater_after"
    ).agg(*totals())
    movie_genres = _join_before_after(
        movies,
        "movie_id",
        struct(remove_empty_genres("genres").alias("genres")),
        "movie",
    )

    snapshot_keys = array(
        when(
            col("stored"),
            _report_grouping_keys(col("movie_before"), col("rater_before")),
        ),
        _report_grouping_keys(col("movie_after"), col("rater_after")),
    )
    per_snapshot = rating_totals.join(movie_genres, "movie_id", "left").select(
        "score_units", "rating_count", posexplode(snapshot_keys)
    )
    metrics = []
    for pos, snapshot in enumerate(TableChange._fields):
        units, count = (
            F.sum(when(col("pos") == pos, col(name)))
            for name in ("score_units", "rating_count")
        )
        metrics += [
            count.alias(f"count_{snapshot}"),
            mean_from_totals(units, count).alias(f"avg_{snapshot}"),
        ]
    exploded = per_snapshot.select("*", inline("col")).dropna(subset="audience")
    return exploded.groupBy("report", "subject", "audience").agg(*metrics).fillna(0)
