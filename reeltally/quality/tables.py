"""Data quality checks for the typed tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from reeltally.functions.scores import (
    sum_totals,
    avg_rating,
    half_stars,
    finite_or_null,
    mean_from_totals,
    totals,
)
from reeltally.operators.dimensions import user_demographics, genre_sets
from reeltally.operators.joins import lookup
from reeltally.operators.ratings import filter_valid_ratings
from reeltally.scratch import materialize
from reeltally.sources.parsing import RATING_COLUMNS
from reeltally.sources.tables import check_schema


def rating_table_audit(ratings: DataFrame) -> DataFrame:
    """Return each batch's score range and counts of rows, nulls, invalid scores and duplicates.

    Duplicates are matched across batches, and one row in the earliest batch counts as the original. Raises
    ``ValueError`` up front if the table doesn't match the ratings schema.
    """
    check_schema(ratings, "ratings")
    finite_rating = finite_or_null(col("rating"))
    metrics = ratings.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        count_if(isnull("user_id")).alias("no_user"),
        count_if(isnull("movie_id")).alias("no_movie"),
        count_if(isnull("rated_at")).alias("no_time"),
        count_if(finite_rating.isNull()).alias("bad_rating"),
        F.min(finite_rating).alias("min_rating"),
        F.max(finite_rating).alias("max_rating"),
    )
    first_seen = ratings.groupBy(*RATING_COLUMNS).agg(
        F.min("batch_no").alias("batch_no")
    )
    original_counts = first_seen.groupBy("batch_no").agg(
        F.count("*").alias("originals")
    )
    duplicate_count = col("row_count") - zeroifnull("originals")
    return (
        metrics.join(original_counts, "batch_no", "left")
        .withColumn("repeated_rows", duplicate_count)
        .drop("originals")
    )


def _find_key_violations(
    ratings: DataFrame, dimension: DataFrame, dimension_name: str, key: str
) -> DataFrame:
    row = struct(*dimension.columns)
    dim_keys = dimension.dropna(subset=key).groupBy(key)
    dim_keys = dim_keys.agg(
        F.count("*").alias("dimension_rows"),
        (F.min(row) != F.max(row)).alias("differing"),
    )
    fact_keys = (
        ratings.dropna(subset=key).groupBy(key).agg(F.count("*").alias("rating_rows"))
    )
    violations = array(
        when(col("dimension_rows") == 0, "unknown").when(
            col("rating_rows") == 0, "unused"
        ),
        when(col("differing"), "conflicting").when(
            col("dimension_rows") > 1, "repeated"
        ),
    )
    key_counts = dim_keys.join(fact_keys, key, "full").fillna(
        0, ["dimension_rows", "rating_rows"]
    )
    return key_counts.select(
        lit(dimension_name).alias("dimension"),
        col(key).alias("id"),
        explode(violations).alias("problem"),
        "dimension_rows",
        "rating_rows",
    ).dropna(subset="problem")


def key_integrity_report(
    ratings: DataFrame, *, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the movie and user IDs that would be unmatched or ambiguous as join keys.

    An ID's ``problem`` is ``unknown`` (rated but missing from the dimension table), ``unused`` (never rated),
    ``repeated`` (multiple identical dimension rows) or ``conflicting`` (multiple differing dimension rows).
    """
    return _find_key_violations(ratings, movies, "movies", "movie_id").union(
        _find_key_violations(ratings, users, "users", "user_id")
    )


def report_exclusions(
    ratings: DataFrame, *, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Reconcile the differing rating counts of the movie, genre, gender and age band breakdowns.

    For each ``breakdown``, every rating row has one ``outcome``: the first matching exclusion reason,
    or ``counted``. An outcome's mean rating shows whether excluding it biases the result.
    """
    has_gender = col("has_gender")
    has_age = col("has_age")
    has_genres = col("has_genres")
    raters = user_demographics(users).withColumns(
        {"has_gender": isnotnull("gender"), "has_age": isnotnull("age_band")}
    )
    movie_genres = genre_sets(movies).withColumn(
        "has_genres", zeroifnull(size("genres")) > 0
    )
    score = finite_or_null(col("rating"))
    segments = lookup(ratings, raters, "user_id", "left")
    segments = segments.groupBy(
        "movie_id", has_gender, has_age, score.isNull().alias("unscored")
    )
    segments = segments.agg(F.count("*").alias("row_count"), *totals(score)).join(
        movie_genres, "movie_id", "left"
    )

    base_reason = when(col("unscored"), "bad_rating").when(
        isnull("movie_id"), "no_movie"
    )
    catalog_reason = base_reason.when(has_genres.isNull(), "unknown_movie")
    reasons = {
        "movie": base_reason,
        "genre": catalog_reason.when(~has_genres, "no_genre"),
        "gender": base_reason.when(has_gender.isNull(), "unknown_user").when(
            ~has_gender, "other_gender"
        ),
        "age_band": catalog_reason.when(has_age.isNull(), "unknown_user").when(
            ~has_age, "no_age"
        ),
    }
    outcomes = [
        struct(
            lit(breakdown).alias("breakdown"),
            reason.otherwise("counted").alias("outcome"),
        )
        for breakdown, reason in reasons.items()
    ]
    per_outcome = segments.select("*", inline(array(*outcomes))).groupBy(
        "breakdown", "outcome"
    )
    stats = per_outcome.agg(F.sum("row_count").alias("row_count"), *sum_totals())
    return stats.select("breakdown", "outcome", "row_count", avg_rating())


def batch_score_drift(ratings: DataFrame) -> DataFrame:
    """Measure each batch's score drift from all prior batches, to detect a change of rating scale or source.

    ``mean_shift`` is the difference of the means. ``moved_share`` is the total variation distance: the fraction
    of the batch's ratings that would have to change half-star bin to match the prior distribution. Both are null
    for the first batch. Window partitions hold at most one row per batch, regardless of the number of ratings.
    """
    count = col("rating_count")
    stars = half_stars(col("rating")).alias("stars")
    histogram = materialize(
        filter_valid_ratings(ratings).groupBy("batch_no", stars).agg(*totals()),
        "score_bars",
    )
    prior_window = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    batches = histogram.groupBy("batch_no").agg(*sum_totals())
    batches = batches.select(
        "batch_no",
        count.alias("batch_count"),
        avg_rating(),
        (
            mean_from_totals()
            - mean_from_totals(
                F.sum("score_units").over(prior_window), F.sum(count).over(prior_window)
            )
        ).alias("mean_shift"),
        F.sum(count).over(prior_window).alias("earlier_count"),
    )
    prior_share = zeroifnull(
        F.sum(count).over(prior_window.partitionBy("stars"))
    ) / col("earlier_count")
    excess = col("excess")
    share_diffs = histogram.join(batches, "batch_no").withColumn(
        "excess", count / col("batch_count") - prior_share
    )
    per_batch = share_diffs.groupBy(
        "batch_no", col("batch_count").alias("rating_count"), "avg_rating", "mean_shift"
    )
    return per_batch.agg(
        F.sum(when(excess < 0, 0.0).otherwise(excess)).alias("moved_share")
    )
