"""Check that approximate results are within their error bounds of the exact values computed by DuckDB."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reeltally.sketches import queries, sampling
from reeltally.sketches.frequent_words import approx_frequent_words
from reeltally.sketches.reach import approx_movie_reach
from reeltally.sketches.sampling import sampled_genre_ratings
from reeltally.sources.tables import read_tables
from tests.comparing import assert_rows, query_result_arrays, rows_of
from tests.made_up import table
from tests.measuring import measured


@pytest.fixture(params=["medium", "awkward"])
def data(request, folders) -> str:
    return folders[request.param]


def assert_near(estimates, exact, scale) -> None:
    """Assert that each error is at most max(5% of ``scale``, 2). Rows missing on either side are NaN and fail."""
    assert len(exact) and np.all(abs(estimates - exact) <= np.maximum(0.05 * scale, 2))


def test_movie_reach(spark, data):
    sql = """
        FROM (SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS raters FROM by_both GROUP BY ALL)
        FULL JOIN result USING (movie_id)"""
    movies = query_result_arrays(queries.approx_movie_reach(spark, data), sql, data)
    assert np.all(movies.rating_count == movies.n) and movies.approx_raters.min() >= 1
    assert_near(movies.approx_raters, movies.raters, movies.raters)


def test_movie_reach_at_high_cardinality(spark):
    ratings = spark.range(600_000).selectExpr(
        "string(id div 2) as user_id", "'7' as movie_id", "4d as rating"
    )
    assert approx_movie_reach(ratings).first().approx_raters == pytest.approx(
        300_000, rel=0.03
    )


def test_genre_reach_rollup(spark, data):
    sql = """
        WITH visits AS (
            SELECT genre, user_id, unnest([strftime(rating_day, '%Y-%m'), strftime(rating_day, '%Y'), 'all']) AS period
            FROM by_both JOIN listings USING (movie_id) WHERE rated_at IS NOT NULL)
        FROM (SELECT genre, period, count(DISTINCT user_id) AS raters FROM visits GROUP BY ALL)
        FULL JOIN result USING (genre, period)"""
    periods = query_result_arrays(
        queries.approx_genre_reach_rollup(spark, data), sql, data
    )
    assert_near(periods.approx_raters, periods.raters, periods.raters)


def test_genre_audience_overlap(spark, data):
    sql = """
        WITH fans AS (
            SELECT genre, list(DISTINCT user_id) AS ids FROM by_both JOIN listings USING (movie_id) GROUP BY ALL)
        FROM (SELECT a.genre AS genre_a, b.genre AS genre_b, len(list_intersect(a.ids, b.ids)) AS shared,
                     list_unique(a.ids || b.ids) AS either
              FROM fans a JOIN fans b ON a.genre < b.genre)
        FULL JOIN result USING (genre_a, genre_b)"""
    pairs = query_result_arrays(
        queries.approx_genre_audience_overlap(spark, data), sql, data
    )
    assert_near(pairs.approx_either, pairs.either, pairs.either)
    assert_near(pairs.approx_both, pairs.shared, pairs.either)
    assert np.all((pairs.approx_both >= 0) & (pairs.approx_both <= pairs.approx_either))


def test_rater_quantiles_rank_error_is_within_half_percent(spark, data):
    sql = """
        WITH raters AS (
            SELECT band AS age_band, count(*) AS n, avg(rating) AS mean
            FROM by_user JOIN people USING (user_id) WHERE band IS NOT NULL GROUP BY user_id, band
        ), bands AS (
            SELECT age_band, count(*) AS size, list(n ORDER BY n) AS counts, list(mean ORDER BY mean) AS means,
                   unnest([10, 25, 50, 75, 90, 99]) AS pct
            FROM raters GROUP BY age_band)
        SELECT greatest((10 * pct - 5) * size // 1000, 1) AS low,
               least(((10 * pct + 5) * size + 999) // 1000, size) AS high,
               user_count = size AND approx_rating_count BETWEEN counts[low] AND counts[high]
                   AND approx_avg_rating BETWEEN means[low] - 1e-9 AND means[high] + 1e-9 AS fits
        FROM bands FULL JOIN result USING (age_band, pct)"""
    assert (
        list(
            query_result_arrays(
                queries.approx_rater_quantiles(spark, data), sql, data
            ).fits
        )
        == [True] * 24
    )


def test_frequent_words(spark, data):
    sql = "FROM file_words FULL JOIN result USING (word)"
    words = query_result_arrays(queries.approx_frequent_words(spark, data), sql, data)
    total = words.word_count.sum()
    is_reported = ~np.isnan(words.approx_count)
    assert np.all(is_reported[words.word_count >= total / 1000]) and not np.any(
        is_reported[words.word_count < total / 2000]
    )
    assert np.all(
        abs(words.approx_count - words.word_count)[is_reported] <= total / 2000
    )
    assert set(words.total_words[is_reported]) == {total}


def test_frequent_words_with_more_distinct_words_than_counters(spark):
    row_id = col("id")
    word = (
        when(row_id % 1_000 == 0, "frequent")
        .when(row_id % 2_500 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    (row,) = approx_frequent_words(
        spark.range(400_000).select(word.alias("line_text"))
    ).collect()
    assert (row.word, row.total_words) == ("frequent", 400_000) and abs(
        row.approx_count - 400
    ) <= 200


def test_sampled_genre_ratings(spark, data):
    sql = """
        FROM (SELECT genre, count(*) AS n, avg(rating) AS mean, stddev_pop(rating) AS spread
              FROM by_movie JOIN listings USING (movie_id) GROUP BY ALL)
        FULL JOIN result USING (genre)"""
    genres = query_result_arrays(queries.sampled_genre_ratings(spark, data), sql, data)
    assert np.all(genres.rating_count == genres.n) and np.all(
        genres.sample_size == np.minimum(genres.n, 2_000)
    )
    expected_error = genres.spread * np.sqrt(1 / genres.sample_size - 1 / genres.n)
    assert np.all(
        abs(genres.approx_avg_rating - genres.mean) <= 5 * expected_error + 1e-9
    )
    assert genres.std_error == pytest.approx(expected_error, rel=0.1)


def test_sample_depends_on_seed_not_partitioning(spark, folders):
    ratings, movies = read_tables(spark, folders["small"], "ratings", "movies").values()
    baseline = rows_of(sampled_genre_ratings(ratings, movies=movies, sample_size=50))
    assert_rows(
        sampled_genre_ratings(ratings.repartition(5), movies=movies, sample_size=50),
        baseline,
    )
    assert (
        rows_of(sampled_genre_ratings(ratings, movies=movies, sample_size=50, seed=1))
        != baseline
    )


def test_sampling_filters_before_shuffle_for_any_catalog_size(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = spark.range(100_000).selectExpr(
        "string(if(id < 5, -1, id % 50)) as movie_id", "id / 2e4 as rating"
    )
    movies = table(
        spark,
        "movies",
        [(str(n), "A", ["Rare" if n < 0 else "Drama"]) for n in range(-1, 50)],
    )
    samples = []
    for limit in (sampling.MAX_BROADCAST_CUTOFFS, 3):
        monkeypatch.setattr(sampling, "MAX_BROADCAST_CUTOFFS", limit)
        with measured(spark) as metrics:
            samples.append(
                rows_of(sampled_genre_ratings(ratings, movies=movies, sample_size=100))
            )
        assert metrics.shuffled_rows < 2_000
    assert samples[0] == samples[1]
    assert [row[:3] for row in samples[0]] == [("Drama", 99_995, 100), ("Rare", 5, 5)]
