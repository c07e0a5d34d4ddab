"""Iterative movie scores, computed by alternating updates on the bipartite user-movie graph."""

from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, try_divide, zeroifnull

from reeltally.functions.scores import MIN_RATINGS
from reeltally.graph.packed import Fit, PackedGraph
from reeltally.operators.ratings import (
    USER_MOVIE_KEY,
    liked_pairs,
    mean_votes,
    filter_valid_ratings,
)
from reeltally.operators.users import transform_per_user
from reeltally.scratch import IterationState, materialize

# With extremely large scores, double precision can't resolve steps below this fraction of the largest bias.
RELATIVE_NOISE = 1e-12


def movie_random_walk_rank(
    ratings: DataFrame, *, passes: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank-style centrality score for each liked movie.

    In each iteration, a movie's score is split evenly among the users who like it, and each user's
    total is split evenly among the movies they like. The scores average 1.
    """
    user_update = Fit(
        lambda _, contribs: contribs, lambda degrees, sums: sums / degrees
    )
    movie_update = Fit(
        lambda _, contribs: contribs, lambda _, sums: 1 - damping + damping * sums
    )
    state = IterationState(ratings.sparkSession, "scores")
    contribution = expr("array(vector[0] / degree)")
    with PackedGraph(transform_per_user(ratings, liked_pairs)) as graph:
        movies = state.save(
            graph.vertices("movie_id").withColumn("vector", array(lit(1.0)))
        )
        for _ in range(passes):
            movies = state.save(
                graph.sweep(
                    movies.withColumn("vector", contribution), user_update, movie_update
                )
            )
    return movies.selectExpr("movie_id", "degree as fan_count", "vector[0] as score")


def reputation_weighted_ratings(
    ratings: DataFrame, *, passes: int = 10, leniency: float = 0.5
) -> DataFrame:
    """Compute each movie's mean rating, down-weighting users who deviate from the consensus.

    Each user has one vote per movie. A user's weight is 1 / (``leniency`` + their mean squared deviation
    from the movies' scores). The first iteration is the unweighted mean.
    """
    user_update = Fit(
        lambda votes, means: (votes - means) ** 2,
        lambda counts, sums: 1 / (leniency + sums / counts),
    )
    movie_update = Fit(
        lambda votes, weights: [weights[0] * votes[0], weights[0]],
        lambda _, sums: [sums[0] / sums[1]],
    )
    state = IterationState(ratings.sparkSession, "scores")
    with PackedGraph(transform_per_user(ratings, mean_votes)) as graph:
        unweighted = materialize(
            graph.vertices("movie_id", avg("vote").alias("plain_avg")), "means"
        )
        movies = unweighted.withColumn("vector", array("plain_avg"))
        for _ in range(passes - 1):
            movies = state.save(graph.sweep(movies, user_update, movie_update))
    weighted = movies.selectExpr("movie_id", "vector[0] as weighted_avg")
    return unweighted.withColumnRenamed("degree", "voter_count").join(
        weighted, "movie_id"
    )


def _aggregate_pair_totals(ratings: DataFrame) -> DataFrame:
    return (
        filter_valid_ratings(ratings, *USER_MOVIE_KEY)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.count("*").alias("times"), F.sum("rating").alias("total"))
    )


def _make_bias_solver(global_mean: float, penalty: float) -> Fit:
    """Build a solver for a vertex's bias and rating count from :func:`_aggregate_pair_totals` and neighbour biases."""

    def compute_edge_terms(
        pair_totals: np.ndarray, vectors: np.ndarray
    ) -> list[np.ndarray]:
        count, total = pair_totals
        return [total - count * (global_mean + vectors[0]), count]

    return Fit(
        compute_edge_terms, lambda _, sums: [sums[0] / (sums[1] + penalty), sums[1]]
    )


def _extract_biases(fitted: DataFrame, bias_column: str) -> DataFrame:
    return fitted.selectExpr(
        fitted.columns[0],
        "bigint(vector[1]) as rating_count",
        f"vector[0] as {bias_column}",
    )


def movie_rater_bias_fit(
    ratings: DataFrame, *, penalty: float = MIN_RATINGS, tolerance: float = 5e-4
) -> DataFrame:
    """Model each rating as the global mean plus a movie bias and a user bias.

    The biases minimise the squared error with L2 regularisation of strength ``penalty``. User and movie
    biases are fitted alternately until no movie bias would change by more than ``tolerance``. Each step is
    extrapolated from the last two (Anderson acceleration), since plain alternation converges slowly when one
    user accounts for most of a movie's ratings. Extrapolation is skipped unless the step norm hits a new minimum.
    """
    state = IterationState(ratings.sparkSession, "biases")
    with PackedGraph(transform_per_user(ratings, _aggregate_pair_totals)) as graph:
        global_mean = graph.links.agg(
            zeroifnull(F.sum("total") / F.sum("times"))
        ).first()[0]
        solver = _make_bias_solver(global_mean, penalty)
        bias_vector = array("bias").alias("vector")

        step = col("step")
        step_delta = col("step") - col("last_step")
        weight = col("rating_count") + penalty
        mixing_coef_expr = try_divide(
            F.sum(weight * step * step_delta), F.sum(weight * step_delta * step_delta)
        )
        max_step_above_noise = F.max(F.abs(step)) - RELATIVE_NOISE * F.max(F.abs("fit"))
        null_double = lit(None).cast("double")
        movies = graph.vertices("movie_id").withColumns(
            {"bias": lit(0.0), "last_fit": null_double, "last_step": null_double}
        )
        movies, min_sq_norm = state.save(movies), inf
        while True:
            refitted = _extract_biases(
                graph.sweep(movies.select("movie_id", bias_vector), solver, solver),
                "fit",
            )
            movies = state.save(
                movies.join(refitted, "movie_id").withColumn(
                    "step", col("fit") - col("bias")
                )
            )
            metrics = (
                max_step_above_noise,
                mixing_coef_expr,
                F.sum(weight * step * step),
            )
            max_step, mixing_coef, sq_norm = movies.agg(
                *map(zeroifnull, metrics)
            ).first()
            if not max_step > tolerance:
                break
            mixing_coef, min_sq_norm = (
                (mixing_coef, sq_norm) if sq_norm < min_sq_norm else (0.0, min_sq_norm)
            )
            extrapolated = col("fit") - zeroifnull(
                mixing_coef * (col("fit") - col("last_fit"))
            )
            movies = movies.select("movie_id", "degree", extrapolated, "fit", step)
            movies = movies.toDF("movie_id", "degree", "bias", "last_fit", "last_step")
        users = state.save(
            _extract_biases(
                graph.fit_users(movies.select("movie_id", bias_vector), solver), "bias"
            )
        )

    def format_biases(kind: str, biases: DataFrame) -> DataFrame:
        key_columns = lit(kind).alias("kind"), col(f"{kind}_id").alias("id")
        return biases.select(
            *key_columns, "rating_count", lit(global_mean).alias("global_mean"), "bias"
        )

    return format_biases("movie", movies).union(format_biases("user", users))
