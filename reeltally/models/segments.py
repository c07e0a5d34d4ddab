"""User segmentation by genre distribution. Profiles are sparse, so any number of genres is supported."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    from_json,
    inline,
    lit,
    sort_array,
    split,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from reeltally.operators.dimensions import explode_genres, genre_sets
from reeltally.operators.joins import join_dimension, lookup
from reeltally.operators.ranking import add_global_row_number
from reeltally.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings
from reeltally.operators.users import transform_per_user
from reeltally.scratch import materialize

# Clustering has converged once an iteration reassigns at most this fraction of users.
CONVERGENCE_THRESHOLD = 0.01


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column from its serialized form (type 0 is sparse), as MLlib has no function for this."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def build_genre_profiles(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Compute each user's genre distribution over the distinct movies they rated. Genres are indexed in name order.

    ``profile`` holds a (``code``, ``share``) pair per genre of the user, and ``features`` is the same data as a vector.
    """
    movie_genres = materialize(explode_genres(genre_sets(movies)), "genres")
    genre_codes = add_global_row_number(
        movie_genres.select("genre").distinct(), ["genre"]
    ).selectExpr("genre", "int(place - 1) as code")
    codes_per_movie = (
        lookup(movie_genres, genre_codes, "genre")
        .groupBy("movie_id")
        .agg(collect_list("code").alias("codes"))
    )

    def aggregate_profiles(df: DataFrame) -> DataFrame:
        user_movie_genres = (
            df.select(*USER_MOVIE_KEY, "codes")
            .distinct()
            .withColumn("code", explode("codes"))
        )
        per_user_counts = (
            user_movie_genres.groupBy("user_id", "code").count().groupBy("user_id")
        )
        counts = sort_array(collect_list(struct("code", "count"))).alias("counts")
        shares = expr(
            "transform(counts, own -> struct(own.code as code, own.count / total as share)) as profile"
        )
        return per_user_counts.agg(counts, F.sum("count").alias("total")).select(
            "user_id", shares
        )

    profiles = transform_per_user(
        join_dimension(
            filter_valid_ratings(ratings, *USER_MOVIE_KEY), codes_per_movie, "movie_id"
        ),
        aggregate_profiles,
        probe=ratings,
    )
    return profiles.withColumn(
        "features",
        _sparse_vector(genre_codes.count(), col("profile.code"), col("profile.share")),
    )


def _initial_centroids(
    profiles: DataFrame, num_clusters: int, sample_size: int, seed: int
) -> np.ndarray:
    """Fit centroids on the ``sample_size`` distinct profiles with the lowest hashes, sorted for determinism."""
    profile_hash = xxhash64(lit(seed), "profile")
    # Grouping sorts entire profiles, so prefilter the candidates using only their hashes.
    hash_cutoff = (
        profiles.select(profile_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(sample_size)
        .agg(F.max("lot"))
        .first()[0]
    )
    candidates = profiles.filter(profile_hash <= hash_cutoff).groupBy("profile")
    distinct_profiles = candidates.agg(
        first("features").alias("features"), count("*").alias("users")
    )
    sample = materialize(
        distinct_profiles.orderBy(profile_hash, "profile").limit(sample_size), "drawn"
    )
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=2e-3, weightCol="users")
    return np.array(
        kmeans.fit(sample.coalesce(1).sortWithinPartitions("profile")).clusterCenters()
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Compute squared distances from ``profile`` by adjusting each centroid's squared norm for the user's genres."""

    def squared_distance_to(centroid: np.ndarray) -> Column:
        means = split(lit(",".join(map(str, centroid))), ",").cast("array<double>")
        squared_norm = lit(float(centroid @ centroid))
        return aggregate(
            "profile",
            squared_norm,
            lambda acc, entry: acc
            + entry.share * (entry.share - 2 * means[entry.code]),
        )

    return array(*map(squared_distance_to, centroids))


def _assign_clusters(
    profiles: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    """Add the squared ``distances`` to all centroids, and the index of the nearest one as ``output_col``."""
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    return profiles.withColumn("distances", _squared_distances(centroids)).withColumn(
        output_col, nearest
    )


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's mean. Shares sum to 1 per user, so their total counts users. Empty clusters are unchanged."""
    shares = assignments.select("cluster_id", inline("profile")).groupBy(
        "cluster_id", "code"
    )
    cluster_ids, genre_codes, share_totals = (
        column.to_numpy() for column in shares.sum("share").toArrow().columns
    )
    sums = np.zeros_like(centroids)
    sums[cluster_ids, genre_codes] = share_totals
    user_counts = sums.sum(axis=1, keepdims=True).round()
    return np.divide(sums, user_counts, out=centroids.copy(), where=user_counts > 0)


def user_taste_clusters(
    ratings: DataFrame,
    *,
    movies: DataFrame,
    num_clusters: int = 8,
    init_sample_size: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Cluster users' genre profiles with k-means. ``distance`` is measured to the centroid of the user's cluster.

    Centroids are initialized from at most ``init_sample_size`` profiles, sampled by hash so that the segments don't
    depend on the partitioning. They are then refined over all users until convergence.
    """
    profiles = materialize(build_genre_profiles(ratings, movies=movies), "profiles")
    if profiles.isEmpty():
        return profiles.select(
            "user_id", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    centroids = _initial_centroids(profiles, num_clusters, init_sample_size, seed)
    reassigned_fraction = 1.0
    while reassigned_fraction > CONVERGENCE_THRESHOLD:
        assignments = _assign_clusters(profiles, centroids, "cluster_id")
        centroids = _update_centroids(assignments, centroids)
        assignments = _assign_clusters(assignments, centroids, "next_id")
        reassigned_fraction = assignments.agg(
            expr("avg(int(cluster_id <> next_id))")
        ).first()[0]
    return assignments.selectExpr(
        "user_id", "cluster_id", "sqrt(greatest(distances[cluster_id], 0)) as distance"
    )
