"""Find accounts that rated nearly the same movies, a sign of one person using multiple accounts.

Identical movie sets are deduplicated first, so each group of duplicates is compared only once.
A prefix-filter join (Xiao et al., 2008) then runs on triples of movies (Wang et al., 2016). With each set
sorted by ascending movie popularity, two similar sets share several movies in their prefixes. Prefixes are
hashed into few enough buckets that some bucket must contain three of the shared movies. Only sets that share
such a triple become candidate pairs, and there are no false negatives.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from reeltally.operators.joins import (
    join_dimension,
    explode_salts,
    lookup,
    assign_salt,
    salt_bucket_count,
)
from reeltally.operators.layout import repartition_by_keys
from reeltally.operators.ratings import rated_pairs
from reeltally.operators.users import add_user_row_number, transform_per_user
from reeltally.scratch import materialize

# Movies per join signature. Fewer are used if sets can qualify with a smaller overlap.
SIGNATURE_MOVIES = 3

# A set gets one hash bucket per at least this many movies of required overlap, which keeps the buckets small.
SHARED_PER_GROUP = 7

# Target rows per salt bucket: in a salted join, each row matches about this many rows per task.
SLICE_ROWS = 1_000


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator)


def _add_column_suffix(rows: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({column: f"{column}_{suffix}" for column in columns})


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, group_size_col: str, right_id_col: str
) -> DataFrame:
    """Join on ``key``, salting skewed keys of ``right``. Both sides must contain ``group_size_col``."""
    num_salts = salt_bucket_count(col(group_size_col), SLICE_ROWS)
    salted_right = right.withColumn("slice", assign_salt(num_salts, right_id_col)).drop(
        group_size_col
    )
    return lookup(
        left.withColumn("slice", explode_salts(num_salts)), salted_right, [key, "slice"]
    )


def _set_hash() -> Column:
    return bit_xor(xxhash64(lit(0), "movie_id")).alias("hash")


def _deduplicate_movie_sets(user_movies: DataFrame, min_movies: int) -> DataFrame:
    """Map accounts with at least ``min_movies`` to their movie set's canonical account (``set``) and account count.

    Hash matches are verified to rule out collisions. An account whose movies differ from its match maps to itself.
    """
    accounts = (
        user_movies.groupBy("user_id")
        .agg(count("*").alias("size"), _set_hash())
        .filter(col("size") >= min_movies)
    )
    canonical_ids = accounts.groupBy("size", "hash").agg(F.min("user_id").alias("set"))
    candidates = materialize(
        lookup(accounts, canonical_ids, ["size", "hash"]).drop("hash"), "copies"
    )
    candidate_movies = join_dimension(
        user_movies, candidates.filter("user_id <> set"), "user_id"
    )
    unmatched = lookup(
        candidate_movies,
        user_movies.selectExpr("user_id as set", "movie_id"),
        ["set", "movie_id"],
        "left_anti",
    )
    collisions = unmatched.selectExpr("user_id", "user_id as own_set").distinct()
    resolved = candidates.join(collisions, "user_id", "left")
    resolved = materialize(
        resolved.selectExpr("user_id as user", "coalesce(own_set, set) as set", "size"),
        "copies",
    )
    return lookup(
        resolved, resolved.groupBy("set").agg(count("*").alias("copies")), "set"
    )


def _rank_movies_by_rarity(user_movies: DataFrame, sets: DataFrame) -> DataFrame:
    """Rank the movies of each ``set`` by ascending popularity, storing the rank in ``place``."""
    popularity = user_movies.groupBy("movie_id").agg(count("*").alias("popularity"))
    elements = join_dimension(
        join_dimension(
            user_movies, sets.selectExpr("set as user_id", "size"), "user_id"
        ),
        popularity,
        "movie_id",
    )
    ranked = add_user_row_number(
        elements, ["popularity", "movie_id"], probe=user_movies
    )
    return ranked.selectExpr("user_id as set", "size", "movie_id", "place")


def _build_signatures(
    elements: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Hash each combination of ``width`` prefix movies in a bucket, flagging those valid for a pair's smaller set.

    A pair uses the smaller set's bucket count, so each set is bucketed for every size that could match it.
    """
    size = col("size")
    num_buckets = expr("shiftleft(1, level)")

    def get_level(set_size: Column) -> Column:
        return floor(
            log2(
                greatest(_ceil_fraction(set_size, threshold) / SHARED_PER_GROUP, lit(1))
            )
        ).cast("int")

    def is_in_prefix(min_overlap_ratio: Fraction) -> Column:
        return (
            col("place")
            <= size
            - _ceil_fraction(size, min_overlap_ratio)
            + (width - 1) * num_buckets
            + 1
        )

    levels = sequence(get_level(_ceil_fraction(size, threshold)), get_level(size))
    prefixes = elements.withColumn("level", explode(levels)).filter(
        is_in_prefix(threshold)
    )
    as_smaller = (col("level") == get_level(size)) & is_in_prefix(
        2 * threshold / (1 + threshold)
    )
    grouped = prefixes.groupBy(
        "set", "size", "level", assign_salt(num_buckets, "movie_id")
    )
    df = grouped.agg(
        sort_array(
            collect_list(struct("place", "movie_id", as_smaller.alias("as_smaller")))
        )
    )
    df = df.select(
        "set", "size", xxhash64("level").alias("signature"), df[-1].alias("later")
    )
    for _ in range(width):
        df = df.select("set", "size", "signature", "later", posexplode("later")).select(
            "set",
            "size",
            xxhash64("signature", "col.movie_id").alias("signature"),
            F.slice("later", col("pos") + 2, F.size("later")).alias("later"),
            "col.as_smaller",
        )
    return df.drop("later")


def _join_on_signatures(signatures: DataFrame) -> DataFrame:
    """Self-join sets on ``signature``, requiring the ``as_smaller`` flag for ``set_a``."""
    # Nearly all signatures are unique, so pre-aggregating the counts would only add a second shuffle.
    window = Window.partitionBy("signature")
    counts = {
        "crowd": count_if("as_smaller").over(window),
        "sets": count("*").over(window),
    }
    with_counts = repartition_by_keys(
        signatures, signatures.count(), "signature"
    ).withColumns(counts)
    shared_signatures = materialize(
        with_counts.filter("crowd > 0 and sets > 1").drop("sets"), "shared"
    )
    smaller, larger = (
        _add_column_suffix(df.drop("as_smaller"), side, "set", "size")
        for side, df in (
            ("a", shared_signatures.filter("as_smaller")),
            ("b", shared_signatures),
        )
    )
    return _salted_join(larger, smaller, "signature", "crowd", "set_a")


def _generate_candidate_pairs(
    elements: DataFrame, threshold: Fraction, min_movies: int
) -> DataFrame:
    """Return the distinct set pairs that pass the prefix and size filters, with the smaller set first."""
    width = max(min(SIGNATURE_MOVIES, ceil(threshold * min_movies)), 1)
    matches = _join_on_signatures(
        materialize(_build_signatures(elements, threshold, width), "signatures")
    )
    is_ordered = expr("size_a < size_b or (size_a = size_b and set_a < set_b)")
    candidates = matches.filter(
        is_ordered & (col("size_a") >= _ceil_fraction(col("size_b"), threshold))
    )
    return candidates.select("set_a", "set_b", "size_a", "size_b").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep those that meet the Jaccard threshold."""
    movies_a, movies_b = (
        _add_column_suffix(elements.select("set", "movie_id"), side, "set")
        for side in "ab"
    )
    shared_movies = lookup(
        lookup(candidates, movies_a, "set_a"), movies_b, ["set_b", "movie_id"]
    )
    intersection_size = col("common_movies")
    union_size = expr("size_a + size_b - common_movies")
    overlaps = shared_movies.groupBy(candidates.columns).agg(
        count("*").alias("common_movies")
    )
    similar = overlaps.filter(
        intersection_size >= _ceil_fraction(union_size, threshold)
    )
    return similar.select(
        "set_a",
        "set_b",
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def lookalike_raters(
    ratings: DataFrame, *, min_similarity: float = 0.7, min_movies: int = 10
) -> DataFrame:
    """Find all account pairs with at least ``min_movies`` each and Jaccard similarity >= ``min_similarity``."""
    threshold = Fraction(str(min_similarity))
    user_movies = materialize(transform_per_user(ratings, rated_pairs), "rated")
    accounts = materialize(_deduplicate_movie_sets(user_movies, min_movies), "accounts")
    sets = accounts.filter(col("user") == col("set")).drop("user")
    elements = materialize(_rank_movies_by_rarity(user_movies, sets), "elements")

    similar = _verify_candidate_pairs(
        _generate_candidate_pairs(elements, threshold, min_movies), elements, threshold
    )
    similar = similar.union(
        sets.filter(col("copies") > 1).select("set", "set", "size", lit(1.0))
    )
    similar = lookup(
        similar, _add_column_suffix(sets.select("set", "copies"), "b", "set"), "set_b"
    )
    with_user_a = lookup(
        similar,
        _add_column_suffix(accounts.select("user", "set"), "a", "user", "set"),
        "set_a",
    )
    pairs = _salted_join(
        with_user_a,
        _add_column_suffix(accounts, "b", "user", "set"),
        "set_b",
        "copies",
        "user_b",
    )
    return pairs.filter("set_a <> set_b or user_a < user_b").select(
        least("user_a", "user_b").alias("user_a"),
        greatest("user_a", "user_b").alias("user_b"),
        "common_movies",
        "similarity",
    )
