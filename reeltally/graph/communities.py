"""Community detection that groups movies into implicit genres by shared audience."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64, zeroifnull

from reeltally.graph.bipartite import RatingGraph
from reeltally.operators.joins import lookup
from reeltally.operators.layout import repartition_by_keys
from reeltally.operators.ratings import rated_pairs

log = logging.getLogger(__name__)

# Maximum number of edges per user or movie to process in a single task.
MAX_COLLECTED_EDGES = 50_000


def _init_user_communities(graph: RatingGraph) -> DataFrame:
    """Label users by the MinHash of their movies: two match with probability equal to their Jaccard similarity."""
    return graph.vertices("user_id", F.min(xxhash64("movie_id")).alias("community"))


def _assign_communities(
    graph: RatingGraph, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Assign each target vertex to the source community that maximises observed minus expected edges.

    One DataFrame holds users and the other movies. Each has the vertex ID as its first column, and a ``degree``.
    Edges of low-degree targets are shuffled once. Those of hot keys are pre-aggregated map-side to avoid skew.
    """
    source_key = sources.columns[0]
    target_key = targets.columns[0]
    shares = sources.groupBy("community").agg(
        (F.sum("degree") / graph.link_count).alias("share")
    )
    edges = graph.spread(lookup(sources, shares, "community"), source_key)
    edges = edges.select(target_key, "community", "share")

    def count_edges(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns).agg(count("*").alias("links"))

    def select_best(candidates: DataFrame) -> DataFrame:
        surplus = (col("links") - col("degree") * col("share")).alias("surplus")
        best = candidates.groupBy(target_key, "degree").agg(
            F.max(struct(surplus, "community", "links")).alias("best")
        )
        return best.select(target_key, "degree", "best.*")

    def repartition_and_select_best(df: DataFrame) -> DataFrame:
        degree = F.sum("links").over(Window.partitionBy(target_key))
        return select_best(
            count_edges(
                repartition_by_keys(df, graph.link_count, target_key)
            ).withColumn("degree", degree)
        )

    if graph.top_degree(target_key) <= MAX_COLLECTED_EDGES:
        return repartition_and_select_best(edges)
    hot_keys = broadcast(
        targets.filter(col("degree") > MAX_COLLECTED_EDGES).select(target_key, "degree")
    )
    hot_assignments = select_best(
        count_edges(edges.join(hot_keys, target_key, "left_semi")).join(
            hot_keys, target_key
        )
    )
    return repartition_and_select_best(
        edges.join(hot_keys, target_key, "left_anti")
    ).union(hot_assignments)


def movie_communities(ratings: DataFrame, *, min_gain: float = 0.005) -> DataFrame:
    """Assign each rated movie to a community, identified by the ID of its most-rated movie.

    Users and movies are alternately reassigned to the community that maximises bipartite modularity
    (Barber, 2007). Modularity never decreases, and iteration stops when the gain is at most
    ``min_gain``. Subtracting expected edges prevents a popular movie from merging all communities, and
    the number of communities needn't be specified.

    ``community_movies`` is the community's size, and ``audience_share`` the fraction of the movie's
    raters who belong to it.
    """
    with RatingGraph(rated_pairs(ratings)) as graph:
        movies = graph.state.save(graph.vertices("movie_id"))
        users, prev_modularity = graph.state.save(_init_user_communities(graph)), 0.0
        while True:
            movies = graph.state.save(_assign_communities(graph, users, movies))
            modularity = movies.agg(
                zeroifnull(F.sum("surplus") / F.sum("degree"))
            ).first()[0]
            log.info("modularity %.4f", modularity)
            if modularity - prev_modularity <= min_gain:
                break
            users, prev_modularity = (
                graph.state.save(_assign_communities(graph, movies, users)),
                modularity,
            )
    communities = movies.groupBy("community").agg(
        F.min(struct(-col("degree"), "movie_id"))["movie_id"].alias("community_id"),
        count("*").alias("community_movies"),
    )
    return lookup(movies, communities, "community").select(
        "movie_id",
        "community_id",
        "community_movies",
        col("degree").alias("rater_count"),
        (col("links") / col("degree")).alias("audience_share"),
    )
