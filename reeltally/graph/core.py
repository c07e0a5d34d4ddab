"""The k-core of the rating graph."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, zeroifnull

from reeltally.functions.scores import MIN_RATINGS, sum_totals, avg_rating
from reeltally.graph.bipartite import RatingGraph
from reeltally.operators.ratings import USER_MOVIE_KEY, user_movie_totals
from reeltally.scratch import IterationState

# Broadcast the degree decrements if a step removes at most this many edges.
MAX_BROADCAST_REMOVALS = 200_000


class _Side:
    """One side of the bipartite graph (users or movies), with each vertex's remaining degree in ``partners``."""

    def __init__(self, graph: RatingGraph, key: str, minimum: int):
        self.key = key
        self._graph = graph
        self._leaves = col("partners") < minimum
        self._state = IterationState(graph.links.sparkSession, "partners")
        self.store(graph.vertices(key).withColumn("partners", col("degree")))

    def store(self, vertices: DataFrame) -> None:
        """Save the vertices and, in the same pass, count the edges of those below the minimum degree."""
        observation = Observation()
        edge_count = F.sum(when(self._leaves, col("degree"))).alias("links")
        self.vertices = self._state.save(vertices.observe(observation, edge_count))
        self.leaving_links = observation.get["links"] or 0

    def peel_from(self, other: "_Side") -> None:
        """Drop vertices below the minimum degree and update neighbour degrees. Only removed edges are shuffled."""
        if not self.leaving_links:
            return
        decrements = (
            self._graph.spread(self.vertices.filter(self._leaves), self.key)
            .groupBy(other.key)
            .count()
        )
        decrements = (
            broadcast(decrements)
            if self.leaving_links <= MAX_BROADCAST_REMOVALS
            else decrements
        )
        remaining = col("partners") - zeroifnull("count")
        other.store(
            other.vertices.join(decrements, other.key, "left")
            .withColumn("partners", remaining)
            .drop("count")
        )
        self.vertices, self.leaving_links = self.vertices.filter(~self._leaves), 0


def dense_rating_core(ratings: DataFrame, *, minimum: int = MIN_RATINGS) -> DataFrame:
    """Compute mean movie ratings in the k-core, the largest subgraph where every degree is at least ``minimum``.

    Users and movies below the minimum degree are alternately removed until convergence.
    """
    with RatingGraph(user_movie_totals(ratings)) as graph:
        users, movies = (_Side(graph, key, minimum) for key in USER_MOVIE_KEY)
        while users.leaving_links or movies.leaving_links:
            users.peel_from(movies)
            movies.peel_from(users)
        totals = graph.state.save(
            graph.to_movies(users.vertices, *sum_totals()).filter(
                col("degree") >= minimum
            )
        )
    return totals.select(
        "movie_id", col("degree").alias("core_raters"), "rating_count", avg_rating()
    )
