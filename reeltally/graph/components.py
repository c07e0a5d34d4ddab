"""Connected components of the rating graph."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reeltally.operators.joins import lookup
from reeltally.operators.ranking import assign_ordered_ids
from reeltally.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings
from reeltally.scratch import IterationState, materialize

# Pickle the batch function by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each edge batch, proposing the minimum-key node of each local component as its leader."""
    for batch in batches:
        endpoint_keys = np.concatenate([batch["key_a"], batch["key_b"]])
        keys, first_indices, inverse_indices = np.unique(
            endpoint_keys, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([batch["a"], batch["b"]])[first_indices]
        (a, b), root = np.split(inverse_indices, 2), np.arange(len(keys))
        while np.any(root[a] != root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while np.any(root != root[root]):
                root = root[root]
        yield pa.record_batch({"node": nodes, "leader": nodes[root], "key": keys[root]})


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup(df, leaders.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``leader``, given undirected edges between 64-bit IDs ``a`` and ``b``.

    Each iteration merges every node into its best candidate leader and rewrites the edges to connect the
    leaders. The first iteration prefers low IDs, which does nearly all the work if high-degree nodes have them.
    Later iterations prefer low hashes, which contracts any graph by a constant factor; xxhash64 is
    collision-free on 64-bit integers. The iteration count is therefore logarithmic in the graph's size,
    regardless of its diameter.
    """
    state = IterationState(edges.sparkSession, "edges")
    edges = state.save(edges.select("a", "b").distinct())
    levels = []
    while not levels or not edges.isEmpty():
        keys = {
            f"key_{end}": xxhash64(lit(len(levels)), end) if levels else col(end)
            for end in "ab"
        }
        candidates = edges.withColumns(keys).mapInArrow(
            _propose_leaders, "node bigint, leader bigint, key bigint"
        )
        levels.append(
            materialize(
                candidates.groupBy("node").agg(min_by("leader", "key").alias("leader")),
                "leaders",
            )
        )
        merged = _relabel_nodes(
            _relabel_nodes(edges, "a", levels[-1]), "b", levels[-1]
        ).filter("a <> b")
        edges = state.save(
            merged.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    components = levels.pop()
    while levels:
        components = _relabel_nodes(levels.pop(), "leader", components)
    return components


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return each rated movie's connected component, with the component's movie and user counts.

    Linking each user's movies only to the most rated of them gives the same connectivity as linking
    every pair. A component is identified by its smallest ``movie_id``.
    """
    user_movies = filter_valid_ratings(ratings, *USER_MOVIE_KEY).select(*USER_MOVIE_KEY)
    nodes = assign_ordered_ids(
        user_movies.groupBy("movie_id").count(), [desc("count"), "movie_id"], "node"
    ).drop("count")
    edges = lookup(user_movies, nodes, "movie_id")
    user_hubs = materialize(
        edges.groupBy("user_id").agg(F.min("node").alias("home")), "homes"
    )
    leaders = connected_components(
        lookup(edges, user_hubs, "user_id").select("node", "home").toDF("a", "b")
    )
    user_counts = user_hubs.groupBy(col("home").alias("node")).count()
    movies = materialize(
        nodes.join(leaders, "node").join(user_counts, "node", "left"), "components"
    )
    component_stats = movies.groupBy("leader").agg(
        F.min("movie_id").alias("component_id"),
        count("*").alias("component_movies"),
        F.sum("count").alias("component_users"),
    )
    return lookup(movies, component_stats, "leader").select(
        "movie_id", *component_stats.columns[1:]
    )
