"""Pack documents into as few fixed-length sequences as possible using a grouping genetic algorithm.

Documents are tokenized once, and packing uses only their lengths. Pieces are sorted by length and assigned
round-robin to pools of bounded size, so every pool has the same length distribution. Each pool evolves on
several islands, each of which is a Spark group. After an epoch, every island's best packing migrates to the
next island in a ring topology, through the shuffle that starts the next epoch. All randomness is seeded by
pool, island and epoch, so task retries are deterministic.

A *genome* is an array mapping each piece in a pool to a bin id. Bin ids are contiguous and start at 0.
"""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from reeltally.llm.batches import rebatch_by_text_size
from reeltally.llm.corpus import map_texts
from reeltally.llm.tokenization import Encoder, split_into_chunks, read_tokenizer
from reeltally.operators.layout import repartition_by_chunk
from reeltally.operators.ranking import add_global_row_number
from reeltally.scratch import materialize

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)

# Only the first row of each island stores the pool's piece lengths.
POPULATION_SCHEMA = (
    "island int, lengths array<int>, genome array<int>, bins bigint, spread bigint"
)

DISPLACED = -1


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Work per pool is fixed, so total cost scales linearly with document count."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 16
    seed: int = 0


class Packing(NamedTuple):
    """A genome and its cost, which compares bin count first and free space fragmentation second."""

    cost: tuple[int, int]
    genome: np.ndarray
    fills: np.ndarray


class Island:
    """The genetic operators for one pool of pieces."""

    MAX_CHANGED_SHARE = 0.1

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng

    def _fills(self, genome: np.ndarray) -> np.ndarray:
        return np.bincount(genome - DISPLACED, self.lengths)[1:].astype(np.int64)

    def rated(self, genome: np.ndarray) -> Packing:
        """Renumber the bins of a fully assigned genome contiguously and compute its cost."""
        fills = self._fills(genome)
        genome = (np.cumsum(fills > 0, dtype=np.int32) - 1)[genome]
        fills = fills[fills > 0]
        return Packing((len(fills), -int(fills @ fills)), genome, fills)

    def best_fit(self, genome: np.ndarray, disorder: float = 0.0) -> Packing:
        """Pack unassigned pieces with best-fit-decreasing. ``disorder`` adds random jitter to the sort order."""
        unassigned = np.flatnonzero(genome == DISPLACED)
        priority = self.lengths[unassigned] * (
            1 + disorder * self.random.random(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        free_space = self.capacity - self._fills(genome)
        open_ids = np.flatnonzero((free_space > 0) & (free_space < self.capacity))
        open_bins = sorted(zip(free_space[open_ids].tolist(), open_ids.tolist()))
        num_bins = len(free_space)
        assignments = []
        for length in self.lengths[unassigned].tolist():
            index = bisect_left(open_bins, (length,))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, num_bins)
            )
            num_bins = max(num_bins, bin_id + 1)
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        genome[unassigned] = assignments
        return self.rated(genome)

    def fill_exactly(self, genome: np.ndarray) -> np.ndarray:
        """Group each unassigned piece, longest first, with one or two others if they fill a bin exactly.

        This gives the population well-filled bins that best fit would never find.
        """
        pieces_by_length, bin_ids = defaultdict(list), count(genome.max() + 1)
        unassigned = self.random.permutation(np.flatnonzero(genome == DISPLACED))
        for piece, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist()
        ):
            pieces_by_length[length].append(piece)
        # Bitsets of the available lengths and the free space each leaves. Length 0 is a sentinel for no piece.
        length_bits, space_bits = sum(
            1 << length for length in [0, *pieces_by_length]
        ), sum(1 << self.capacity - size for size in pieces_by_length)

        def pop_piece(length: int) -> int:
            nonlocal length_bits, space_bits
            if len(pieces_by_length[length]) == 1:
                length_bits, space_bits = (
                    length_bits ^ 1 << length,
                    space_bits ^ 1 << self.capacity - length,
                )
            return pieces_by_length[length].pop()

        while longest := length_bits.bit_length() - 1:
            piece, remaining = pop_piece(longest), self.capacity - longest
            if (
                candidate_bits := length_bits
                & (space_bits >> longest)
                & ((1 << (remaining + 1) // 2) - 1)
            ):
                shorter = 0 if candidate_bits & 1 else candidate_bits.bit_length() - 1
                genome[
                    [
                        piece,
                        *map(pop_piece, filter(None, [shorter, remaining - shorter])),
                    ]
                ] = next(bin_ids)
        return genome

    def child(self, receiver: Packing, donor: Packing) -> Packing:
        """Create a child by crossover: copy well-filled donor bins into the receiver, then repair the genome.

        Receiver bins that lose a piece are unpacked and repacked. As a mutation, so are some underfilled bins.
        """
        well_filled = np.flatnonzero(donor.fills >= donor.fills.mean())
        is_injected = np.isin(
            donor.genome,
            self.random.choice(well_filled, self._some_of(len(well_filled))),
        )
        mutation_scores = (self.capacity - receiver.fills) * self.random.random(
            len(receiver.fills)
        )
        removed_bins = [
            *receiver.genome[is_injected],
            *np.argsort(-mutation_scores)[: self._some_of(len(mutation_scores))],
        ]
        genome = np.where(
            np.isin(receiver.genome, removed_bins), DISPLACED, receiver.genome
        )
        genome[is_injected] = len(receiver.fills) + donor.genome[is_injected]
        return self.best_fit(
            self.fill_exactly(genome) if self.random.random() < 0.5 else genome
        )

    def _some_of(self, num_bins: int) -> int:
        """Sample the number of bins to change from a log-uniform distribution, which favours small values."""
        return int((4 + num_bins * self.MAX_CHANGED_SHARE) ** self.random.random())

    def _founder(self, index: int) -> Packing:
        """Build an initial packing. Index 0 is best-fit-decreasing; others add exact filling, jitter or both."""
        genome = np.full(len(self.lengths), DISPLACED)
        return self.best_fit(
            self.fill_exactly(genome) if index % 2 else genome,
            disorder=0.2 * (index // 2),
        )

    def evolve(
        self, genomes: list[np.ndarray], population_size: int, num_children: int
    ) -> list[Packing]:
        """Run one epoch and return the population, best first. Initialize it if ``genomes`` is empty."""
        population = list(map(self.rated, genomes)) or list(
            map(self._founder, range(population_size))
        )
        population = self._fittest(population, population_size)
        min_bins = ceil(self.lengths.sum() / self.capacity)
        for _ in range(num_children):
            if len(population[0].fills) == min_bins:
                break
            receiver, donor = np.sort(self.random.integers(len(population), size=2))
            population = self._fittest(
                [self.child(population[receiver], population[donor]), *population],
                population_size,
            )
        return population

    @staticmethod
    def _fittest(population: list[Packing], population_size: int) -> list[Packing]:
        """Deduplicate packings by cost and return the ``population_size`` with the lowest cost."""
        by_cost = {packing.cost: packing for packing in reversed(population)}
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]


def _make_epoch_fn(
    epoch: int, capacity: int, evolution: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves one island and migrates a copy of its best packing to the pool's next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        island_id = table["island"][0].as_py()
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        genomes = sorted(
            (genome.values.to_numpy() for genome in table["genome"].drop_null()),
            key=np.ndarray.tobytes,
        )
        rng = np.random.default_rng([evolution.seed, island_id, epoch])
        population = Island(lengths, capacity, rng).evolve(
            genomes, evolution.population, evolution.children_per_epoch
        )
        next_island_id = (
            island_id
            - island_id % evolution.islands
            + (island_id + 1) % evolution.islands
        )
        packings = [*population, population[0]]
        return pa.table(
            {
                "island": pa.array(
                    [island_id] * len(population) + [next_island_id], pa.int32()
                ),
                "lengths": pa.array(
                    [lengths] + [None] * len(population), pa.list_(pa.int32())
                ),
                "genome": pa.array(
                    [packing.genome for packing in packings], pa.list_(pa.int32())
                ),
                "bins": [packing.cost[0] for packing in packings],
                "spread": [packing.cost[1] for packing in packings],
            }
        )

    return evolve_island


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the output of :func:`split_documents`.

    No pool uses more sequences than best-fit-decreasing would. The result is independent of input row order.
    """
    materialized_df = materialize(
        pieces.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    numbered_df = add_global_row_number(
        materialized_df, [desc("length"), *materialized_df.columns], "number"
    )
    full_df = numbered_df.filter(col("length") == capacity)
    partial_df = numbered_df.filter(col("length") < capacity)
    pool_count = max(ceil(partial_df.count() / evolution.pool_size), 1)
    members = sort_array(collect_list(struct("number", *pieces.columns))).alias(
        "members"
    )
    pools_df = partial_df.groupBy(
        (col("number") % pool_count).cast("int").alias("pool")
    ).agg(members)

    first_island = col("pool") * evolution.islands
    population_df = pools_df.select(
        explode(sequence(first_island, first_island + evolution.islands - 1)).alias(
            "island"
        ),
        col("members.length").cast("array<int>").alias("lengths"),
        lit(None).cast("array<int>").alias("genome"),
    )
    for epoch in range(evolution.epochs):
        islands = repartition_by_chunk(
            population_df, "island", pool_count * evolution.islands
        ).groupBy("island")
        population_df = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, evolution), POPULATION_SCHEMA
        )
    pool_id = (col("island") / evolution.islands).cast("int").alias("pool")
    best_genomes_df = population_df.groupBy(pool_id).agg(
        F.min(struct("bins", "spread", "genome"))["genome"].alias("bin")
    )

    assignments_df = pools_df.join(best_genomes_df, "pool").select(
        "pool", inline(arrays_zip("members", "bin"))
    )
    bin_window = Window.partitionBy("pool", "bin").orderBy("number")
    packed_df = assignments_df.select("pool", "bin", "members.*").select(
        *pieces.columns,
        F.min("number").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )
    return packed_df.union(
        full_df.select(*pieces.columns, "number", lit(0).cast("bigint"))
    )


def split_documents(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Each output row includes the CRC-32 of the piece's 32-bit token ids.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in rebatch_by_text_size(batches):
            token_ids, bounds = encoder.encode(batch["text"], end_id)
            pieces = split_into_chunks(np.diff(bounds), capacity)
            piece_tokens = np.split(
                token_ids.astype("<u4"), np.cumsum(pieces.length)[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.document),
                    "piece": pieces.number.astype(np.int32),
                    "start": pieces.start,
                    "length": pieces.length,
                    "ids_crc32": np.fromiter(map(zlib.crc32, piece_tokens), np.int64),
                }
            )

    return map_texts(documents, split_batches, PIECES_SCHEMA)


def pack_documents(
    documents: DataFrame,
    *,
    sequence_length: int = 2048,
    end_id: int = 0,
    evolution: EvolutionConfig = EvolutionConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents and return one row per piece: the ``PIECES_SCHEMA`` columns, ``sequence_id`` and ``offset``.

    Only documents longer than ``sequence_length`` are split, and only their first piece can be shorter than that.
    Null or empty text yields only ``end_id``. Rows with null or duplicate ids are packed normally, ties in length
    are broken by id, and other columns are ignored. Empty input returns no rows.
    """
    return pack_pieces(
        split_documents(documents, sequence_length, end_id, tokenizer_path),
        sequence_length,
        evolution,
    )
