"""Packing places every piece without gaps, and the genetic algorithm improves on its initial solution."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from reeltally.llm import genetic_packing
from reeltally.llm.genetic_packing import EvolutionConfig, pack_documents, pack_pieces
from reeltally.llm.token_shards import best_fit_decreasing
from tests.comparing import assert_rows, rows_of
from tests.llm.made_up import (
    edge_case_rows,
    make_documents_df,
    reference_token_ids,
    generate_prose,
)
from tests.made_up import make_df


def sequence_count(packed: pa.Table, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in packed.sort_by("offset").to_pylist():
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_piece_of_edge_case_rows_is_packed_exactly_once(spark):
    rows = [
        *edge_case_rows(),
        *((100 + n, generate_prose(n, n % 70)) for n in range(200)),
        *[(None, "a tie")] * 100,
    ]
    packed = pack_documents(
        make_documents_df(spark, rows),
        sequence_length=96,
        evolution=EvolutionConfig(pool_size=100),
    ).toArrow()
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -96))):
            start = max(end - 96, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert_rows(packed.drop(["sequence_id", "offset"]), expected)
    assert sequence_count(packed, 96) <= sum(piece[3] for piece in expected) / 96 + 6


def test_evolution_beats_best_fit_decreasing_regardless_of_row_order(spark):
    rng = random.Random(0)
    length_pairs = [(rng.randint(38, 49), rng.randint(25, 30)) for _ in range(40)]
    lengths = [
        length
        for first, second in length_pairs
        for length in (first, second, 100 - first - second)
    ]
    pieces_df = make_df(spark, doc_id=range(120), length=lengths)
    packed, packed_repartitioned = (
        pack_pieces(
            df, 100, EvolutionConfig(population=8, children_per_epoch=300)
        ).toArrow()
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert (
        40
        <= sequence_count(packed, 100)
        < len(set(best_fit_decreasing(np.array(lengths), 100)[0]))
    )
    assert_rows(packed_repartitioned, rows_of(packed))


def test_best_packing_migrates_to_next_island_in_pool_ring():
    genome = pa.nulls(1, pa.list_(pa.int32()))
    island_table = pa.table(
        {"island": [5], "lengths": [list(range(30, 70))], "genome": genome}
    )
    *population, migrant = genetic_packing._make_epoch_fn(
        0, 100, EvolutionConfig(islands=3)
    )(island_table).to_pylist()
    assert {row["island"] for row in population} == {5} and migrant["island"] == 3
    assert (
        migrant["genome"]
        == min(population, key=lambda row: (row["bins"], row["spread"]))["genome"]
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0
