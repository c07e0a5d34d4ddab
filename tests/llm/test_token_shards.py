"""Token shards round-trip every token, with sequences packed using best-fit decreasing."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from reeltally.llm.token_shards import (
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from tests.llm.made_up import (
    edge_case_rows,
    make_documents_df,
    reference_token_ids,
    generate_prose,
)

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_tree_based_best_fit_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    free_space = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    sequence_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(capacity - np.bincount(sequence_ids, lengths)) == sorted(free_space)


def test_shards_preserve_all_tokens_and_positions(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    rows = [*edge_case_rows(), *((100 + n, generate_prose(n, n)) for n in range(80))]
    output_dir = tmp_path / "odd [name] 100%"
    write_token_shards(
        make_documents_df(spark, rows),
        str(output_dir),
        end_id=EOS_TOKEN_ID,
        sequence_length=128,
        shard_tokens=1_000,
    )
    actual = Counter()
    for sequence in read_token_shards(spark, str(output_dir)).collect():
        token_ids, positions = (
            np.frombuffer(buffer, "<u2").tolist()
            for buffer in (sequence.input_ids, sequence.position_ids)
        )
        assert (
            token_ids
            == np.load(output_dir / f"{sequence.shard}.ids.npy", mmap_mode="r")[
                sequence.row
            ].tolist()
        )
        assert len(token_ids) == 128 and set(token_ids[sequence.cu_seqlens[-1] :]) <= {
            EOS_TOKEN_ID
        }
        for doc_id, doc_offset, (start, end) in zip(
            sequence.doc_ids, sequence.starts, pairwise(sequence.cu_seqlens)
        ):
            assert positions[start:end] == list(range(end - start))
            assert doc_offset == 0 or end - start == 128
            actual.update(
                (doc_id, *token)
                for token in enumerate(token_ids[start:end], doc_offset)
            )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*reference_token_ids(text), EOS_TOKEN_ID])
    )
    assert len(list(output_dir.glob("*.ids.npy"))) > 4


def test_empty_input_writes_empty_manifest_that_cannot_be_overwritten(spark, tmp_path):
    write_token_shards(make_documents_df(spark, []), str(tmp_path), end_id=EOS_TOKEN_ID)
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), end_id=EOS_TOKEN_ID
        )
