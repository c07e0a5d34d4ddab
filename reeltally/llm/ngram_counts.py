"""Aggregate n-gram counts through a Spark shuffle using a few bytes per n-gram.

One Spark row per n-gram would be several times larger than the source text. Tasks therefore pre-aggregate
their counts and send one compressed columnar block to each shard. N-grams are sharded by a hash of all their
words, so even the most frequent one is sent to its shard only once per block.

With very many shards, these blocks would be nearly empty. The counts are then shuffled in multiple hops, each
of which resolves one more digit of the shard id and merges the partial counts. Each hop adds a copy on disk,
so the shards are processed in subsets (*waves*), and a wave's shuffle files are deleted before the next starts.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit

from reeltally import filesystem
from reeltally.llm.batches import (
    sizes_to_bounds,
    argsort_by_high_bits,
    enable_memory_reuse,
    run_bounds,
    sort_hashes,
)
from reeltally.llm.hash_arrays import hash_rows, downcast_counts
from reeltally.operators.layout import repartition_by_chunk
from reeltally.scratch import eager_shuffle_cleanup, temporary_folder

# ``planes`` stores each column as byte planes: byte 0 of all ``size`` values, then byte 1, up to its ``widths`` entry.
BLOCK_SCHEMA = "shard int, size int, widths binary, planes binary"
BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "size": pa.int32(),
        "widths": pa.binary(),
        "planes": pa.binary(),
    }
)

# A task's counts are split into at most this many blocks.
MAX_FAN_OUT = 256

# Number of low bits of the first word used as the sort key within a block.
SORTED_WORD_BITS = 22

WAVES = 8


class Counts(NamedTuple):
    """N-grams stored as one column per word position, with additive count columns."""

    words: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    def merged(self, order: np.ndarray, bounds: np.ndarray) -> "Counts":
        """Reorder the rows by ``order`` and sum each group delimited by ``bounds`` into one row."""
        first_indices = order.take(bounds[:-1])

        def sum_by_group(column: np.ndarray) -> np.ndarray:
            return downcast_counts(
                np.diff(sizes_to_bounds(column.take(order)).take(bounds))
            )

        sums = [
            (
                sum_by_group(column)
                if column.any()
                else np.zeros(len(first_indices), np.uint8)
            )
            for column in self.counts
        ]
        return Counts([column.take(first_indices) for column in self.words], sums)


def hop_moduli(num_shards: int) -> list[int]:
    """Return the hash partitioning modulus for each hop. The last is ``num_shards``, rounded up."""
    moduli = [1]
    while moduli[-1] < num_shards:
        moduli.append(moduli[-1] * min(ceil(num_shards / moduli[-1]), MAX_FAN_OUT))
    return moduli[1:] or moduli


def to_blocks(rows: Counts, modulus: int, source_shard: int) -> pa.RecordBatch:
    """Merge duplicate n-grams and encode them as blocks for a hop from ``source_shard``.

    Each block is sorted by first word, which is XOR delta-encoded. The few duplicates that are not adjacent in
    this order are merged after the shuffle.
    """
    hashes = hash_rows(rows.words)
    shard_bits = modulus.bit_length()
    sort_key = (
        rows.words[0].astype(np.uint64) << 64 - SORTED_WORD_BITS
        | hashes >> SORTED_WORD_BITS
    )
    order = argsort_by_high_bits(
        (hashes % modulus) << 64 - shard_bits | sort_key >> shard_bits
    )
    hashes = hashes.take(order)
    bounds = run_bounds(hashes)
    words, counts = rows.merged(order, bounds)
    shard_ids = hashes[bounds[:-1]] % modulus + (source_shard - source_shard % modulus)
    block_bounds = run_bounds(shard_ids)
    previous_words = np.roll(words[0], 1)
    previous_words[block_bounds[:-1]] = 0

    columns = [words[0] ^ previous_words, *words[1:], *counts]
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, stop in pairwise(block_bounds.tolist()):
        stream = compressor.compressobj((stop - start) * len(planes))
        parts = [
            stream.compress(plane[start:stop])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        payload = b"".join([*parts, stream.flush()])
        blocks.append(
            {
                "shard": int(shard_ids[start]),
                "size": stop - start,
                "widths": widths,
                "planes": payload,
            }
        )
    return pa.RecordBatch.from_pylist(blocks, BLOCK_ARROW_SCHEMA)


def from_blocks(
    blocks: pa.Table, num_words: int, num_counts: int
) -> tuple[np.ndarray, Counts]:
    """Decode blocks and return the sorted hashes of the distinct n-grams, with their summed rows in that order."""
    widths = np.frombuffer(b"".join(blocks["widths"].to_pylist()), np.uint8).reshape(
        -1, num_words + num_counts
    )
    bounds = sizes_to_bounds(blocks["size"].to_numpy())
    decompressor = zstandard.ZstdDecompressor()
    dtypes = [
        np.min_scalar_type((1 << 8 * width) - 1)
        for width in widths.max(axis=0, initial=0).tolist()
    ]
    buffers = [np.zeros((bounds[-1], dtype.itemsize), np.uint8) for dtype in dtypes]
    for payload, block_widths, (start, stop) in zip(
        blocks["planes"].to_pylist(), widths.tolist(), pairwise(bounds)
    ):
        planes = iter(
            np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
                -1, stop - start
            )
        )
        for buffer, width in zip(buffers, block_widths):
            for byte in range(width):
                buffer[start:stop, byte] = next(planes)
    columns = [buffer.ravel().view(dtype) for buffer, dtype in zip(buffers, dtypes)]
    for deltas in np.split(columns[0], bounds[1:-1]):
        np.bitwise_xor.accumulate(deltas, out=deltas)
    hashes, order = sort_hashes(hash_rows(columns[:num_words]))
    group_bounds = run_bounds(hashes)
    return hashes[group_bounds[:-1]], Counts(
        columns[:num_words], columns[num_words:]
    ).merged(order, group_bounds)


ShardWriter = Callable[[int, np.ndarray, Counts], list[Counts]]


def _aggregate_order(
    blocks: DataFrame,
    num_shards: int,
    num_words: int,
    num_counts: int,
    writer: ShardWriter,
    shard_filter: Column,
) -> DataFrame:
    """Call ``writer`` for each shard matching ``shard_filter``, even if empty, and return its results as blocks.

    Both the input and output blocks are encoded for their first hop.
    """
    first_modulus, *later_moduli = hop_moduli(num_shards)

    def shuffle_hop(
        input_blocks: DataFrame, handler: Callable, modulus: int
    ) -> DataFrame:
        def reduce_shard(group: pa.Table) -> pa.Table:
            enable_memory_reuse()
            shard = group["shard"][0].as_py()
            outputs = handler(
                shard, *from_blocks(group.drop_null(), num_words, num_counts)
            )
            return pa.Table.from_batches(
                [to_blocks(rows, modulus, shard) for rows in outputs],
                BLOCK_ARROW_SCHEMA,
            )

        return (
            repartition_by_chunk(input_blocks, "shard", num_shards)
            .groupBy("shard")
            .applyInArrow(reduce_shard, BLOCK_SCHEMA)
        )

    blocks = blocks.filter(shard_filter)
    for modulus in later_moduli:
        blocks = shuffle_hop(blocks, lambda shard, hashes, sums: [sums], modulus)
    all_shards = blocks.sparkSession.range(num_shards, numPartitions=1).select(
        col("id").cast("int").alias("shard")
    )
    return shuffle_hop(
        blocks.unionByName(all_shards.filter(shard_filter), allowMissingColumns=True),
        writer,
        first_modulus,
    )


def _aggregate_in_waves(
    blocks: DataFrame,
    num_shards: int,
    shapes: Sequence[tuple[int, int]],
    writer: ShardWriter,
) -> None:
    """Aggregate in waves, keeping only two n-gram orders' blocks and one wave's shuffle files on disk at a time."""
    spark = blocks.sparkSession
    first_modulus = hop_moduli(num_shards)[0]
    num_waves = min(WAVES, first_modulus)
    # Later hops preserve the shard id modulo ``first_modulus``, so counts never move between waves.
    shard_wave = floor(col("shard") % first_modulus * num_waves / first_modulus)
    with ExitStack() as input_stack, ExitStack() as output_stack, eager_shuffle_cleanup(
        spark
    ):
        folder = input_stack.enter_context(temporary_folder(spark, "counts"))
        blocks.write.parquet(f"{folder}/all", compression="none")
        for num_words, num_counts in shapes:
            blocks = spark.read.schema(BLOCK_SCHEMA).parquet(
                filesystem.escape_glob(folder), recursiveFileLookup=True
            )
            folder = output_stack.enter_context(temporary_folder(spark, "counts"))
            for wave in range(num_waves):
                output_blocks = _aggregate_order(
                    blocks,
                    num_shards,
                    num_words,
                    num_counts,
                    writer,
                    shard_wave == wave,
                )
                output_blocks.write.parquet(f"{folder}/{wave}", compression="none")
            input_stack.close()
            input_stack.push(output_stack.pop_all())


def aggregate_ngram_counts(
    blocks: DataFrame,
    num_shards: int,
    shapes: Sequence[tuple[int, int]],
    writer: ShardWriter,
) -> None:
    """Call ``writer(shard, hashes, sums)`` for every shard of each n-gram order, feeding its output to the next order.

    ``shapes`` gives the number of word columns and count columns for each order.
    """
    if len(hop_moduli(num_shards)) > 1:
        _aggregate_in_waves(blocks, num_shards, shapes, writer)
        return
    for num_words, num_counts in shapes:
        blocks = _aggregate_order(
            blocks, num_shards, num_words, num_counts, writer, lit(True)
        )
    with eager_shuffle_cleanup(blocks.sparkSession):
        blocks.count()
