"""Tokenize documents, pack them with best-fit decreasing and write them as NumPy training shards.

Each task packs and writes its own partition, buffering a bounded number of tokens, so tokens are never
shuffled. A shard consists of two files with one row per sequence:

- ``<shard>.ids.npy``: the matrix of token ids, padded with the end token, which loaders can memory-map.
- ``<shard>.segments.npz``: ``cu_seqlens``, the cumulative segment lengths starting at 0 and padded with the
  last value, and ``position_ids``, which restart at 0 in every segment and are 0 in the padding.

The Parquet table ``manifest`` maps each segment to its source document. Shards are content-addressed and
the manifest is committed last, so it lists exactly one complete copy regardless of task retries.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reeltally.filesystem import escape_glob
from reeltally.llm.batches import (
    sizes_to_bounds,
    to_list_array,
    run_bounds,
    rebatch_by_text_size,
)
from reeltally.llm.corpus import map_texts
from reeltally.llm.shared_files import (
    folder_uri,
    create_empty_folder,
    open_mapped,
    publish,
)
from reeltally.llm.tokenization import Encoder, split_into_chunks, read_tokenizer

# ``starts`` holds each segment's token offset within its document.
MANIFEST_SCHEMA = (
    "shard string, row bigint, doc_ids array<bigint>, starts array<bigint>"
)
SEQUENCES_SCHEMA = (
    f"{MANIFEST_SCHEMA}, cu_seqlens array<int>, input_ids binary, position_ids binary"
)

ROWS_PER_READ = 512


class CapacityTree:
    """A segment tree indexing open sequences by remaining capacity. Each node holds the maximum in its range."""

    def __init__(self, capacity: int):
        self._width = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._width)
        self._sequences = defaultdict(list)

    def _refresh(self, remaining: int) -> None:
        node = self._width + remaining
        max_remaining = self._most
        max_remaining[node] = remaining if self._sequences[remaining] else 0
        while node := node // 2:
            max_remaining[node] = max(
                max_remaining[2 * node], max_remaining[2 * node + 1]
            )

    def add(self, sequence: int, remaining: int) -> None:
        """Register a sequence with its remaining capacity."""
        self._sequences[remaining].append(sequence)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its remaining capacity, or ``None`` if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._width:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._width
        sequence = self._sequences[remaining].pop()
        self._refresh(remaining)
        return sequence, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack chunks and return each one's sequence index and offset. Equal lengths are placed in input order."""
    tree, num_sequences = CapacityTree(capacity), 0
    sequences = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    order = np.argsort(-lengths, kind="stable")
    for chunk, length in zip(order.tolist(), lengths[order].tolist()):
        sequence, remaining = tree.take_tightest(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence + 1)
        sequences[chunk], offsets[chunk] = sequence, capacity - remaining
        if remaining > length:
            tree.add(sequence, remaining - length)
    return sequences, offsets


def _write_shard(
    uri: str,
    doc_ids: list[int | None],
    token_ids: list[np.ndarray],
    sequence_length: int,
    end_id: int,
) -> pa.RecordBatch:
    """Pack tokenized documents into one shard, write it and return its manifest rows."""
    chunks = split_into_chunks(
        np.fromiter(map(len, token_ids), np.int64), sequence_length
    )
    rows, offsets = best_fit_decreasing(chunks.length, sequence_length)
    order = np.lexsort([offsets, rows])
    row_bounds = run_bounds(rows[order])

    input_ids = np.full(
        (len(row_bounds) - 1, sequence_length), end_id, token_ids[0].dtype
    )
    position_range = np.arange(
        sequence_length, dtype=np.uint16 if sequence_length <= 1 << 16 else np.uint32
    )
    position_ids = np.zeros(input_ids.shape, position_range.dtype)
    for row, offset, doc_idx, start, length in zip(
        rows, offsets, chunks.document, chunks.start, chunks.length
    ):
        input_ids[row, offset : offset + length] = token_ids[doc_idx][
            start : start + length
        ]
        position_ids[row, offset : offset + length] = position_range[:length]
    segment_ends = np.zeros((len(input_ids), np.diff(row_bounds).max() + 1), np.int32)
    segment_ends[rows[order], np.arange(len(order)) - row_bounds[rows[order]] + 1] = (
        offsets + chunks.length
    )[order]

    digest = hashlib.sha256(str(doc_ids).encode())
    for content in (input_ids, segment_ends):
        digest.update(content)
    shard = digest.hexdigest()[:32]
    with publish(f"{uri}/{shard}.ids.npy") as stream:
        np.save(stream, input_ids)
    with publish(f"{uri}/{shard}.segments.npz") as stream:
        np.savez_compressed(
            stream,
            cu_seqlens=np.maximum.accumulate(segment_ends, axis=1),
            position_ids=position_ids,
        )
    return pa.record_batch(
        {
            "shard": [shard] * len(input_ids),
            "row": np.arange(len(input_ids)),
            "doc_ids": to_list_array(
                row_bounds, pa.array(doc_ids, pa.int64()).take(chunks.document[order])
            ),
            "starts": to_list_array(row_bounds, chunks.start[order]),
        }
    )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 24,
    tokenizer_path: str | None = None,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to shards of about ``shard_tokens`` in a new or empty folder.

    Only documents longer than a sequence are split, and none is truncated. Null or empty text produces only
    the end token. Rows with null or duplicate ids are written normally, other columns are ignored, and
    empty input produces an empty manifest.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    uri = create_empty_folder(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        doc_ids = []
        token_ids = []
        buffered_tokens = 0
        for batch in rebatch_by_text_size(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            for doc_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1])
            ):
                doc_ids.append(doc_id)
                token_ids.append(doc_tokens)
                buffered_tokens += len(doc_tokens)
                if buffered_tokens >= shard_tokens:
                    yield _write_shard(uri, doc_ids, token_ids, sequence_length, end_id)
                    doc_ids, token_ids, buffered_tokens = [], [], 0
        if buffered_tokens:
            yield _write_shard(uri, doc_ids, token_ids, sequence_length, end_id)

    map_texts(documents, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def _read_shard_rows(
    uri: str, manifest_rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Load one shard and append its sequence data to the given manifest rows."""
    shard_prefix = f"{uri}/{manifest_rows['shard'][0]}"
    with open_mapped(f"{shard_prefix}.ids.npy") as ids_file, open_mapped(
        f"{shard_prefix}.segments.npz"
    ) as segments_file:
        matrices = {"input_ids": np.load(ids_file), **np.load(segments_file)}
    for start in range(0, len(manifest_rows), ROWS_PER_READ):
        batch = manifest_rows.slice(start, ROWS_PER_READ)
        rows, sizes = (
            batch["row"].to_numpy(),
            pc.list_value_length(batch["starts"]).to_numpy() + 1,
        )
        cu_seqlens = matrices["cu_seqlens"][rows]
        valid_mask = np.arange(cu_seqlens.shape[1]) < sizes[:, None]
        batch = batch.append_column(
            "cu_seqlens", to_list_array(sizes_to_bounds(sizes), cu_seqlens[valid_mask])
        )
        for name in ("input_ids", "position_ids"):
            batch = batch.append_column(
                name,
                pa.array([row.tobytes() for row in matrices[name][rows]], pa.binary()),
            )
        yield batch


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest with each sequence's ``cu_seqlens`` and binary ``input_ids`` and ``position_ids``."""
    uri = folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                run_bounds(batch["shard"].to_numpy(zero_copy_only=False))
            ):
                yield from _read_shard_rows(uri, batch[start:stop])

    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(escape_glob(f"{folder}/manifest"))
        .mapInArrow(read_partition, SEQUENCES_SCHEMA)
    )
