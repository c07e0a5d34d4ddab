"""Sorted hash arrays: read-only, memory-mapped lookup tables from 64-bit hashes to rows of counts.

A table is a folder with one Arrow file per shard. Within a shard, hashes are sorted and indexed into small
buckets by their leading bits, so only a fingerprint of the remaining bits is stored. With 32-bit fingerprints,
about one lookup in 300 million is a false positive; with 64 bits, none are. There are few distinct rows of
counts, so they are dictionary-encoded. Entries with the most common row are stored separately, without a code.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltally.llm.batches import sizes_to_bounds, run_bounds, splitmix64
from reeltally.llm.shared_files import open_mapped, publish

HASHES_PER_RUN = 16

# Operating systems limit the number of memory mappings per process.
MAX_MAPPED_SHARDS = 8192


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of unsigned columns. Hashing is incremental: a row's hash extends the hash of its prefix."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column)
    return hashes


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest unsigned dtype that can hold them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))), copy=False)


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, stored_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = (hashes << bucket_bits) >> (64 - 8 * stored_dtype.itemsize)
    return (hashes >> (64 - bucket_bits)).astype(np.int64), fingerprints.astype(
        stored_dtype
    )


def _build_hash_index(
    hashes: np.ndarray, stored_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket bounds and fingerprints for an array of sorted hashes."""
    bucket_bits = max((len(hashes) // HASHES_PER_RUN).bit_length(), 1)
    buckets, fingerprints = _split_hashes(
        hashes, bucket_bits, np.dtype(f"uint{stored_bits}")
    )
    return (
        downcast_counts(
            sizes_to_bounds(np.bincount(buckets, minlength=1 << bucket_bits))
        ),
        fingerprints,
    )


def _search_hashes(
    hashes: np.ndarray, bounds: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Return each hash's position, or -1 if missing, using a vectorized binary search within buckets."""
    if not len(fingerprints):
        return np.full(len(hashes), -1)
    buckets, targets = _split_hashes(
        hashes, (len(bounds) - 1).bit_length() - 1, fingerprints.dtype
    )
    first = bounds.take(buckets).astype(np.int64)
    last = bounds[1:].take(buckets).astype(np.int64) - 1
    positions = np.minimum(first, last)
    for bit in reversed(range(int((last - positions).max(initial=0)).bit_length())):
        step = np.minimum(last - positions, 1 << bit)
        positions += step * (fingerprints.take(positions + step) <= targets)
    return np.where(
        (first <= last) & (fingerprints.take(positions) == targets), positions, -1
    )


class _Shard(NamedTuple):
    """The arrays stored in one shard file.

    ``codes`` index into ``rows``, whose first row is all zeros. The last code refers to the most common row.
    """

    usual_bounds: np.ndarray
    usual_rests: np.ndarray
    bounds: np.ndarray
    rests: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        positions = _search_hashes(hashes, self.bounds, self.rests)
        codes = self.codes.take(positions)
        unmatched = np.flatnonzero(positions < 0)
        codes[
            unmatched[
                _search_hashes(hashes[unmatched], self.usual_bounds, self.usual_rests)
                < 0
            ]
        ] = 0
        return self.rows.take(codes, axis=0)


def write_shard(
    table_uri: str,
    shard: int,
    hashes: np.ndarray,
    counts: Sequence[np.ndarray],
    stored_bits: int,
) -> None:
    """Write a shard's hashes and count columns. Hashes must be sorted and equal ``shard`` modulo the shard count."""
    encoded = pa.array(hash_rows(counts)).dictionary_encode()
    codes = encoded.indices.to_numpy() + 1
    distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
    distinct_indices[codes - 1] = np.arange(len(codes))
    most_common_code = np.bincount(codes, minlength=1).argmax()
    is_most_common = codes == most_common_code
    arrays = _Shard(
        *_build_hash_index(hashes[is_most_common], stored_bits),
        *_build_hash_index(hashes[~is_most_common], stored_bits),
        codes=downcast_counts(np.append(codes[~is_most_common], most_common_code)),
        rows=downcast_counts(
            np.column_stack(
                [np.insert(column[distinct_indices], 0, 0) for column in counts]
            ).ravel()
        ),
    )
    batch = pa.record_batch(
        [pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays],
        _Shard._fields,
    )
    with publish(f"{table_uri}/{shard}.arrow") as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


class HashArrays:
    """A per-task reader for a stored table. Tasks on the same machine share the memory-mapped pages.

    ``derive`` transforms a shard's distinct rows of counts into the rows that lookups return.
    """

    def __init__(
        self,
        table_uri: str,
        num_shards: int,
        num_columns: int,
        derive: Callable | None = None,
    ):
        self._uri = table_uri
        self.shards = num_shards
        self._columns = num_columns
        self._derive = derive
        self._open = {}

    def _rows(self, counts: np.ndarray) -> np.ndarray:
        rows = counts.reshape(-1, self._columns)
        return self._derive(rows.astype(np.int64)) if self._derive else rows

    def _shard(self, shard_id: int) -> _Shard:
        """Load and cache a shard. Memory-mapped shards stay cached; otherwise only the most recent one does."""
        if shard_id in self._open:
            return self._open[shard_id]
        with open_mapped(f"{self._uri}/{shard_id}.arrow") as source:
            *arrays, counts = (
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            )
        if len(self._open) >= (
            MAX_MAPPED_SHARDS if isinstance(source, pa.MemoryMappedFile) else 1
        ):
            self._open.popitem()
        self._open[shard_id] = _Shard(*arrays, self._rows(counts))
        return self._open[shard_id]

    def tally(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of a shard's first column and their frequencies. Values may repeat."""
        shard = self._shard(shard_id)
        frequencies = np.bincount(shard.codes, minlength=len(shard.rows))
        frequencies[shard.codes[-1]] = len(shard.usual_rests)
        return shard.rows[:, 0].astype(np.int64), frequencies

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash. Missing hashes are treated as having zero counts."""
        shard_ids = downcast_counts(hashes % self.shards)
        template_row = self._rows(np.zeros(self._columns, np.int64))
        sort_order = np.argsort(shard_ids, kind="stable")
        queries = hashes[sort_order]
        results = np.empty((len(hashes), template_row.size), template_row.dtype)
        for start, stop in pairwise(run_bounds(shard_ids[sort_order]).tolist()):
            results[start:stop] = self._shard(
                int(shard_ids[sort_order[start]])
            ).rows_of(queries[start:stop])
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(sort_order))
        return results.take(inverse_order, axis=0)
