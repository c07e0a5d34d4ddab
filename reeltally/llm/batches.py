"""Vectorized array helpers for processing batches of texts within a task.

Contiguous groups in a flat array, such as the words of each text, are described by an array of offsets
called *bounds*: group ``i`` runs from ``bounds[i]`` to ``bounds[i + 1]``.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target batch size. A task's working arrays are tens of times larger than the text in a batch.
SLICE_BYTES = 4 << 20

# Per-row overhead, so that empty texts also count toward the batch size.
ROW_BYTES = 64

WHITESPACE = b" \t\n\x0b\x0c\r"

# glibc mallopt parameters: how much free memory to retain, and the minimum allocation size that uses mmap.
TRIM_THRESHOLD, MMAP_THRESHOLD = -1, -3


def enable_memory_reuse() -> None:
    """Configure this worker's allocator to retain some freed memory for reuse.

    Every batch allocates the same large arrays. By default they are released to the operating system, and on
    virtual machines the resulting page faults can cost more than the computation itself.
    """
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(TRIM_THRESHOLD, 256 << 20)
        mallopt(MMAP_THRESHOLD, 32 << 20)
        pa.set_memory_pool(pa.system_memory_pool())


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to group bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding their last element, is at most ``target_size``."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // target_size).tolist()
        )
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to about ``target_bytes`` of ``text`` each. Individual texts are never split."""
    enable_memory_reuse()
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        *full_chunks, remainder = chunk_by_size(
            pc.binary_length(combined["text"]).to_numpy() + ROW_BYTES, target_bytes
        )
        yield from (combined[chunk] for chunk in full_chunks)
        pending = [combined[remainder]]
    yield from pending


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 step, a well-distributed, collision-free 64-bit hash."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned 64-bit keys, ignoring the lowest ``len(keys).bit_length()`` bits.

    Packing each key's index into those bits allows a plain sort, which is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices. Sorting by the high bits is almost always sufficient."""
    order = argsort_by_high_bits(hashes)
    hashes = hashes.take(order)
    if np.any(hashes[1:] < hashes[:-1]):
        exact_order = np.argsort(hashes, kind="stable")
        return hashes.take(exact_order), order.take(exact_order)
    return hashes, order


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their bounds. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds. The inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def classify_bytes(data: np.ndarray, *classes: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of the first class that contains it, or 0 if none does."""
    table = bytearray(256)
    for class_id, class_bytes in reversed(list(enumerate(classes, 1))):
        for byte in class_bytes:
            table[byte] = class_id
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts."""

    distinct: pa.Array  # dictionary of unique words
    codes: np.ndarray  # index of each word in ``distinct``
    starts: np.ndarray  # byte offset of each word
    sizes: np.ndarray  # byte length of each word
    bounds: np.ndarray  # bounds that group the words by text


def find_words(
    data: np.ndarray, text_bounds: np.ndarray, separators: bytes = WHITESPACE
) -> Words:
    """Tokenize each text into maximal runs of bytes not in ``separators``."""
    is_word_byte = classify_bytes(data, separators) == 0
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(is_word_byte[bounds[:-1]])
    starts = bounds[word_runs]
    sizes = np.diff(bounds)[word_runs]
    encoded = to_binary_array(data, bounds).take(word_runs).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        sizes,
        np.searchsorted(starts, text_bounds),
    )


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )


class WordCache:
    """Per-task cache for an expensive function of words. It is cleared once it exceeds ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 48 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self.results = self._compute(self._words)

    def places(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's index in ``results``, computing cache misses. Indices are valid until the next call."""
        if self._words.nbytes + self.results.nbytes > self._capacity:
            self._forget()
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self.results = pa.concat_arrays([self.results, self._compute(new_words)])
        return cache_indices
