"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints within Hamming distance ``r`` differ in at most ``r`` bands, whatever the number of bands. Each
distinct fingerprint is assigned to one bucket per combination of matching bands, so no pair is missed. Large
buckets are salted into slices, and each pair of slices forms a separate tile, which bounds the work per task.

Within a tile, fingerprints are stored as bit planes: one machine word holds the same bit for a block of 64.
A probe is compared with a whole block at once by accumulating differing bits in 64 bit-sliced counters, and
the block is pruned once all counters exceed the radius. Tasks emit a spanning forest instead of all matching
pairs, and Spark merges the forests into connected components.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reeltally.graph.components import connected_components
from reeltally.llm.batches import chunk_by_size, concat_ranges, rebatch_by_text_size
from reeltally.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_kept_documents,
    map_texts,
    dedup_priority,
)
from reeltally.operators.joins import (
    explode_salts,
    lookup,
    assign_salt,
    salt_bucket_count,
)
from reeltally.scratch import materialize

BITS = 64
ALL_LANES = np.uint64((1 << BITS) - 1)
HASH_SEED = 42

# Bands are added until the expected bucket size for random fingerprints is at most this value.
TARGET_BUCKET_SIZE = 256
MAX_AGREEING_BANDS = 4

FINGERPRINTS_PER_PASS = 1 << 17
COMPARISONS_PER_PASS = 1 << 14
SHINGLES_PER_PASS = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle counts
    as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_PASS):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_PASS].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of ``planes[bit, block]`` comes from fingerprint ``64 * block + lane``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return (
        np.packbits(bits.T.ravel(), bitorder="little").view(np.uint64).reshape(BITS, -1)
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the ``lanes`` of its block and return the (comparison, lane) indices within the radius.

    The counters are initialized to overflow exactly when the Hamming distance exceeds the radius.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES * (initial_count >> i & 1))
        for i in range(counter_bits)
    ]
    comparison_ids = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[plane][blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once; only the carry propagates to the higher counter bits.
        partial_sum = counters[0] ^ first_diff
        counters[0], carry = partial_sum ^ second_diff, (counters[0] & first_diff) | (
            partial_sum & second_diff
        )
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lanes)
            comparison_ids, probes, blocks, lanes = (
                comparison_ids[active],
                probes[active],
                blocks[active],
                lanes[active],
            )
            counters = [counter[active] for counter in counters]
    comparison, lane = np.nonzero(
        np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    )
    return comparison_ids[comparison], lane


def find_near_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within the radius, for each consecutive group of the given sizes."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(np.cumsum(sizes), sizes)
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for chunk in chunk_by_size(block_counts, COMPARISONS_PER_PASS):
        probes = np.repeat(starts[chunk] - 1, block_counts[chunk])
        blocks = concat_ranges(starts[chunk] // BITS, block_counts[chunk])
        skip_low = np.maximum(starts[probes] - blocks * BITS, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * BITS - ends[probes], 0).astype(np.uint64)
        lanes = (ALL_LANES << skip_low) & (ALL_LANES >> skip_high)
        comparison, lane = find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lanes, radius
        )
        yield probes[comparison], blocks[comparison] * BITS + lane


def _build_spanning_forest(tiles: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Use union-find to reduce the tiles' near-duplicate pairs to a spanning forest with the same connectivity."""
    fingerprints = tiles.flatten().to_numpy()
    root = np.arange(len(fingerprints))
    for a, b in find_near_pairs(
        fingerprints.view(np.uint64), pc.list_value_length(tiles).to_numpy(), radius
    ):
        while len(unmerged := np.flatnonzero(root[a] != root[b])):
            a, b = root[a[unmerged]], root[b[unmerged]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while np.any(root != root[root]):
                root = root[root]
    is_child = root != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[is_child], "b": fingerprints[root[is_child]]}
    )


def band_masks(count: int, radius: int) -> list[int]:
    """Return signed 64-bit masks for ``count`` fingerprints. Any pair within the radius matches under at least one."""
    for matching_bands in range(1, MAX_AGREEING_BANDS + 1):
        if count <= TARGET_BUCKET_SIZE << BITS * matching_bands // (
            radius + matching_bands
        ):
            break
    bounds = [
        BITS * band // (radius + matching_bands)
        for band in range(radius + matching_bands + 1)
    ]
    bands = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, matching_bands)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def link_fingerprints(distinct: DataFrame, radius: int, slice_size: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the different values of ``fingerprint`` exactly as their near pairs do."""
    masks = enumerate(band_masks(distinct.count(), radius))
    bucket_keys = array(
        *(xxhash64(lit(i), col("fingerprint").bitwiseAND(mask)) for i, mask in masks)
    )
    bucketed = distinct.select("fingerprint", explode(bucket_keys).alias("bucket"))
    large_buckets = (
        bucketed.groupBy("bucket")
        .agg(salt_bucket_count(F.count("*"), slice_size).alias("slices"))
        .filter("slices > 2")
    )
    with_slice_counts = lookup(
        bucketed, materialize(large_buckets, "large-buckets"), "bucket", "left"
    ).fillna({"slices": 1})

    salt = assign_salt(col("slices"), "fingerprint")
    salted = with_slice_counts.select(
        "*", salt.alias("own"), explode_salts(col("slices")).alias("other")
    )
    tile_key = [
        "bucket",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    ]
    tiled = (
        salted.filter("slices = 1 OR own <> other")
        .select("fingerprint", *tile_key)
        .repartition("bucket", "low", "high")
    )
    tiles = tiled.groupBy("bucket", "low", "high").agg(
        collect_list("fingerprint").alias("tile")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                pc.list_value_length(batch["tile"]).to_numpy(), FINGERPRINTS_PER_PASS
            ):
                yield _build_spanning_forest(batch["tile"][chunk], radius)

    return (
        tiles.filter(size("tile") > 1)
        .select("tile")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's document key and its ``fingerprint`` as a signed 64-bit integer."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
                "fingerprint", np.array(hashes, np.uint64).view(np.int64)
            )

    return map_texts(
        documents,
        compute_fingerprints,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
        document_key(),
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id``, ``kept`` and ``text_hash``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A component is identified
    by its smallest id (nulls last), and that row is marked ``kept``. Null and blank texts have fingerprint 0 and
    are matched normally. Rows with the same id and text get the same result, other columns are ignored, and empty
    input returns no rows. Tiles are limited to about twice ``slice_size`` fingerprints; this doesn't affect the result.
    """
    fingerprints = materialize(
        fingerprint_documents(documents, shingle_words), "fingerprints"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(dedup_priority()).alias("senior")
        ),
        "distinct",
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, slice_size)
    )
    clustered = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("leader", coalesce("leader", "fingerprint")), "components"
    )
    representatives = lookup(
        clustered,
        clustered.groupBy("leader").agg(F.min("senior").alias("keeper")),
        "leader",
    )
    return lookup(
        fingerprints, representatives.select("fingerprint", "keeper"), "fingerprint"
    ).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        (dedup_priority() == col("keeper")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per component, with all its columns. Accepts the options of :func:`find_near_duplicates`."""
    return select_kept_documents(documents, find_near_duplicates(documents, **options))
