"""SimHash fingerprints and their connected components match a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reeltally.llm import simhash
from reeltally.llm.simhash import (
    band_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    find_near_pairs,
)
from tests.comparing import assert_rows
from tests.llm.made_up import edge_case_rows, make_documents_df, generate_prose
from tests.made_up import make_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def brute_force_edges(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_pair_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(simhash, "COMPARISONS_PER_PASS", 100)
    fingerprints = clustered_fingerprints(400)
    group_sizes = np.array([1, 63, 64, 2, 269, 1])
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    expected = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if group_ids[a] == group_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert (
        sorted(
            pair
            for batch in find_near_pairs(fingerprints, group_sizes, radius)
            for pair in zip(*batch)
        )
        == expected
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**10, 10**12])
def test_every_four_bit_difference_leaves_a_band_unchanged(count):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    for mask in band_masks(count, 4):
        differences = differences[differences.view(np.int64) & mask != 0]
    assert not len(differences)


@pytest.mark.parametrize(("slice_size", "target"), [(2_048, 256), (10, 256), (20, 0)])
def test_slicing_and_banding_preserve_connected_components(
    spark, monkeypatch, slice_size, target
):
    monkeypatch.setattr(simhash, "TARGET_BUCKET_SIZE", target)
    fingerprints = np.unique(clustered_fingerprints(600)).view(np.int64).tolist()
    edges = (
        link_fingerprints(make_df(spark, fingerprint=fingerprints), 4, slice_size)
        .distinct()
        .collect()
    )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_edges(fingerprints, 4)
    )


def test_components_match_brute_force_on_edge_case_rows(spark):
    variants = [
        (
            f"{generate_prose(n % 6, 400)} {generate_prose(n, n % 9)}".upper()
            if n % 2
            else generate_prose(n % 6, 400 - n)
        )
        for n in range(90)
    ]
    rows = [*edge_case_rows(), *enumerate(variants, 100)]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = connected_components(fingerprints, brute_force_edges(fingerprints, 4))
    expected = []
    for component in components:
        members = [
            (doc_id, f"{fingerprint:016x}")
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component
        ]
        keep_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, fingerprint, keep_id, doc_id == keep_id)
            for doc_id, fingerprint in members
        ]
    assert len(components) < len(fingerprints)
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows)).drop("text_hash"), expected
    )
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert (
        deduped_df.count() == len(components)
        and deduped_df.columns == make_documents_df(spark, []).columns
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
