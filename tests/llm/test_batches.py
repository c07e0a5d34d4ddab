"""Tests that the array helpers match their plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.batches import (
    WordCache,
    find_words,
    flatten_to_bytes,
    rebatch_by_text_size,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t\x0b\u00a0", max_size=12), min_size=1, max_size=6))
def test_find_words_matches_bytes_split(texts):
    words = find_words(*flatten_to_bytes(pa.array(["skipped", *texts])[1:]))
    actual = np.split(
        np.array(words.distinct.take(words.codes).to_pylist(), object),
        words.bounds[1:-1],
    )
    assert [list(text_words) for text_words in actual] == [
        text.encode().split() for text in texts
    ]


def test_rebatch_does_not_split_texts():
    batch = pa.record_batch(
        {"text": ["a" * size for size in (600, 0, 400, 5_000, 0, 1)]}
    )
    chunks = rebatch_by_text_size([batch[:1], batch[:0], batch[1:]], 1_000)
    assert [pc.binary_length(chunk["text"]).to_pylist() for chunk in chunks] == [
        [600, 0, 400],
        [5_000],
        [0, 1],
    ]


def test_word_cache_computes_each_word_once_until_full():
    computed = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        computed.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, capacity=100)
    for words in ([b"a", b"bb"], [b"bb", b"c" * 200, b"a"], [b"a"]):
        indices = cache.places(pa.array(words, pa.large_binary()))
        assert cache.results.take(indices).to_pylist() == list(map(len, words))
    assert computed == [b"a", b"bb", b"c" * 200, b"a"]
