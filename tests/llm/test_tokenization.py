"""Encoding with cached pre-tokens produces the same token IDs as the reference tokenizer."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.tokenization import Encoder, split_into_chunks, read_tokenizer
from tests.llm.made_up import reference_token_ids

EDGE_CASE_CHARS = "as't lre1 .!\n\t\r\x0b\x1c\x00é\u0085\u00a0\u1680\u180e\u2003\u2028\u3000日«€\u0301\U0001f3ac"


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts), 7)
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        [*reference_token_ids(text), 7] for text in texts
    ]


def test_splits_only_documents_over_max_length():
    chunks = split_into_chunks(np.array([1, 4, 5, 8]), 4)
    assert list(zip(*chunks)) == [
        (0, 0, 0, 1),
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
