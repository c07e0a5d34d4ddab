"""Byte-level BPE tokenization with token ids cached per distinct pre-token.

The tokenizer first splits text into pre-tokens, roughly words, and never merges across them. Texts can
therefore be split into spans, using vectorized operations, wherever two adjacent characters guarantee a
pre-token boundary. Only spans missing from the task's cache are sent to the tokenizer, and the ids are identical
to those from encoding the whole text. Special token strings in the input are treated as ordinary text.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reeltally.llm.batches import (
    WHITESPACE,
    WordCache,
    sizes_to_bounds,
    to_binary_array,
    byte_to_char_offsets,
    classify_bytes,
    flatten_to_bytes,
    to_list_array,
    chunk_by_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer throughput is highest at about this many bytes per call.
BYTES_PER_CALL = 2048

# Spans guaranteed to be a single pre-token: Latin or Cyrillic letters with an optional leading space.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+\z"

# Byte-level models map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE = np.array(
    [not chr(byte).isprintable() or byte == 0x20 for byte in range(256)]
)
BYTE_TO_UNICODE = np.where(
    _UNPRINTABLE, 0xFF + np.cumsum(_UNPRINTABLE), np.arange(256)
).astype("<u2")

BYTE_CLASSES = (
    WHITESPACE,
    (string.ascii_letters + string.digits).encode(),
    string.punctuation.encode(),
    bytes(range(0x80, 0x100)),
)
SPACE, ALPHANUMERIC, PUNCTUATION, BEYOND_ASCII = range(1, 5)


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.

    It travels with the job, so executors needn't have the file. Raises ``ValueError`` for a tokenizer
    whose ids might depend on more than the pre-token.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(not token["special"] for token in config.get("added_tokens", [])),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE tokenizers, without a normalizer or prefix space, are supported"
        )
    return tokenizer_json


def pre_token_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets delimiting spans of whole pre-tokens. Nearly all spans contain a single pre-token."""
    byte_classes = classify_bytes(data, *BYTE_CLASSES)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == SPACE) & (before > SPACE)) | (
        (after == PUNCTUATION) & (before == ALPHANUMERIC)
    )
    # Avoid splitting runs of non-ASCII whitespace, whose lead byte is C2 (two bytes) or E1 to E3 (three bytes).
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class EncodedBatch(NamedTuple):
    """Concatenated values for a batch of texts, with the offsets delimiting each text."""

    values: np.ndarray
    bounds: np.ndarray


class _SpanEncoder:
    """Encodes each span of pre-tokens as a list of token ids."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.uint16 if len(self._token_bytes) <= 1 << 16 else np.uint32

    def __call__(self, spans: pa.Array) -> pa.Array:
        is_plain_word = pc.match_substring_regex(
            spans.cast(pa.large_string()), PLAIN_WORD_PATTERN
        )
        words = spans.filter(is_plain_word)
        other_spans = spans.filter(pc.invert(is_plain_word))
        ids = np.fromiter(
            chain(self._word_ids(words), self._other_ids(other_spans)), self._id_type
        )
        _, byte_bounds = flatten_to_bytes(pa.concat_arrays([words, other_spans]))
        encoded = to_list_array(
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), byte_bounds), ids
        )
        return encoded.take(
            np.argsort(pc.array_sort_indices(is_plain_word, "descending"))
        )

    def _word_ids(self, words: pa.Array) -> Iterator[int]:
        """Encode single pre-tokens directly with the BPE model, which is over twice as fast as the full pipeline."""
        data, bounds = flatten_to_bytes(words)
        pre_tokens = (
            np.insert(BYTE_TO_UNICODE[data], bounds[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split()
        )
        return map(
            attrgetter("id"),
            chain.from_iterable(map(self._tokenizer.model.tokenize, pre_tokens)),
        )

    def _other_ids(self, spans: pa.Array) -> Iterator[int]:
        texts = spans.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for chunk in chunk_by_size(pc.binary_length(spans).to_numpy(), BYTES_PER_CALL):
            options = {"is_pretokenized": True, "add_special_tokens": False}
            yield from self._tokenizer.encode_batch_fast(
                [texts[chunk].tolist()], **options
            )[0].ids


class Encoder:
    """A per-task tokenizer that caches previously encoded spans."""

    def __init__(self, tokenizer_json: str):
        self._memo = WordCache(_SpanEncoder(tokenizer_json))

    def _stretch_ids(self, data: np.ndarray, span_bounds: np.ndarray) -> pa.ListArray:
        dict_encoded = to_binary_array(data, span_bounds).dictionary_encode()
        cache_indices = self._memo.places(dict_encoded.dictionary)
        return self._memo.results.take(cache_indices[dict_encoded.indices.to_numpy()])

    def measure(self, texts: pa.Array) -> EncodedBatch:
        """Return the character and token counts for each span of pre-tokens."""
        data, text_bounds = flatten_to_bytes(texts)
        span_bounds = pre_token_boundaries(data, text_bounds)
        prefix_sums = np.column_stack(
            [
                byte_to_char_offsets(data, span_bounds),
                self._stretch_ids(data, span_bounds).offsets,
            ]
        )
        return EncodedBatch(
            np.diff(prefix_sums, axis=0), np.searchsorted(span_bounds, text_bounds)
        )

    def encode(self, texts: pa.Array, end_id: int) -> EncodedBatch:
        """Return each text's token ids, followed by ``end_id``."""
        data, text_bounds = flatten_to_bytes(texts)
        span_bounds = pre_token_boundaries(data, text_bounds)
        ids = self._stretch_ids(data, span_bounds)
        bounds = ids.offsets.to_numpy()[np.searchsorted(span_bounds, text_bounds)]
        return EncodedBatch(
            np.insert(ids.values.to_numpy(), bounds[1:], end_id),
            bounds + np.arange(len(bounds)),
        )


class DocumentChunks(NamedTuple):
    """Document chunks that each fit within one sequence."""

    document: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray


def split_into_chunks(lengths: np.ndarray, capacity: int) -> DocumentChunks:
    """Split documents longer than ``capacity`` into chunks. Only a document's first chunk can be under capacity."""
    chunk_counts = -(-lengths // capacity)
    doc_idx = np.repeat(np.arange(len(lengths)), chunk_counts)
    chunk_idx = np.arange(len(doc_idx)) - sizes_to_bounds(chunk_counts)[doc_idx]
    end = lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return DocumentChunks(doc_idx, chunk_idx, start, end - start)
