"""Incrementally update token counts after edits without re-encoding entire documents.

Each document stores a segment tree whose leaves are short runs of pre-tokens and whose nodes sum their
character and token counts. An edit is located by descending the tree by character count. Only the affected
leaves, with one character of context on either side, are re-encoded: leaf boundaries depend only on adjacent
characters, so the tokens of all other leaves are unchanged. The changed leaves' ancestors are then updated.

Counting and editing both run per row with no shuffle. Persist the result to apply further edits later.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    zip_with,
)

from reeltally.llm.batches import (
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
    rebatch_by_text_size,
)
from reeltally.llm.corpus import limit_arrow_batches, map_texts
from reeltally.llm.tokenization import EncodedBatch, Encoder, read_tokenizer

TOKEN_COUNT_SCHEMA = "doc_id bigint, text string, tree binary, n_tokens bigint"
EDIT_RESULT_SCHEMA = f"{TOKEN_COUNT_SCHEMA}, n_tokens_before bigint, n_edits bigint, reencoded_chars bigint"

# Edits apply from left to right: retain ``keep`` characters, delete ``remove`` characters, then add ``insert``.
EDITS_SCHEMA = "array<struct<keep: bigint, remove: bigint, insert: string>>"

# Maximum pre-tokens in a new leaf. Leaves are split when edits grow them beyond twice this size.
LEAF_SIZE = 16

CHARACTERS, TOKENS = 0, 1


class CountTree:
    """A segment tree of (characters, tokens). Node 1 is the root; node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        """Build a tree from one or more leaves."""
        width = 1 << (len(leaves) - 1).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def load(cls, serialized: bytes) -> "CountTree":
        """Deserialize a value of the ``tree`` column."""
        return cls(np.frombuffer(serialized, "<i4").reshape(-1, 2).copy())

    def locate(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaf index for each character position, with that leaf's start and end offsets in the text."""
        node = np.ones_like(positions)
        start = np.zeros_like(positions)
        for _ in range(self.width.bit_length() - 1):
            middle = start + self.nodes[2 * node, CHARACTERS]
            go_right = positions >= middle
            node = 2 * node + go_right
            start = np.where(go_right, middle, start)
        return node - self.width, start, start + self.nodes[node, CHARACTERS]

    def replace(
        self,
        starts: np.ndarray,
        old_sizes: np.ndarray,
        new_sizes: np.ndarray,
        leaves: np.ndarray,
    ) -> "CountTree":
        """Replace ranges of leaves. Updates the tree in place, or returns a rebuilt tree if a range has grown."""
        node = self.width + concat_ranges(starts, old_sizes)
        if len(leaves) > len(node):
            unchanged = np.delete(self.nodes, node, axis=0)[self.width :]
            return self.over(
                np.insert(
                    unchanged,
                    np.repeat(starts - sizes_to_bounds(old_sizes)[:-1], new_sizes),
                    leaves,
                    axis=0,
                )
            )
        self.nodes[node] = leaves
        for _ in range(self.width.bit_length() - 1):
            node //= 2
            self.nodes[node] = self.nodes[2 * node] + self.nodes[2 * node + 1]
        return self


def _leaves(span_counts: EncodedBatch, leaf_counts: np.ndarray) -> EncodedBatch:
    """Distribute each text's pre-tokens evenly across the given number of leaves and sum the counts per leaf."""
    bounds = sizes_to_bounds(leaf_counts)
    text_idx = bounds_to_group_ids(bounds)
    offsets = (
        (np.arange(len(text_idx)) - bounds[text_idx])
        * np.diff(span_counts.bounds)[text_idx]
        // leaf_counts[text_idx]
    )
    prefix_sums = np.vstack([[0, 0], np.cumsum(span_counts.values, axis=0)])
    return EncodedBatch(
        np.diff(
            prefix_sums[
                np.append(
                    span_counts.bounds[text_idx] + offsets, len(span_counts.values)
                )
            ],
            axis=0,
        ),
        bounds,
    )


def _tree_columns(trees: list[CountTree]) -> dict[str, pa.Array]:
    return {
        "tree": pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
        "n_tokens": pa.array([tree.nodes[1, TOKENS] for tree in trees], pa.int64()),
    }


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Count tokens and return each row's ``doc_id``, ``text``, ``tree`` and ``n_tokens``.

    Null text becomes an empty string with no tokens. Rows with null or duplicate ids are counted normally,
    other columns are dropped, and empty input returns no rows.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in rebatch_by_text_size(batches):
            span_counts = encoder.measure(batch["text"])
            widths = 1 << np.ceil(
                np.log2(np.maximum(np.diff(span_counts.bounds) / LEAF_SIZE, 1))
            ).astype(np.int64)
            leaves, bounds = _leaves(span_counts, widths)
            trees = [
                CountTree.over(doc_leaves)
                for doc_leaves in np.split(leaves, bounds[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": batch["text"],
                    **_tree_columns(trees),
                }
            )

    return map_texts(documents, build_trees, TOKEN_COUNT_SCHEMA)


class _Splice(NamedTuple):
    """An edited text, with the affected leaf ranges and the updated text of each range."""

    text: str
    first_leaves: np.ndarray
    leaf_counts: np.ndarray
    regions: list[str]


def _splice(
    text: str, tree: CountTree, keep: np.ndarray, remove: np.ndarray, insert: np.ndarray
) -> _Splice:
    ends = np.cumsum(keep + remove)
    starts, ends = np.minimum(ends - remove, len(text)), np.minimum(ends, len(text))
    unchanged = [
        text[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    ]
    edited = "".join(map(str.__add__, unchanged, [*insert, ""]))
    shift = sizes_to_bounds(np.fromiter(map(len, insert), np.int64) - (ends - starts))

    (first, last), (low, _), (_, high) = tree.locate(
        np.clip([starts - 1, ends], 0, max(len(text) - 1, 0))
    )
    first_edits = np.flatnonzero(first > np.append(-1, last[:-1]))
    last_edits = np.append(first_edits[1:], len(ends)) - 1
    spans = zip(
        (low[first_edits] + shift[first_edits]).tolist(),
        (high[last_edits] + shift[last_edits + 1]).tolist(),
    )
    return _Splice(
        edited,
        first[first_edits],
        last[last_edits] - first[first_edits] + 1,
        [edited[start:end] for start, end in spans],
    )


def _edit_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    trees = [CountTree.load(serialized) for serialized in batch["tree"].to_pylist()]
    edit_counts = (
        pc.list_value_length(batch["edits"]).fill_null(0).to_numpy().astype(np.int64)
    )
    keep, remove, insert = batch["edits"].flatten().flatten()
    fields = [
        np.clip(lengths.fill_null(0).to_numpy(), 0, 1 << 31)
        for lengths in (keep, remove)
    ]
    fields.append(insert.fill_null("").to_numpy(zero_copy_only=False))

    edit_bounds = sizes_to_bounds(edit_counts)
    edited_rows = np.flatnonzero(edit_counts)
    splices = [
        _splice(
            texts[row],
            trees[row],
            *(field[edit_bounds[row] : edit_bounds[row + 1]] for field in fields),
        )
        for row in edited_rows
    ]
    span_counts = encoder.measure(
        pa.array(
            [region for splice in splices for region in splice.regions], pa.string()
        )
    )
    old_sizes = np.concatenate(
        [np.zeros(0, np.int64), *(splice.leaf_counts for splice in splices)]
    )
    required_sizes = -(-np.diff(span_counts.bounds) // LEAF_SIZE)
    new_sizes = np.where(required_sizes > 2 * old_sizes, required_sizes, old_sizes)
    leaves, leaf_bounds = _leaves(span_counts, new_sizes)

    reencoded_chars = np.zeros(len(batch), np.int64)
    region_bounds = sizes_to_bounds([len(splice.regions) for splice in splices])
    for row, splice, start, stop in zip(
        edited_rows, splices, region_bounds, region_bounds[1:]
    ):
        doc_leaves = leaves[leaf_bounds[start] : leaf_bounds[stop]]
        trees[row] = trees[row].replace(
            splice.first_leaves, splice.leaf_counts, new_sizes[start:stop], doc_leaves
        )
        texts[row], reencoded_chars[row] = splice.text, sum(map(len, splice.regions))
    metrics = {
        "n_tokens_before": batch["n_tokens"],
        "n_edits": edit_counts,
        "reencoded_chars": reencoded_chars,
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "text": texts, **_tree_columns(trees), **metrics}
    )


def apply_edits(
    token_counts: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens` or of a previous call. The tokenizer must be the same.

    ``edits`` holds each row's list of (keep, remove, insert), measured in code points. A null list is a no-op,
    null or negative lengths are treated as 0, a null insertion is treated as empty, and offsets are clamped to
    the end of the text. Returns the updated ``text``, ``tree`` and ``n_tokens``, plus ``n_tokens_before``,
    ``n_edits`` and ``reencoded_chars``.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        return (_edit_batch(batch, encoder) for batch in rebatch_by_text_size(batches))

    limit_arrow_batches(token_counts.sparkSession)
    with_edits = token_counts.select(
        "doc_id", "text", "tree", "n_tokens", edits.cast(EDITS_SCHEMA).alias("edits")
    )
    return with_edits.mapInArrow(edit_batches, EDIT_RESULT_SCHEMA)


def regex_edits(
    text: Column, pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Build edits that replace each regex match with ``replace(match)``. The pattern must not match an empty string."""
    matches = regexp_extract_all(text, lit(pattern), 0)
    edits = zip_with(
        split(text, pattern),
        matches,
        lambda gap, match: struct(
            length(gap).alias("keep"),
            length(match).alias("remove"),
            replace(match).alias("insert"),
        ),
    )
    return F.filter(edits, lambda edit: edit["remove"].isNotNull())
