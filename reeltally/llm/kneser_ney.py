"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for scoring texts by perplexity.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each text is left-padded
with start tokens as its initial context. No n-grams are pruned.

Spark counts the vocabulary and then the highest-order n-grams. At each order, every shard writes its part of
the model and emits two records per n-gram to the next lower order: a continuation count for its suffix, and
context statistics for its prefix. These are all additive, so the records for a word or context never have to
be collected in a single task.

If the model is on a mounted filesystem and fits in one machine's memory, scoring tasks memory-map all its
sorted hash arrays and need no shuffle. Otherwise the model is *routed*: each shard is opened by a single task,
and lookups are shuffled to that task. Both modes produce the same scores.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, octet_length
from xxhash import xxh64_intdigest

from reeltally import filesystem
from reeltally.llm.batches import (
    find_words,
    flatten_to_bytes,
    bounds_to_group_ids,
    splitmix64,
    rebatch_by_text_size,
)
from reeltally.llm.corpus import map_texts
from reeltally.llm.hash_arrays import (
    HashArrays,
    hash_rows,
    downcast_counts,
    write_shard,
)
from reeltally.llm.ngram_counts import (
    BLOCK_SCHEMA,
    Counts,
    aggregate_ngram_counts,
    hop_moduli,
    to_blocks,
)
from reeltally.llm.routed_lookups import map_with_lookups
from reeltally.llm.shared_files import (
    folder_uri,
    create_empty_folder,
    open_mapped,
    publish,
)
from reeltally.operators.layout import get_chunk_count
from reeltally.scratch import create_work_folder

UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2

# Table 0 stores each token's count and id. Table n stores each n-gram's adjusted count and, below the highest
# order, its context statistics: the total count of its successors, and how many have a count of 1, 2 and 3+.
VOCABULARY_TABLE = 0
CONTEXT_COLUMNS = 4

# Standard discounts for counts of 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and metadata of a trained model.

    A ``routed`` model usually still has a ``mapped_vocabulary``. Otherwise its n-grams use word hashes
    instead of ids, so no task needs the whole vocabulary.
    """

    uri: str
    shards: int
    tokens: int
    vocabulary_size: int
    empty_context: list[int]
    discounts: list[list[float]]
    routed: bool = False
    mapped_vocabulary: bool = False

    @property
    def hashes_words(self) -> bool:
        """Whether n-grams use word hashes instead of vocabulary ids."""
        return self.routed and not self.mapped_vocabulary

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that :func:`train_language_model` wrote to ``folder``."""
    uri = folder_uri(spark, folder)
    with open_mapped(f"{uri}/model.json") as source:
        return LanguageModel(**{**json.loads(source.read()), "uri": uri})


def _columns(table: int, order: int) -> int:
    return 2 if table == VOCABULARY_TABLE else 1 + CONTEXT_COLUMNS * (table < order)


def _table(uri: str, shards: int, order: int, table: int, **options) -> HashArrays:
    return HashArrays(f"{uri}/{table}", shards, _columns(table, order), **options)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token bounds of each text."""
    words = find_words(*flatten_to_bytes(pc.ascii_lower(texts)))
    # The end token is the empty string, which can never be a real word.
    hashes = np.fromiter(
        map(xxh64_intdigest, [*words.distinct.to_numpy(zero_copy_only=False), b""]),
        np.uint64,
    )
    return (
        hashes,
        np.insert(words.codes, words.bounds[1:], len(hashes) - 1),
        words.bounds + np.arange(len(texts) + 1),
    )


def _pad_with_start_tokens(
    ids: np.ndarray, bounds: np.ndarray, order: int, mark: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the original ids' new positions."""
    positions = np.arange(len(ids)) + (bounds_to_group_ids(bounds) + 1) * (order - 1)
    padded_ids = np.full(positions[-1] + 1, mark, ids.dtype)
    padded_ids[positions] = ids
    return padded_ids, positions


def _store_vocabulary(
    uri: str, shards: int, shard: int, hashes: np.ndarray, sums: Counts
) -> list[Counts]:
    """Assign token ids and write one vocabulary shard.

    Ids are interleaved across shards. Frequent words get the smallest ids, which reduces later shuffle sizes.
    """
    ids = np.empty(len(hashes), np.uint64)
    ids[np.argsort(sums.counts[0], kind="stable")[::-1]] = (
        FIRST_WORD_ID + shard + shards * np.arange(len(hashes))
    )
    write_shard(
        f"{uri}/{VOCABULARY_TABLE}",
        shard,
        hashes,
        [sums.counts[0], ids],
        stored_bits=64,
    )
    return []


def _store_ngrams(
    uri: str, shard: int, hashes: np.ndarray, sums: Counts
) -> list[Counts]:
    """Write one n-gram shard and return its continuation counts and context statistics for the next lower order."""
    write_shard(f"{uri}/{len(sums.words)}", shard, hashes, sums.counts, stored_bits=32)
    if len(sums.words) == 1:
        return []
    observed = np.flatnonzero(sums.counts[0])
    words = [column[observed] for column in sums.words]
    count = sums.counts[0][observed]
    zeros = np.zeros(len(observed), np.uint8)
    ones = np.ones(len(observed), np.uint8)
    indicators = [mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)]
    return [
        Counts(words[1:], [ones, *[zeros] * CONTEXT_COLUMNS]),
        Counts(words[:-1], [zeros, count, *indicators]),
    ]


def _counts_of_counts(
    spark: SparkSession, uri: str, shards: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each table's total count and a histogram of its entries by count (0 to 4, and 5+)."""

    def tally_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table in range(order + 1):
                counts, frequencies = _table(uri, shards, order, table).tally(shard)
                yield pa.record_batch(
                    {
                        "table": np.full(len(counts), table),
                        "count": counts,
                        "entries": frequencies,
                    }
                )

    frequencies_df = spark.range(shards).mapInArrow(
        tally_shards, "table bigint, count bigint, entries bigint"
    )
    grouped = frequencies_df.groupBy("table", least("count", lit(5)))
    totals = np.zeros(order + 1, np.int64)
    histograms = np.zeros((order + 1, 6), np.int64)
    for table, count, frequency, total in grouped.agg(
        F.sum("entries"), expr("sum(count * entries)")
    ).collect():
        totals[table] += total
        histograms[table, count] = frequency
    return totals, histograms


def estimate_discounts(frequencies: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(frequencies):
        return FALLBACK_DISCOUNTS
    scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = [
        count - (count + 1) * scale * frequencies[count] / frequencies[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train_language_model(
    documents: DataFrame,
    *,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 6 << 20,
    max_mapped_bytes: int = 8 << 30,
) -> LanguageModel:
    """Train a model on the ``text`` column and write it to a new or empty folder (a work folder by default).

    Null or empty text yields only the end token, rows are not deduplicated, and other columns are ignored.
    A model trained on empty input assigns probability 1 to every token. Each task processes about ``shard_bytes``
    of text at a time and needs roughly 40 times that in memory; for large corpora, set it as high as memory allows.
    A trigram model is about the size of its training text, and is routed if its files exceed ``max_mapped_bytes``.
    """
    spark = documents.sparkSession
    folder = folder or create_work_folder(spark, "language-model")
    uri = create_empty_folder(spark, folder)
    for table in range(order + 1):
        create_empty_folder(spark, f"{folder}/{table}")
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    moduli = hop_moduli(get_chunk_count(documents, text_bytes, shard_bytes))
    shards = moduli[-1]

    def can_memory_map() -> bool:
        """Return whether the files written so far can be memory-mapped."""
        fs, path = filesystem.locate(spark, folder)
        return (
            uri.startswith("file:")
            and fs.getContentSummary(path).getLength() <= max_mapped_bytes
        )

    def to_shuffle_blocks(counts: Counts) -> pa.RecordBatch:
        return to_blocks(
            counts, moduli[0], TaskContext.get().partitionId() * moduli[0] % shards
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, shard_bytes):
            hashes, codes, _ = _tokenize(batch["text"])
            yield to_shuffle_blocks(Counts([hashes], [np.bincount(codes)]))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _table(uri, shards, order, VOCABULARY_TABLE)
        for batch in rebatch_by_text_size(batches, shard_bytes):
            hashes, codes, bounds = _tokenize(batch["text"])
            ids = (
                vocabulary.look_up(hash_rows([hashes]))[:, 1]
                if mapped_vocabulary
                else hashes
            )
            padded_ids, positions = _pad_with_start_tokens(
                downcast_counts(ids)[codes], bounds, order, START_ID
            )
            words = [padded_ids[positions - lag] for lag in reversed(range(order))]
            yield to_shuffle_blocks(Counts(words, [np.ones(len(positions), np.uint8)]))

    aggregate_ngram_counts(
        map_texts(documents, count_words, BLOCK_SCHEMA),
        shards,
        [(1, 1)],
        partial(_store_vocabulary, uri, shards),
    )
    mapped_vocabulary = can_memory_map()
    shapes = [(length, _columns(length, order)) for length in range(order, 0, -1)]
    aggregate_ngram_counts(
        map_texts(documents, count_ngrams, BLOCK_SCHEMA),
        shards,
        shapes,
        partial(_store_ngrams, uri),
    )

    totals, histograms = (
        array.tolist() for array in _counts_of_counts(spark, uri, shards, order)
    )
    model = LanguageModel(
        uri,
        shards,
        tokens=totals[VOCABULARY_TABLE],
        vocabulary_size=sum(histograms[VOCABULARY_TABLE]),
        empty_context=[totals[1], *histograms[1][1:3], sum(histograms[1][3:])],
        discounts=[estimate_discounts(histogram[1:5]) for histogram in histograms[1:]],
        routed=not can_memory_map(),
        mapped_vocabulary=mapped_vocabulary,
    )
    with publish(f"{uri}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def _context_terms(
    context_stats: np.ndarray, discounts: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's normalization factor and backoff weight. Unseen contexts back off with weight 1."""
    total = context_stats[..., 0]
    discount_mass = context_stats[..., 1:] @ discounts
    return 1 / np.maximum(total, 1), (discount_mass + (total == 0)) / np.maximum(
        total, 1
    )


def _smoothing_terms(discounts: list[list[float]], counts: np.ndarray) -> np.ndarray:
    """Compute discounted counts using ``discounts[0]`` and context terms using ``discounts[1]``, if present."""
    current_discounts, *higher_discounts = discounts
    discounted_counts = counts[:, 0] - np.take(
        [0, *current_discounts], counts[:, 0], mode="clip"
    )
    return np.column_stack(
        [
            discounted_counts,
            *(
                _context_terms(counts[:, 1:], higher_discounts[0])
                if higher_discounts
                else []
            ),
        ]
    )


def _ngram_hashes(
    ids: np.ndarray, padded_codes: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield one array of hashes per n-gram order.

    Unigram hashes cover the distinct ``ids`` and the start token. Higher orders hash the n-gram ending at
    each position.
    """
    ids = np.append(ids.astype(np.uint64), np.uint64(START_ID))
    yield (hashes := hash_rows([ids]))
    hashes = hashes.take(padded_codes)
    ids = ids.take(padded_codes)
    for _ in range(order - 1):
        yield (hashes := splitmix64(np.roll(hashes, 1) + ids))


def _token_probabilities(
    model: LanguageModel,
    tables: list[HashArrays],
    ids: np.ndarray,
    codes: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return the probability of each token in ``ids[codes]``. An n-gram's entry is also the next token's context."""
    padded_codes, positions = _pad_with_start_tokens(
        codes, bounds, model.order, mark=len(ids)
    )
    terms_by_order = (
        table.look_up(hashes)
        for table, hashes in zip(tables, _ngram_hashes(ids, padded_codes, model.order))
    )
    terms = next(terms_by_order)
    normalizer, backoff = _context_terms(
        np.array(model.empty_context), model.discounts[0]
    )
    probabilities = terms[:, 0] * normalizer + backoff / (model.vocabulary_size + 1)
    probabilities = probabilities.take(padded_codes)
    terms = terms.take(padded_codes, axis=0)
    for higher_terms in terms_by_order:
        (_, normalizer, backoff), terms = terms[:-1].T, higher_terms
        probabilities[1:] = terms[1:, 0] * normalizer + backoff * probabilities[1:]
    return probabilities[positions]


def _get_lookup_hashes(
    model: LanguageModel, vocabulary: HashArrays, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the hashes that :func:`_score_batch` looks up in each table of a routed model."""
    hashes, codes, bounds = _tokenize(batch["text"])
    padded_codes, _ = _pad_with_start_tokens(
        codes, bounds, model.order, mark=len(hashes)
    )
    ids = (
        hashes if model.hashes_words else vocabulary.look_up(hash_rows([hashes]))[:, 1]
    )
    return [hash_rows([hashes]), *_ngram_hashes(ids, padded_codes, model.order)]


def _score_batch(
    model: LanguageModel, batch: pa.RecordBatch, tables: list[HashArrays]
) -> pa.RecordBatch:
    hashes, codes, bounds = _tokenize(batch["text"])
    counts, ids = tables[VOCABULARY_TABLE].look_up(hash_rows([hashes])).T
    smoothed_total = model.tokens + BASELINE_SMOOTHING * (model.vocabulary_size + 1)
    token_metrics = {
        "n_known": (counts > 0).astype(np.int64)[codes],
        "base_score": np.log10((counts + BASELINE_SMOOTHING) / smoothed_total)[codes],
        "score": np.log10(
            _token_probabilities(
                model, tables[1:], hashes if model.hashes_words else ids, codes, bounds
            )
        ),
    }
    doc_metrics = {
        name: np.add.reduceat(values, bounds[:-1])
        for name, values in token_metrics.items()
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_tokens": np.diff(bounds), **doc_metrics}
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under a unigram model
    with add-0.1 smoothing. Both map all out-of-vocabulary words to a single unknown token. Null or empty text
    yields only the end token. Rows with null or duplicate ids are scored normally, and other columns are ignored.
    Empty input returns no rows.
    """
    open_table = partial(_table, model.uri, model.shards, model.order)
    tables = [open_table(VOCABULARY_TABLE)]
    tables += [
        open_table(i + 1, derive=partial(_smoothing_terms, model.discounts[i:]))
        for i in range(model.order)
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_batch(model, batch, tables)
            for batch in rebatch_by_text_size(batches)
        )

    if model.routed:
        get_hashes = partial(_get_lookup_hashes, model, tables[VOCABULARY_TABLE])
        score_batch = partial(_score_batch, model)
        scores_df = map_with_lookups(
            documents, tables, get_hashes, score_batch, SCORES_SCHEMA
        )
    else:
        scores_df = map_texts(documents, score_batches, SCORES_SCHEMA)
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )
