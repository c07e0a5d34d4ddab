"""Word-level and document-level language identification, with support for code-switched text.

Spark builds a lexicon of each language's frequent words from all labelled documents and draws a bounded sample
of passages. Runs of words from different passages are concatenated into code-switched sequences, which train
the weights and transitions of a conditional random field (CRF). Tasks then label full texts with forward-backward.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    sort_array,
    substring,
    xxhash64,
)

from reeltally.llm.batches import (
    WordCache,
    Words,
    sizes_to_bounds,
    byte_to_char_offsets,
    find_words,
    flatten_to_bytes,
    to_list_array,
    bounds_to_group_ids,
    concat_ranges,
    run_bounds,
    rebatch_by_text_size,
)
from reeltally.llm.corpus import map_texts, sanitized_text
from reeltally.llm.crf import Lexicon, Tagger, forward_backward
from reeltally.scratch import materialize

UNDETERMINED = "und"
SEPARATORS = bytes(
    byte for byte in range(0x80) if chr(byte) not in string.ascii_letters
)
LETTER_PATTERN = r"\pL"

# Model size grows with the number of languages, so more labels than this are treated as an input error.
MAX_LANGUAGES = 256

# A lexicon entry encodes a language and a frequency band: log base 4 of the word's frequency over the minimum.
FREQUENCY_BANDS = 8

PASSAGE_CHARACTERS = 400
MEAN_RUN_WORDS = 16
RUNS_PER_SEQUENCE = 3
RUNS_PER_STEP = 450
LEARNING_RATE = 0.15

PREDICTION_SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A CRF tagger and the languages that its label indices map to."""

    languages: list[str]
    tagger: Tagger


def _find_words_with_letters(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    """Tokenize into runs of ASCII letters and non-ASCII characters, keeping those with at least one letter."""
    words = find_words(data, text_bounds, SEPARATORS)
    has_letter = pc.match_substring_regex(
        words.distinct.cast(pa.large_string()), LETTER_PATTERN
    )
    mask = has_letter.to_numpy(zero_copy_only=False)[words.codes]
    bounds = sizes_to_bounds(mask)[words.bounds]
    return Words(
        words.distinct, words.codes[mask], words.starts[mask], words.sizes[mask], bounds
    )


def _to_lowercase(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(words.cast(pa.string()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = _find_words_with_letters(*flatten_to_bytes(batch["text"]))
        labels = batch["label"].to_numpy()[bounds_to_group_ids(words.bounds)]
        keys, counts = np.unique(labels << 32 | words.codes, return_counts=True)
        lowercase_words = _to_lowercase(words.distinct).take(keys & 0xFFFFFFFF)
        yield pa.record_batch(
            {"label": keys >> 32, "word": lowercase_words, "count": counts}
        )


def _build_lexicon(labelled: DataFrame, num_languages: int, size: int) -> Lexicon:
    """Build a lexicon of words with a relative frequency of at least ``1 / size``, so at most ``size`` per language."""
    partial_counts = map_texts(
        labelled, _count_words, "label bigint, word string, count bigint", ["label"]
    )
    counts = materialize(
        partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count")),
        "lexicon",
    )
    totals = counts.groupBy("label").agg(F.sum("count").alias("total"))
    freq_ratio = col("count") * float(size) / col("total")
    entry = col("label") * FREQUENCY_BANDS + least(
        floor(log(4.0, freq_ratio)), lit(FREQUENCY_BANDS - 1)
    )
    frequent_words = counts.join(broadcast(totals), "label").filter(freq_ratio >= 1)
    by_word = frequent_words.filter(length("word") <= PASSAGE_CHARACTERS).groupBy(
        "word"
    )
    table = by_word.agg(sort_array(collect_list(entry))).toArrow()
    return Lexicon(
        *(column.combine_chunks() for column in table.columns),
        num_languages * FREQUENCY_BANDS,
    )


def _sample_passages(
    labelled: DataFrame, document_counts: list[int], limit: int
) -> pa.Table:
    """Sample a passage at a hash-based offset from each of up to ``limit`` documents, roughly balanced by language."""
    text_hash = pmod(xxhash64("text"), lit(1 << 40))
    start = 1 + text_hash % greatest(length("text") - PASSAGE_CHARACTERS + 1, lit(1))
    rank = text_hash.cast("double") * lit(document_counts)[col("label").cast("int")]
    passages = labelled.withColumns(
        {"rank": rank, "text": substring("text", start, PASSAGE_CHARACTERS)}
    )
    return (
        passages.filter(col("rank") < 2.0**40 * limit)
        .distinct()
        .orderBy("rank", "label")
        .limit(limit)
        .toArrow()
    )


def _train(tagger: Tagger, passages: pa.Table, steps: int) -> None:
    """Maximise the likelihood with AdaGrad, sampling new code-switched sequences at each step."""
    words = _find_words_with_letters(
        *flatten_to_bytes(passages["text"].combine_chunks())
    )
    if not len(words.codes):
        return
    vocab = _to_lowercase(words.distinct)
    passage_ids = bounds_to_group_ids(words.bounds)
    rng = np.random.default_rng(0)
    labels = passages["label"].to_numpy()[passage_ids]
    parameters = tagger.weights, tagger.transitions
    squared_grad_sums = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(steps):
        starts = rng.integers(len(labels), size=RUNS_PER_STEP)
        remaining_words = words.bounds[passage_ids[starts] + 1] - starts
        sizes = np.minimum(
            rng.geometric(1 / MEAN_RUN_WORDS, RUNS_PER_STEP), remaining_words
        )
        indices = concat_ranges(starts, sizes)
        vocab_ids, codes = np.unique(words.codes[indices], return_inverse=True)
        grads = tagger.gradients(
            vocab.take(vocab_ids),
            codes,
            sizes_to_bounds(sizes)[::RUNS_PER_SEQUENCE],
            labels[indices],
        )
        for parameter, squared_grad_sum, grad in zip(
            parameters, squared_grad_sums, grads
        ):
            squared_grad_sum += grad**2
            parameter += LEARNING_RATE * grad / np.sqrt(squared_grad_sum)


def train_language_identifier(
    documents: DataFrame,
    *,
    max_passages: int = 8000,
    lexicon_size: int = 20_000,
    steps: int = 80,
) -> LanguageIdentifier:
    """Train a language identifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    The weights are fitted on at most ``max_passages`` deduplicated passages. The lexicon has at most
    ``lexicon_size`` words per language. If no rows qualify, the only language is ``und``.
    """
    valid_docs = documents.select(col("lang").cast("string"), sanitized_text())
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    lang_counts = dict(
        sorted(valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    ) or {UNDETERMINED: 0}
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    labelled = valid_docs.select(
        (array_position(lit(list(lang_counts)), col("lang")) - 1).alias("label"), "text"
    )
    tagger = Tagger.untrained(
        _build_lexicon(labelled, len(lang_counts), lexicon_size), len(lang_counts)
    )
    _train(
        tagger,
        _sample_passages(labelled, list(lang_counts.values()), max_passages),
        steps,
    )
    return LanguageIdentifier(list(lang_counts), tagger)


def _label_batch(
    batch: pa.RecordBatch, identifier: LanguageIdentifier, cache: WordCache
) -> pa.RecordBatch:
    data, text_bounds = flatten_to_bytes(batch["text"])
    words = _find_words_with_letters(data, text_bounds)
    languages = pa.array([*identifier.languages, UNDETERMINED])
    cache_indices = cache.places(words.distinct)[words.codes]
    potentials = (
        cache.results.flatten()
        .to_numpy()
        .reshape(-1, len(identifier.languages))
        .take(cache_indices, axis=0)
    )
    marginals = forward_backward(
        potentials, words.bounds, np.exp(identifier.tagger.transitions)
    ).marginals()

    text_ids = bounds_to_group_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    scores = np.array(
        [np.bincount(text_ids, column, len(batch)) for column in marginals.T]
    ) / np.maximum(word_counts, 1)
    labels = marginals.argmax(axis=1)
    span_bounds = run_bounds(text_ids * len(languages) + labels)
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    byte_offsets = [
        text_bounds[text_ids[first]],
        words.starts[first],
        words.starts[last] + words.sizes[last],
    ]
    text_start, start, end = byte_to_char_offsets(data, np.array(byte_offsets))
    spans = pa.record_batch(
        {
            "start": start - text_start,
            "end": end - text_start,
            "lang": languages.take(labels[first]),
        }
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": languages.take(
                np.where(word_counts > 0, scores.argmax(axis=0), len(languages) - 1)
            ),
            "score": np.minimum(scores.max(axis=0), 1),
            "spans": to_list_array(
                np.searchsorted(first, words.bounds), spans.to_struct_array()
            ),
        }
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Predict each document's language and return ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language with the highest expected fraction of words, with ties broken by name, and
    ``score`` is that fraction. ``spans`` are runs of words with the same most likely language, as end-exclusive
    code point offsets. Null texts and texts without letters get ``und`` and a score of 0. Rows with null or
    duplicate ids are labelled as usual, other columns are ignored, and empty input returns no rows.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compute_potentials(words: pa.Array) -> pa.Array:
            potentials = identifier.tagger.potentials(_to_lowercase(words))
            return pa.FixedSizeListArray.from_arrays(
                potentials.ravel(), potentials.shape[1]
            )

        cache = WordCache(compute_potentials)
        return (
            _label_batch(batch, identifier, cache)
            for batch in rebatch_by_text_size(batches)
        )

    return map_texts(documents, label_batches, PREDICTION_SCHEMA)
