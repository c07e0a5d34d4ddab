"""Document quality scoring from pairwise preferences: a Bradley-Terry model with a quantile threshold.

A document's *merit* is its raw score, a weighted sum of text features. The probability that one document is
preferred to another is the sigmoid of the difference of their merits, so the weights are learned by logistic
regression on feature differences, using a bounded sample of pairs. The threshold is a quantile of the merits
of all documents.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    xxhash64,
)

from reeltally.llm.batches import (
    SLICE_BYTES,
    WHITESPACE,
    classify_bytes,
    find_words,
    flatten_to_bytes,
    to_list_array,
    bounds_to_group_ids,
    chunk_by_size,
    enable_memory_reuse,
    run_bounds,
    splitmix64,
)
from reeltally.llm.corpus import document_id, limit_arrow_batches, sanitized_text
from reeltally.llm.logistic import fit_logistic
from reeltally.operators.joins import lookup
from reeltally.scratch import materialize

# Byte classes whose relative frequencies are features. Control characters form one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    string.punctuation.encode(),
    b"\n",
    WHITESPACE,
)
FEATURE_COUNT = 18

# Features range from 0 to 1, and the merit is piecewise linear in each feature with these knots.
KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1])

L2_PENALTY = 1.0

# Quantiles are exact for merits rounded down to a multiple of this width.
MERIT_BIN_WIDTH = 1 / 256


def _count_repeats(
    text_ids: np.ndarray, values: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate 32-bit values per text, in total and for its most frequent value, excluding first occurrences."""
    keys = np.sort(text_ids << 32 | values.astype(np.int64))
    bounds = run_bounds(keys)
    run_text_ids = keys[bounds[:-1]] >> 32
    repeats = np.diff(bounds) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, num_texts), max_repeats


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, covering character classes, word lengths, repetition and size.

    Ratios are smoothed by adding a constant to the denominator, so very short texts don't get extreme values.
    """
    num_texts = len(texts)
    num_classes = len(BYTE_CLASSES) + 1
    data, bounds = flatten_to_bytes(texts)
    class_counts = [
        np.bincount(classes, minlength=num_classes)
        for classes in np.split(classify_bytes(data, *BYTE_CLASSES), bounds[1:-1])
    ]
    words = find_words(data, bounds)
    lines = find_words(data, bounds, b"\n")
    text_ids = bounds_to_group_ids(words.bounds)
    codes = words.codes.astype(np.uint64)
    in_same_text = text_ids[:-2] == text_ids[2:]
    trigram_hashes = (
        splitmix64(splitmix64(codes[:-2] << 32 | codes[1:-1]) + codes[2:]) >> 32
    )
    is_adjacent_repeat = (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    word_counts = np.diff(words.bounds)
    word_stats = [
        np.bincount(text_ids[words.sizes <= 3], minlength=num_texts),
        np.bincount(text_ids[words.sizes > 24], minlength=num_texts),
        np.bincount(text_ids, np.minimum(words.sizes, 24) / 24, num_texts),
        np.bincount(text_ids[1:][is_adjacent_repeat], minlength=num_texts),
        *_count_repeats(text_ids, codes, num_texts),
        *_count_repeats(
            text_ids[2:][in_same_text], trigram_hashes[in_same_text], num_texts
        ),
    ]
    features = [
        np.array(class_counts) / (np.diff(bounds)[:, None] + 20),
        np.transpose(word_stats) / (word_counts[:, None] + 4),
        _count_repeats(bounds_to_group_ids(lines.bounds), lines.codes, num_texts)[0]
        / (np.diff(lines.bounds) + 1),
        np.minimum(np.log1p(word_counts) / 10, 1),
    ]
    return np.column_stack(features).astype(np.float32)


def text_features() -> Column:
    """Return a ``features`` column computed from the ``text`` column."""

    @arrow_udf("array<float>")
    def compute_features(texts: pa.Array) -> pa.Array:
        enable_memory_reuse()
        features = np.empty((len(texts), FEATURE_COUNT), np.float32)
        for chunk in chunk_by_size(np.diff(flatten_to_bytes(texts)[1]), SLICE_BYTES):
            features[chunk] = extract_text_features(texts[chunk])
        return to_list_array(
            np.arange(len(texts) + 1) * FEATURE_COUNT, features.ravel()
        )

    return compute_features(sanitized_text()).alias("features")


def _piecewise_linear_basis(features: pa.Array) -> np.ndarray:
    """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
    values = features.flatten().to_numpy()[:, None]
    return np.clip((values - KNOTS[:-1]) / np.diff(KNOTS), 0, 1).reshape(
        -1, FEATURE_COUNT * (len(KNOTS) - 1)
    )


@dataclass(frozen=True)
class QualityModel:
    """Ranking weights, the minimum accepted merit, and the fraction of documents below that threshold."""

    weights: np.ndarray
    reject_share: float = 0.0
    threshold: float = 0.0

    def merit(self, features: Column) -> Column:
        """Return the Bradley-Terry score."""
        weights = self.weights

        @arrow_udf("double")
        def compute_merit(vectors: pa.Array) -> pa.Array:
            return pa.array((_piecewise_linear_basis(vectors) * weights).sum(axis=1))

        return compute_merit(features)

    def score(self, merit: Column) -> Column:
        """Return the probability of being preferred to a document at the threshold."""
        return 1 / (1 + exp(self.threshold - merit))


def _sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest hashes, pre-filtering so that tasks emit only likely candidates."""
    row_hash = xxhash64(*df.columns)
    return (
        df.filter((row_hash / 2.0**64 + 0.5) * df.count() <= 2 * limit + 100)
        .orderBy(row_hash)
        .limit(limit)
    )


def fit_ranking(
    features: DataFrame, preferences: DataFrame, max_pairs: int
) -> QualityModel:
    """Fit ranking weights on at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids, sampled by hash.

    ``features`` has ``doc_id`` and :func:`text_features`. Pairs with an unknown or null id are skipped.
    """
    sample = _sample_by_hash(preferences.select("winner", "loser").dropna(), max_pairs)
    pairs = sample.toArrow()
    ids = features.sparkSession.createDataFrame(pairs, sample.schema).select(
        explode(array("winner", "loser"))
    )
    matched_features = features.join(
        broadcast(ids.toDF("doc_id")), "doc_id", "left_semi"
    )
    doc_features = (
        matched_features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    indices = pa.table(
        {
            side: pc.index_in(pairs[side], doc_features["doc_id"])
            for side in pairs.column_names
        }
    )
    winners, losers = (
        _piecewise_linear_basis(doc_features["features"].take(side).combine_chunks())
        for side in indices.drop_null().columns
    )
    ones = np.ones(len(winners))
    return QualityModel(fit_logistic(winners - losers, ones, ones, L2_PENALTY))


def preferences_from_labels(labelled: DataFrame, max_pairs: int) -> DataFrame:
    """Build up to ``max_pairs`` pairs of a ``good`` winner and a bad loser, sampling evenly within each class."""
    ids_by_class = [
        labelled.filter(condition).select("doc_id")
        for condition in ("good", "NOT good")
    ]
    good_ids, bad_ids = (
        _sample_by_hash(ids, max_pairs).toArrow()["doc_id"] for ids in ids_by_class
    )
    num_pairs = min(len(good_ids) * len(bad_ids), max_pairs)
    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(np.resize(ids.to_numpy(), num_pairs))
        for ids in (good_ids, bad_ids)
    )
    return labelled.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


class MeritHistogram:
    """Row and label counts per ``merit`` bin. The ``good`` column is null for unlabelled rows.

    Merits are bounded by the weights, so the histogram stays small regardless of the row count.
    """

    def __init__(self, scored: DataFrame):
        by_bin = scored.groupBy(floor(col("merit") / MERIT_BIN_WIDTH))
        histogram = by_bin.agg(
            count("*"), count_if("good"), count_if(~col("good"))
        ).collect()
        self._steps, *counts = np.array(sorted(histogram) or [(0, 1, 0, 0)]).T
        rows_below, good_below, bad_below = (
            np.cumsum(column) - column for column in counts
        )
        self._shares = rows_below / counts[0].sum()
        self._mistakes = good_below - bad_below

    def best_reject_share(self) -> float:
        """Return the fraction of all rows to reject to minimise misclassifications. Ties go to the widest merit gap."""
        best_indices = np.flatnonzero(self._mistakes == self._mistakes.min())
        return float(
            self._shares[
                best_indices[
                    np.diff(self._steps, prepend=self._steps[0])[best_indices].argmax()
                ]
            ]
        )

    def quantile(self, fraction: float) -> float:
        """Return a merit threshold with ``fraction`` of the rows below it. Rows tied at the cutoff all stay above."""
        bin_index = np.searchsorted(self._shares, fraction, side="right") - 1
        gap_start = self._steps[bin_index - 1] + 1 if bin_index else self._steps[0]
        return float((gap_start + self._steps[bin_index]) / 2 * MERIT_BIN_WIDTH)


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    *,
    max_pairs: int = 20_000,
    reject_share: float | None = None,
) -> QualityModel:
    """Fit a ranking on pairs sampled from ``labels`` of ``doc_id`` and ``quality`` (1 or 0), and set the threshold.

    The threshold is the ``reject_share`` quantile, which defaults to the fraction that best matches the labels.
    Null labels, labels of unknown documents and evenly split conflicting labels are ignored. Unless both classes
    are present, all documents get the same score and are accepted.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(document_id())
        .agg(avg("quality").alias("share"))
    )
    majority_labels = mean_labels.filter("share <> 0.5").select(
        "doc_id", (col("share") > 0.5).alias("good")
    )
    labelled = materialize(
        lookup(features, majority_labels, "doc_id", "left"), "labelled"
    )
    model = fit_ranking(
        features, preferences_from_labels(labelled, max_pairs), max_pairs
    )
    histogram = MeritHistogram(
        labelled.withColumn("merit", model.merit(col("features")))
    )
    fraction = histogram.best_reject_share() if reject_share is None else reject_share
    return replace(model, reject_share=fraction, threshold=histogram.quantile(fraction))


def document_features(documents: DataFrame) -> DataFrame:
    """Compute and materialize each row's ``doc_id`` and ``features``."""
    limit_arrow_batches(documents.sparkSession)
    return materialize(documents.select(document_id(), text_features()), "features")


def score_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and ``merit``.

    Scores depend only on the text, so identical texts tie; null is treated as empty. Rows with null or duplicate
    ids are scored as usual, other columns are ignored, and empty input returns no rows. ``options`` are passed to
    :func:`fit_quality_model`.
    """
    features = document_features(documents)
    model = fit_quality_model(features, labels, **options)
    score = model.score(col("merit"))
    merits = features.select("doc_id", model.merit(col("features")).alias("merit"))
    return merits.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "merit",
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter to the rows that :func:`score_quality` accepts, preserving all columns.

    Features are recomputed in the filter, which is cheaper than shuffling the texts to join them to their scores.
    """
    model = fit_quality_model(document_features(documents), labels, **options)
    return documents.filter(model.score(model.merit(text_features())) >= 0.5)
