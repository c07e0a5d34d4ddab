"""Personal data (PII) detection using weak supervision.

A single pass over the texts finds candidate spans and collects the labelers' votes. Spark counts each vote
pattern across the corpus. Expectation-maximisation uses labeler agreement to estimate each labeler's accuracy
without manual labels, giving the probability that each candidate is PII. These soft labels train a classifier
that also uses a span's shape and adjacent characters. It is applied as a column expression, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    desc,
    exp,
    inline,
    lit,
    split,
    struct,
    transform,
)

from reeltally.llm.batches import rebatch_by_text_size
from reeltally.llm.corpus import map_texts
from reeltally.llm.labelers import FOR, PII_KINDS, LABELERS, Candidate, find_candidates
from reeltally.llm.logistic import fit_logistic, sigmoid
from reeltally.scratch import materialize

CANDIDATES_SCHEMA = "array<struct<kind: int, start: int, end: int, certain: boolean, votes: array<int>, features: array<int>>>"
CANDIDATE_TYPE = pa.struct(
    {
        **dict.fromkeys(["kind", "start", "end"], pa.int32()),
        "certain": pa.bool_(),
        **dict.fromkeys(["votes", "features"], pa.list_(pa.int32())),
    }
)

# Prior accuracy of each labeler, and the prior's strength as a pseudo-count of votes.
PRIOR_ACCURACIES = np.array([0.9, 0.75, 0.8])
PRIOR_VOTES = 20
MAX_ITERATIONS = 1000

# Traits are categorical span attributes, one-hot encoded with one feature per (kind, trait, value).
TRAITS, TRAIT_VALUES = len(LABELERS) + 4, 5
FEATURE_COUNT = len(PII_KINDS) * TRAITS * TRAIT_VALUES
L2_PENALTY = 0.1


def _character_class(character: str) -> int:
    return (
        1
        if character.isalpha()
        else 2 if character.isdigit() else 3 if character.strip() else 0
    )


def _extract_span_features(text: str, span: Candidate) -> list[int]:
    """Return feature indices for the span's votes, length, digit ratio and adjacent character classes."""
    length = span.end - span.start
    traits = [
        *(vote + 1 for vote in span.votes),
        min(length // 10, TRAIT_VALUES - 1),
        (TRAIT_VALUES - 1)
        * sum(map(str.isdigit, text[span.start : span.end]))
        // length,
        _character_class(text[max(span.start - 1, 0) : span.start]),
        _character_class(text[span.end : span.end + 1]),
    ]
    return [
        (span.kind * TRAITS + trait) * TRAIT_VALUES + value
        for trait, value in enumerate(traits)
    ]


def vote_on_candidates(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, including their labeler votes and features."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = batch["text"].to_pylist()
            candidates = [
                [
                    (*span, _extract_span_features(text, span))
                    for span in find_candidates(text)
                ]
                for text in texts
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "candidates": pa.array(candidates, pa.list_(CANDIDATE_TYPE)),
                }
            )

    return map_texts(
        documents, scan_batches, f"doc_id bigint, candidates {CANDIDATES_SCHEMA}"
    )


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the PII probability for each row of votes, assuming a uniform prior and independent labeler errors."""
    return sigmoid((votes * np.log(accuracies / (1 - accuracies))).sum(axis=1))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation over vote pattern counts."""
    accuracies = PRIOR_ACCURACIES
    for _ in range(MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACIES) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.maximum(estimate, 0.5)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-7):
            break
    return accuracies


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler ``accuracies`` per PII kind, and feature ``weights`` trained on the resulting soft labels."""

    accuracies: np.ndarray
    weights: np.ndarray

    def chance(self, features: Column) -> Column:
        """Return the probability that a span with these features is PII."""
        weights = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<double>"
        )
        return 1 / (
            1
            + exp(
                -aggregate(
                    features, lit(0.0), lambda total, feature: total + weights[feature]
                )
            )
        )


def _column_to_matrix(table: pa.Table, name: str, width: int) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(-1, width)


def fit_span_classifier(candidates: DataFrame, max_examples: int) -> SpanClassifier:
    """Estimate accuracies from all votes, and train on at most ``max_examples`` distinct feature vectors."""
    examples = materialize(
        candidates.select(inline("candidates"))
        .groupBy("kind", "votes", "features")
        .count(),
        "votes",
    )
    patterns = (
        examples.groupBy("kind", "votes")
        .agg(F.sum("count").alias("count"))
        .orderBy("kind", "votes")
        .toArrow()
    )
    votes = _column_to_matrix(patterns, "votes", len(LABELERS))
    counts = patterns["count"].to_numpy()
    kind_masks = [patterns["kind"].to_numpy() == kind for kind in range(len(PII_KINDS))]
    accuracies = np.array(
        [estimate_accuracies(votes[mask], counts[mask]) for mask in kind_masks]
    )

    sample = examples.orderBy(desc("count"), "features").limit(max_examples).toArrow()
    features = np.zeros((len(sample), FEATURE_COUNT))
    np.put_along_axis(
        features, _column_to_matrix(sample, "features", TRAITS), 1, axis=1
    )
    posteriors = compute_posteriors(
        _column_to_matrix(sample, "votes", len(LABELERS)),
        accuracies[sample["kind"].to_numpy()],
    )
    return SpanClassifier(
        accuracies,
        fit_logistic(features, posteriors, sample["count"].to_numpy(), L2_PENALTY),
    )


def find_personal_data(
    documents: DataFrame, *, min_chance: float = 0.65, max_examples: int = 20_000
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` of (kind, start, end, certain, chance), sorted by kind and start.

    Offsets are in code points and end-exclusive. Well-formed emails, IPv4 addresses, card numbers and
    international phone numbers are ``certain`` and always reported. Other candidates need a positive vote and a
    predicted probability of at least ``min_chance``. Spans may overlap. Null or empty texts have no spans. Rows with
    null or duplicate ids are scanned as usual, other columns are ignored, and empty input returns no rows.
    """
    candidates = materialize(vote_on_candidates(documents), "candidates")
    classifier = fit_span_classifier(candidates, max_examples)
    kind_names = lit([kind.name for kind in PII_KINDS])

    def score_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "certain")]
        return struct(
            kind_names[span["kind"]].alias("kind"),
            *fields,
            classifier.chance(span["features"]).alias("chance"),
        )

    scored_spans = transform(
        F.filter("candidates", lambda span: array_contains(span["votes"], FOR)),
        score_span,
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["certain"] | (span["chance"] >= min_chance)
    )
    return candidates.select("doc_id", accepted_spans.alias("spans"))
