"""PII spans marked `certain` match the reference rules, and the trained classifier detects the remaining PII.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import queries
from reeltally.llm.labelers import PII_KINDS, find_candidates
from reeltally.llm.personal_data import estimate_accuracies, find_personal_data
from tests.comparing import assert_rows
from tests.llm.made_up import (
    arrow_documents,
    edge_case_rows,
    make_documents_df,
    generate_prose,
)


def passes_luhn(number: str) -> bool:
    digits = [
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(re.findall("[0-9]", number)))
    ]
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(digit, 10)) for digit in digits) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(re.findall("[0-9]", span)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@.-+ (é_\n0٣",
    "@b.c",
    "1.2",
    ".0255",
    ".256",
    "4111111111111111",
    "0000 0000",
    "+1 555",
    "555-0100",
]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference(text):
    actual = [
        (PII_KINDS[span.kind].name, span.start, span.end)
        for span in find_candidates(text)
        if span.certain
    ]
    assert actual == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "a.", "Aa ", "1 ", "a-", "f:", "a (at) "]
)
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    assert any(
        span.certain
        for span in find_candidates(unit * 100_000 + " (at) last@example.com 1")
    )


def test_labeler_accuracies_are_estimated_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.6, 0.95, 0.75])
    true_labels = rng.choice([-1, 1], (100_000, 1))
    votes = np.where(
        rng.random((100_000, 3)) < accuracies, true_labels, -true_labels
    ) * (rng.random((100_000, 3)) < 0.8)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.03)


def test_classifier_detects_pii_in_context_and_ignores_hard_negatives(spark):
    pii_examples = [
        ("phone", "please call", "(212) 555-0147"),
        ("email", "write to", "zuth [at] example [dot] org"),
        ("secret", "token =", "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c"),
        ("iban", "my account", "DE89 3704 0044 0532 0130 00"),
        ("ssn", "social security", "078-05-1120"),
        ("name", "to Dr.", "Maria Zuthvarn"),
        ("card", "in 2021", "4111111111111111"),
    ]
    hard_negatives = [
        "order 1234567890123456",
        "version 300.1.2.3",
        "Long Way Home",
        "a_long_variable_name_number_1",
    ]
    texts = [
        f"\U0001f3ac {generate_prose(0, 9)} {context} {span} again"
        for _, context, span in pii_examples
    ] + hard_negatives
    results = find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    spans = {
        row.doc_id: [
            (span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans
        ]
        for row in results
    }
    assert spans == dict(
        enumerate(
            [[(kind, span)] for kind, _, span in pii_examples]
            + [[]] * len(hard_negatives)
        )
    )


def test_query_reports_rule_based_spans_for_edge_case_rows(spark, tmp_path):
    pii_text = "\U0001f3ac version 10.0.0.1, b@example.png +1 (212) 555-0147 a@example.com: 4111-1111-1111-1111"
    rows = [
        *edge_case_rows(),
        (None, pii_text),
        (6, f"{generate_prose(0, 20_000)} {pii_text}"),
    ]
    pq.write_table(arrow_documents(rows), tmp_path / "documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = reference_spans(text) if text and "@" in text else []
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows(queries.personal_data_spans(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
