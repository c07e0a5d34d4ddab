"""The CRF matches brute-force enumeration of label sequences and detects languages and code-switching."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import queries
from reeltally.llm.crf import (
    HASH_BITS,
    Lexicon,
    Tagger,
    forward_backward,
    word_features,
)
from reeltally.llm.language import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_identifier,
)
from tests.comparing import assert_rows
from tests.llm.made_up import (
    SYLLABLES,
    edge_case_rows,
    make_documents_df,
    generate_prose,
)


def path_probabilities(
    potentials: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    weights = {
        path: potentials[range(len(path)), path].prod(dtype=float)
        * transitions[path[:-1], path[1:]].prod(dtype=float)
        for path in product(range(len(transitions)), repeat=len(potentials))
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_prose(n, 150, lang), lang)
        for n in range(1_000, 1_030)
        for lang in SYLLABLES
    ]
    return train_language_identifier(
        make_documents_df(
            spark, [*rows, (1, None, "dd"), (2, "12", "ee"), (3, "word", None)]
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 9, 11])
    potentials = rng.random((11, 3))
    transitions = rng.random((3, 3))
    expected = np.zeros_like(potentials)
    for start, stop in zip(bounds, bounds[1:]):
        for path, probability in path_probabilities(
            potentials[start:stop], transitions
        ).items():
            expected[range(start, stop), path] += probability
    assert forward_backward(
        potentials, bounds, transitions
    ).marginals() == pytest.approx(expected)


def test_gradients_match_finite_differences():
    words = pa.array(["ka", "schön", "да"])
    codes = np.array([0, 1, 1, 2])
    labels = (0, 1, 1, 0)
    tagger = Tagger.untrained(Lexicon(pa.array(["да"]), pa.array([[1]]), 2), 2)
    tagger.weights += np.random.default_rng(0).normal(0, 0.1, tagger.weights.shape)
    tagger.transitions += [[0.5, -0.2], [0.1, 0.3]]
    weight_grads, transition_grads = tagger.gradients(
        words, codes, np.array([0, 4]), np.array(labels)
    )
    spelling_feature = word_features(words, tagger.lexicon)[1][1]
    lexicon_feature = (1 << HASH_BITS) + 1
    for params, grads, index in [
        (tagger.weights, weight_grads, (spelling_feature, 0)),
        (tagger.weights, weight_grads, (lexicon_feature, 1)),
        (tagger.transitions, transition_grads, (0, 1)),
    ]:
        log_likelihoods = []
        for delta in (0.01, -0.02, 0.01):
            params[index] += delta
            probabilities = path_probabilities(
                tagger.potentials(words)[codes], np.exp(tagger.transitions)
            )
            log_likelihoods.append(np.log(probabilities[labels]))
        assert grads[index] != 0 and grads[index] == pytest.approx(
            (log_likelihoods[0] - log_likelihoods[1]) / 0.02, abs=1e-3
        )


def test_detects_language_switches_within_document(spark, identifier):
    segments = [
        generate_prose(1, 12, "cc"),
        generate_prose(2, 40, "bb").upper(),
        generate_prose(3, 8, "aa"),
    ]
    text = " — ".join(segments)
    _, row = identify_languages(
        make_documents_df(spark, [(1, "да"), (2, text)]).coalesce(1), identifier
    ).collect()
    actual = [(text[span.start : span.end], span.lang) for span in row.spans]
    assert actual == list(
        zip((segment.rstrip(".,") for segment in segments), ["cc", "bb", "aa"])
    )
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(40 / 60, abs=0.02))


def test_edge_case_rows_are_classified_on_full_text(spark, identifier):
    rows = [
        *edge_case_rows(),
        (10, f"{generate_prose(1, 2_000, 'bb')} {generate_prose(2, 3_000, 'cc')}"),
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), identifier)
    assert identifier.languages == list(SYLLABLES)
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    undetermined_df = predictions_df.where(
        "lang_pred = 'und' AND score = 0 AND size(spans) = 0"
    )
    assert_rows(undetermined_df.select("doc_id"), [(1,), (2,), (3,), (9,), (None,)])
    assert_rows(
        predictions_df.where("doc_id IN (5, 6, 10)").select("lang_pred"),
        [("aa",)] * 4 + [("cc",)],
    )


def test_per_language_recall_on_held_out_sample_data(spark, folders):
    predictions_df = queries.document_languages(spark, folders["medium"]).where(
        "held_out"
    )
    eval_pdf = predictions_df.join(
        spark.read.parquet(f"{folders['medium']}/documents.parquet"), "doc_id"
    ).toPandas()
    assert (eval_pdf.lang_pred == eval_pdf.lang).groupby(
        eval_pdf.lang
    ).mean().min() >= 0.95


def test_handles_empty_inputs(spark):
    empty_model = train_language_identifier(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), empty_model).count() == 0
    assert (
        identify_languages(make_documents_df(spark, [(1, "a word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_language_column_with_too_many_distinct_values(spark):
    with pytest.raises(ValueError, match="different values"):
        train_language_identifier(
            make_documents_df(
                spark, [(n, "word", str(n)) for n in range(MAX_LANGUAGES + 1)]
            )
        )
