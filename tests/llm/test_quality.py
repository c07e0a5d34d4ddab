"""The ranking model separates prose from junk on held-out data, and the rejection threshold is a quantile."""

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import queries
from reeltally.llm.logistic import fit_logistic, sigmoid
from reeltally.llm.quality import (
    MeritHistogram,
    document_features,
    drop_low_quality,
    fit_ranking,
    extract_text_features,
    score_quality,
)
from tests.comparing import assert_rows, rows_of
from tests.llm.made_up import (
    edge_case_rows,
    make_documents_df,
    make_labels_df,
    generate_prose,
)
from tests.made_up import make_df


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    words = generate_prose(seed, 30 + seed).split()
    return [" ".join(words[:2] * 40), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


CORPUS = [
    (100 + n, generate_prose(n, 20 + n) if n % 4 else generate_junk_text(n))
    for n in range(200)
]
LABELS = [(100 + n, int(n % 4 > 0)) for n in range(100)]


def test_per_class_recall_on_held_out_sample_data(spark, folders):
    scores_df = queries.quality_scores(spark, folders["medium"]).where("held_out")
    eval_pdf = scores_df.join(
        spark.read.parquet(f"{folders['medium']}/labels.parquet"), "doc_id"
    ).toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() >= 0.9


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    edge_case_labels = [
        (None, 0),
        (101, None),
        (101, 1),
        (9_999, 0),
        (8, 0),
        (8, 1),
        (9, 5),
    ]
    docs_df = make_documents_df(spark, edge_case_rows() + CORPUS)
    labels_df = make_labels_df(spark, LABELS + edge_case_labels)
    scores_df = score_quality(docs_df, labels_df)
    scores_pdf = scores_df.toPandas()
    assert len(scores_pdf) == docs_df.count() and scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    assert scores_pdf[scores_pdf.doc_id.isin([1, 2])].score.nunique() == 1
    held_out_pdf = scores_pdf[scores_pdf.doc_id >= 200]
    assert (held_out_pdf.predicted == (held_out_pdf.doc_id % 4 > 0)).all()
    filtered_df = drop_low_quality(docs_df.repartition(2), labels_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id"),
        rows_of(scores_df.where("predicted = 1").select("doc_id")),
    )


def test_learns_ranking_from_pairwise_preferences_only(spark):
    features_df = document_features(
        make_documents_df(
            spark, [(n, generate_prose(0, 100) + " 7" * 10 * n) for n in range(9)]
        )
    )
    model = fit_ranking(
        features_df,
        make_df(spark, winner=[0, 2, 4, 6, 77, None], loser=[2, 4, 6, 8, 0, 0]),
        100,
    )
    assert [
        row.doc_id
        for row in features_df.orderBy(-model.merit(features_df["features"])).collect()
    ] == list(range(9))


@pytest.mark.parametrize(
    ("share", "rejected"), [(0.0, 0), (0.25, 2), (0.5, 3), (0.75, 6), (None, 2)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, rejected):
    scores = [-3.0, -2.0, 0.0, 1.0, 1.0, 1.0, 2.0, 3.0]
    histogram = MeritHistogram(
        make_df(
            spark, merit=scores, good=[None, False, True, True, False, True, None, True]
        )
    )
    threshold = histogram.quantile(
        histogram.best_reject_share() if share is None else share
    )
    assert sum(score < threshold for score in scores) == rejected


@pytest.mark.parametrize("known", [[], [(100, 0)]])
def test_rejects_nothing_when_a_label_class_is_missing(spark, known):
    scores_df = score_quality(
        make_documents_df(spark, CORPUS[:3]), make_labels_df(spark, known)
    )
    assert_rows(scores_df.select("score", "predicted"), [(0.5, 1)] * 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            make_documents_df(spark, []), make_labels_df(spark, LABELS)
        ).count()
        == 0
    )


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = pa.array([text or "" for _, text in edge_case_rows()] + ["a a", "a a a a"])
    batch_features = extract_text_features(texts)
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(texts[n : n + 1]) for n in range(len(texts))]),
    )
    assert 0 <= batch_features.min() and batch_features.max() <= 1


def test_logistic_regression_recovers_true_weights():
    inputs = np.random.default_rng(0).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.0])
    assert fit_logistic(
        inputs, sigmoid(inputs @ weights), np.ones(500), 1e-6
    ) == pytest.approx(weights, abs=1e-3)
