"""Tests for the factorization machine and quality classifier. The low-quality texts are synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeloom.llm.factorization_machine import FactorizationMachine, SparseRows
from ridgeloom.llm.quality import QualityModel
from ridgeloom.runtime import frame_from_rows
from tests.llm.support import odd_rows, generate_text, table
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def to_sparse_rows(matrix):
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix != 0])


def documents(spark, doc_ids):
    docs = [
        (
            doc_id,
            (
                generate_text(doc_id, 20 + doc_id % 50)
                if doc_id % 3
                else generate_text(doc_id, 40).upper().replace(" ", "!! ")
            ),
        )
        for doc_id in doc_ids
    ]
    return table(spark, docs).withColumn("n_chars", F.length("text"))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (2, 1),
    ]
    return QualityModel.fit(
        documents(spark, range(300)),
        frame_from_rows(spark, labels, LABELS_SCHEMA),
        ["n_chars"],
        200,
    )


def test_margins_match_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6, 5)) * (rng.random((6, 5)) < 0.7)
    weights = rng.normal(size=(4, 5))
    pairwise = sum(
        weights[1:, i] @ weights[1:, j] * x[:, i] * x[:, j]
        for i, j in combinations(range(5), 2)
    )
    np.testing.assert_allclose(
        FactorizationMachine(weights).margins(to_sparse_rows(x)),
        x @ weights[0] + pairwise,
    )

    labels = np.arange(6) % 2
    perturbation = 1e-6 * rng.normal(size=weights.shape)
    margins = [
        FactorizationMachine(weights + sign * perturbation).margins(to_sparse_rows(x))
        for sign in (1, -1)
    ]
    loss_plus, loss_minus = (
        np.mean(np.logaddexp(0, margin) - labels * margin) for margin in margins
    )
    gradient = FactorizationMachine(weights).gradient(to_sparse_rows(x), labels)
    assert loss_plus - loss_minus == pytest.approx(
        2 * (gradient * perturbation).sum(), rel=1e-5
    )


def test_feature_interactions_fit_linearly_inseparable_data():
    x = np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    labels = np.array([1, 0, 0, 1])
    fm_model = FactorizationMachine.fit(
        [(to_sparse_rows(x), labels)], np.full(4, 1e-4), rank=2, steps=300
    )
    np.testing.assert_allclose(
        fm_model.probabilities(to_sparse_rows(x)), labels, atol=0.05
    )


def test_filters_unseen_documents_by_quality(spark, model):
    docs_df = documents(spark, range(1000, 1090))
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in rows(filtered_df)] == [
        doc_id for doc_id in range(1000, 1090) if doc_id % 3
    ]


def test_scores_edge_case_rows(spark, model):
    n_chars_col = F.expr(
        "CASE doc_id WHEN 1 THEN NULL WHEN 2 THEN double('NaN') WHEN 3 THEN -1e300 ELSE length(text) END"
    )
    scored_rows = rows(
        table(spark, odd_rows())
        .withColumn("n_chars", n_chars_col)
        .select("doc_id", model.score())
    )
    scores = [score for _, score in scored_rows]
    assert len(scores) == 7 and all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] and scores[4] == scores[5]


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    model = QualityModel.fit(
        table(spark, []), frame_from_rows(spark, [], LABELS_SCHEMA)
    )
    assert rows(table(spark, odd_rows(10)).select(model.score()).distinct()) == [(0.5,)]
    assert rows(model.keep_good(table(spark, []))) == []
