"""Toxicity classifier tests. The insults are made-up words."""

import random

import numpy as np
import pytest

from loadbay.frames import create_local_df
from loadbay.llm.toxicity import Entries, fit_non_negative_pu, train_toxicity
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text
from tests.support import assert_same_rows


def test_class_prior_corrects_for_unlabelled_positives():
    rows = np.arange(2000)
    is_toxic, is_labelled = rows < 400, rows < 40
    features = Entries(rows[is_toxic], np.zeros(400, int), np.ones(400))

    def fit_and_predict(prior):
        (weight,), bias = fit_non_negative_pu(
            features, 1, is_labelled, rows >= 0, prior
        )
        return 1 / (1 + np.exp([-bias, -bias - weight]))

    assert fit_and_predict(0.2) == pytest.approx([0, 1], abs=0.05)
    assert fit_and_predict(0.1) == pytest.approx([0, 0.5], abs=0.05)


def test_risk_stays_non_negative_when_overfitting():
    rows, prior = np.arange(500), 0.3
    features = Entries(rows[:20], rows[:20], np.ones(20))
    weights, bias = fit_non_negative_pu(features, 20, rows < 20, rows >= 0, prior)
    losses = (1 + np.exp(-bias - features.times(weights, len(rows)))) ** -2
    assert losses.mean() - prior * losses[:20].mean() > -0.01


def test_detects_unseen_toxic_texts_from_few_labelled_positives(spark):
    def make_text(doc_id):
        insult = rng.choice(
            ["Grumblefitz!", "grumblefitzes", "SNARKWORT,", "snarkworted"]
        )
        return f"{generate_text(rng, 30)} {insult * (doc_id % 5 == 0)} {generate_text(rng, 20)}"

    rng = random.Random(5)
    train_rows, test_rows = (
        [(n, make_text(n)) for n in range(*bounds)]
        for bounds in [(10, 900), (900, 1100)]
    )
    positives_df = create_local_df(
        spark, zip([*range(10, 300, 5), 10, None, -5]), "doc_id bigint"
    )
    model = train_toxicity(
        documents(spark, train_rows + EDGE_CASE_DOCS),
        positives_df,
        0.2,
        max_unlabelled=600,
    )

    docs = documents(spark, test_rows + EDGE_CASE_DOCS)
    scores = model.score(docs).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (1, 2)} == {
        min(r.score for r in scores)
    }
    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns
    assert_same_rows(
        non_toxic_df.select("doc_id", "text"),
        [r for r in test_rows if r[0] % 5] + EDGE_CASE_DOCS,
    )


def test_empty_training_set_gives_zero_scores(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, empty_df, 0.0)
    assert (
        model.score(documents(spark, EDGE_CASE_DOCS[:5])).filter("score > 0").isEmpty()
    )
    assert model.score(empty_df).isEmpty()
