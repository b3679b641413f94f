"""Tests for language identification: gradients, held-out accuracy and edge cases."""

import random

import numpy as np
import pytest

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import gru, queries
from tapefit.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ta ro mi ken su", "bb": "sch ung ü ver lich"}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 60, SYLLABLES[lang]), lang)
        for lang in ["aa"] * 90 + ["bb"] * 10
    ]
    return [*rows, rows[0], (None, "cc"), ("123", "cc"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark, examples):
    train_df = with_conflicting_columns(
        create_local_dataframe(spark, examples, SCHEMA), "language", "window", "bytes"
    )
    return fit_language_model(train_df, max_examples=30, n_updates=40)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = {name: w.astype(float) for name, w in gru.init_weights(3, rng).items()}
    symbols = rng.integers(97, 101, (7, 4))
    classes = np.array([0, 2, 1, 2])
    symbols[5:, 1] = gru.PADDING

    def compute_loss(perturbed_weights):
        true_class_probs = gru.forward_pass(perturbed_weights, symbols)[
            :, classes, np.arange(4)
        ]
        return -np.log(true_class_probs[symbols != gru.PADDING]).mean()

    for name, gradient in gru.compute_gradients(weights, symbols, classes).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss({**weights, name: weights[name] + delta})
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_predicts_language_of_held_out_documents(spark, sample_data):
    predictions_df = queries.document_languages(spark, sample_data)
    assert "Exchange" not in get_physical_plan(predictions_df)
    docs_df = queries.read_table(spark, sample_data, "documents")
    rows = predictions_df.join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.96


def test_handles_edge_case_and_long_mixed_language_texts(spark, model):
    rng = random.Random(2)
    mixed_text = generate_text(rng, 10_000, SYLLABLES["aa"]) + generate_text(
        rng, 30_000, SYLLABLES["bb"]
    )
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15!", "tarosu", "verlichung", mixed_text]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "lang_pred", "score", "lang"
    )
    predictions = (
        identify_languages(docs_df, model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert model.languages == ["aa", "bb"]
    assert [i for i, row in enumerate(predictions) if row == ("und", 0)] == [
        0,
        1,
        2,
        10,
    ]
    assert predictions[8].score == pytest.approx(predictions[9].score)
    assert [row.lang_pred for row in predictions[-3:]] == ["aa", "bb", "bb"]
    assert 0.7 < predictions[-1].score < 0.9


def test_training_is_invariant_to_row_order_and_duplicates(spark, examples, model):
    train_df = create_local_dataframe(
        spark, examples[::-1] + examples[:1] * 50, SCHEMA
    ).repartition(3)
    retrained = fit_language_model(train_df, max_examples=30, n_updates=40)
    assert all(
        np.array_equal(retrained.weights[name], model.weights[name])
        for name in model.weights
    )


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained = fit_language_model(create_local_dataframe(spark, [], SCHEMA))
    assert identify_languages(make_documents_df(spark, ["any"]), untrained).first()[
        2:
    ] == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
