"""The offensive words in these tests are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_result_rows,
)
from vecspark.llm.chain import NUM_DENSE_FEATURES, ClassifierChain, extract_features
from vecspark.llm.linear import LinearModel
from vecspark.llm.toxicity import ToxicityModel

INSULTS = ["grolb", "snarvel", "würp"]
THREATS = ["zapt", "krumple"]
CATEGORIES = ["insult", "threat", "severe"]


def example(key):
    """Generate a (text, insult, threat, severe) example. It is severe if it contains both an insult and a threat."""
    rng = random.Random(f"example {key}")
    has_insult = rng.random() < 0.25
    has_threat = rng.random() < 0.25
    words = generate_text(key, rng.randint(20, 200)).split() + rng.choices(
        INSULTS, k=2 * has_insult
    )
    words += rng.choices(THREATS, k=2 * has_threat)
    return (
        " ".join(rng.sample(words, len(words))),
        int(has_insult),
        int(has_threat),
        int(has_insult and has_threat),
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, insult int, threat int, severe int"
    )


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, *example(doc_id)[1:]) for doc_id in range(800)]
    labels += [(None, 1, 1, 1), (5000, 1, 1, 1), (-7, 0, 0, 0), labels[0]]
    labels += [(908, None, 0, None), (909, None, None, None)]
    rows = [*[(doc_id, example(doc_id)[0]) for doc_id in range(800)], *EDGE_CASE_ROWS]
    return documents(spark, rows, ["insult", "labels"]), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.train(*training, CATEGORIES)


def test_accuracy_on_unseen_texts(spark, model):
    flagged_rows = model.flag(
        documents(spark, [(doc_id, example(doc_id)[0]) for doc_id in range(1000, 1400)])
    ).collect()
    predicted = (
        np.array([row.probabilities for row in flagged_rows]) > model.chain.thresholds
    )
    assert (
        (predicted == [example(row.doc_id)[1:] for row in flagged_rows]).mean(axis=0)
        > 0.99
    ).all()
    assert [row.toxic for row in flagged_rows] == predicted.any(
        axis=1
    ).tolist() and min(model.chain.held_out_f1) > 0.95


def test_later_models_use_earlier_probabilities(model):
    assert [
        len(classifier.dense_weights) - NUM_DENSE_FEATURES
        for classifier in model.chain.models
    ] == [0, 1, 2]
    assert (model.chain.models[2].dense_weights[NUM_DENSE_FEATURES:] > 0.5).all()


def test_later_models_are_trained_on_out_of_fold_probabilities(monkeypatch):
    # Positive examples use a different marker word in each fold, so only a model trained on that fold can detect them.
    folds = np.arange(400) % 4
    positive_mask = np.arange(400) % 5 == 0
    texts = [
        f"plain text mark{fold}" if is_positive else "plain text here"
        for fold, is_positive in zip(folds, positive_mask)
    ]
    dense_inputs, original_fit = [], LinearModel.fit
    monkeypatch.setattr(
        LinearModel,
        "fit",
        lambda examples, *args: dense_inputs.append(examples.dense)
        or original_fit(examples, *args),
    )
    features = extract_features(pa.array(texts))
    chain = ClassifierChain.fit(
        features, np.column_stack([positive_mask, positive_mask]).astype(float), folds
    )
    assert (
        chain.probabilities(features)[positive_mask, 0].min() > 0.9
        and dense_inputs[-1][positive_mask, -1].max() < 0.1
    )


def test_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} «GROLB», WÜRP!snarvel"),
        (2, f"{generate_text(2, 50)} zapt krumple"),
    ]
    flagged_df = model.flag(
        documents(spark, rows, ["toxic", "probabilities"]), rejected_for=["insult"]
    )
    assert collect_result_rows(flagged_df.filter("toxic"), "doc_id") == {(1,): 1}
    assert collect_result_rows(
        flagged_df.filter("doc_id IN (-7, 901, 902)"), "toxicity"
    ) == {(0.0,): 3}
    assert flagged_df.count() == len(rows)


@pytest.mark.parametrize("bound", [{"max_rows": 5}, {"max_sample_words": 300}])
def test_training_sample_respects_size_limits(training, bound):
    assert (
        len(ToxicityModel.train(*training, CATEGORIES, **bound).chain.vocabulary) == 0
    )


def test_empty_tables(spark, model):
    assert model.flag(documents(spark, [])).collect() == []
    untrained_model = ToxicityModel.train(
        documents(spark, []), make_labels_df(spark, []), CATEGORIES
    )
    assert collect_result_rows(
        untrained_model.flag(documents(spark, [(1, "grolb zapt")])), "toxic"
    ) == {(False,): 1}


def test_fit_and_chain_match_dense_reference_implementation():
    texts, *labels = zip(*map(example, range(400)))
    features = extract_features(pa.array(texts))
    labels = np.array(labels, float).T
    chain = ClassifierChain.fit(features, labels, np.arange(400) % 2)
    word_presence = np.array(
        [
            np.isin(chain.vocabulary, features.words[features.rows == row])
            for row in range(400)
        ]
    )
    dense_features = features.dense
    for model in chain.models:
        margins = (
            word_presence @ model.word_weights
            + dense_features @ model.dense_weights
            + model.bias
        )
        dense_features = np.column_stack([dense_features, 1 / (1 + np.exp(-margins))])
    assert np.allclose(
        chain.probabilities(features), dense_features[:, NUM_DENSE_FEATURES:], atol=1e-6
    )

    # Refit the first model with Newton's method on the same L2-regularized loss.
    word_features = word_presence[:, chain.models[0].word_weights != 0]
    targets = labels[:, 0] == 1
    word_freqs = [
        (word_features[class_mask].sum(axis=0) + 1) / (class_mask.sum() + 2)
        for class_mask in (targets, ~targets)
    ]
    centered = features.dense - features.dense.mean(axis=0)
    design_matrix = np.column_stack(
        [word_features * np.log(word_freqs[0] / word_freqs[1]), centered, np.ones(400)]
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + weights
        )
    assert np.allclose(dense_features[:, NUM_DENSE_FEATURES], probs, atol=2e-3)
