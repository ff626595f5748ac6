"""Tests for naive Bayes against a dense NumPy reference, and for metric reports against hand-computed values."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.operators import metrics
from landfall.plans import attribute_models, evaluation
from landfall.runtime import create_local_dataframe
from landfall.schemas import LABEL
from landfall.sources.inputs import Inputs
from tests import made_up
from tests.brute_force import attribute_indicators, softmax
from tests.compare import collect_tuples


def dense_naive_bayes(
    train: list[dict], test: list[dict], own_means: bool
) -> list[dict[str, float]]:
    """Return each test user's class probabilities, fitting one Gaussian per class and binary feature."""
    train_features = attribute_indicators(train, train)
    test_features = attribute_indicators(test, test if own_means else train)
    columns = sorted(frozenset().union(*train_features))
    y_train = np.array([user[LABEL] for user in train])
    x_train, x_test = (
        np.array([[name in row for name in columns] for row in rows], float)
        for rows in (train_features, test_features)
    )
    labels, scores = sorted(set(y_train.tolist())), []
    for x_class in (x_train[y_train == label] for label in labels):
        variance = x_class.var(axis=0) + 1e-9 * x_train.var(axis=0).max()
        log_densities = (
            -(
                np.log(2 * np.pi * variance)
                + (x_test - x_class.mean(axis=0)) ** 2 / variance
            )
            / 2
        )
        scores.append(np.log(len(x_class) / len(x_train)) + log_densities.sum(axis=1))
    return [dict(zip(labels, probs)) for probs in softmax(np.column_stack(scores))]


@pytest.mark.parametrize("own_means", [False, True])
def test_naive_bayes_matches_dense_reference(spark, sample_folder, tmp_path, own_means):
    train, test = (
        made_up.read_table(sample_folder, table)
        for table in ("train_users", "test_users")
    )
    expected = dict(
        zip((user["id"] for user in test), dense_naive_bayes(train, test, own_means))
    )
    ranked_df = attribute_models.run_naive_bayes_top5(
        Inputs(spark, sample_folder), str(tmp_path), own_means=own_means
    )
    rows = collect_tuples(ranked_df)
    assert len(rows) == 5 * len(test)
    for user_id, rank, country, probability in rows:
        assert probability == pytest.approx(expected[user_id][country], abs=1e-5)
        assert probability == pytest.approx(
            sorted(expected[user_id].values())[-rank], abs=1e-5
        )


@pytest.mark.parametrize("own_means", [False, True])
def test_class_report_counts_match_model_predictions(
    spark, sample_folder, tmp_path, own_means
):
    users = sorted(
        made_up.read_table(sample_folder, "train_users"),
        key=lambda user: user["row_no"],
    )
    train, holdout = users[:200], users[200:]
    predictions = [
        max(probs, key=lambda label: (probs[label], label))
        for probs in dense_naive_bayes(train, holdout, own_means)
    ]
    reports_df = evaluation.run_model_class_reports(
        Inputs(spark, sample_folder), str(tmp_path), own_means=own_means
    )
    rows = reports_df.collect()

    def get_class_counts(model: str, count_col: str) -> Counter:
        return Counter(
            {
                row.country: row[count_col]
                for row in rows
                if (row.model, row.scope) == (model, "class")
            }
        )

    correct_predictions = [
        prediction
        for prediction, user in zip(predictions, holdout)
        if prediction == user[LABEL]
    ]
    assert get_class_counts("naive_bayes", "predicted_users") == Counter(predictions)
    assert get_class_counts("naive_bayes", "correct_users") == Counter(
        correct_predictions
    )
    assert get_class_counts("tree", "support") == Counter(
        user[LABEL] for user in holdout
    )
    summary_rows = [row for row in rows if row.scope != "class"]
    assert len(summary_rows) == 6
    assert all(
        row[3:6] == (200, 200, get_class_counts(row.model, "correct_users").total())
        for row in summary_rows
    )


def test_class_reports_are_empty_without_training_users(spark, lone_user_folder):
    assert evaluation.model_class_reports(spark, lone_user_folder).collect() == []


@pytest.fixture
def outcomes(spark):
    rows = [
        ("a", "a", 0.5, 1),
        ("a", "a", 1.0, 1),
        ("a", "b", 0.25, 3),
        ("b", "b", 0.5, 1),
        ("c", "d", 0.0, None),
    ]
    return create_local_dataframe(
        spark, rows, "actual string, predicted string, chance double, rank int"
    )


def test_classification_report_matches_hand_computed_values(outcomes):
    report_df = metrics.classification_report(
        outcomes, F.col("actual"), F.col("predicted")
    )
    assert {row[:2]: pytest.approx(row[2:]) for row in collect_tuples(report_df)} == {
        ("class", "a"): (3, 2, 2, 1, 2 / 3, 4 / 5),
        ("class", "b"): (1, 2, 1, 1 / 2, 1, 2 / 3),
        ("class", "c"): (1, 0, 0, 0, 0, 0),
        ("class", "d"): (0, 1, 0, 0, 0, 0),
        ("macro", ""): (5, 5, 3, 3 / 8, 5 / 12, 11 / 30),
        ("weighted", ""): (5, 5, 3, 7 / 10, 3 / 5, 46 / 75),
        ("micro", ""): (5, 5, 3, 3 / 5, 3 / 5, 3 / 5),
    }


def test_log_loss_report_matches_hand_computed_values(outcomes):
    report_df = metrics.log_loss_report(outcomes, F.col("actual"), F.col("chance"))
    clipped_loss = 15 * math.log(10)
    assert {row[:2]: pytest.approx(row[2:]) for row in collect_tuples(report_df)} == {
        ("class", "a"): (3, 0, math.log(2)),
        ("class", "b"): (1, 0, math.log(2)),
        ("class", "c"): (1, 1, clipped_loss),
        ("all", ""): (5, 1, (4 * math.log(2) + clipped_loss) / 5),
    }


def test_ranking_report_matches_hand_computed_values(outcomes):
    report = collect_tuples(metrics.ranking_report(outcomes, F.col("rank"), 3), "k")
    assert list(map(pytest.approx, report)) == [
        (1, 5, 3, 0.6, 0.6),
        (2, 5, 3, 0.6, 0.6),
        (3, 5, 4, 0.8, 0.7),
    ]
