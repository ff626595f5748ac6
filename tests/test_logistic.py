"""Tests for logistic regression against an exact reference solver."""

from __future__ import annotations

import math

import numpy as np
import pytest
from landfall.operators.cleaning import drop_marked_rows
from landfall.plans import attribute_models
from landfall.schemas import LABEL, USER_STRING_COLUMNS
from landfall.sources.inputs import Inputs
from tests import made_up
from tests.brute_force import ExactLogistic, indicators
from tests.compare import collect_tuples


def fit_reference_model(users: list[dict], c: float = 1.0) -> ExactLogistic:
    return ExactLogistic(
        [indicators(user, USER_STRING_COLUMNS) for user in users],
        [user[LABEL] for user in users],
        c,
    )


def build_weight_matrix(reference: ExactLogistic, coefficients_df) -> np.ndarray:
    weights = {
        (country, feature, category): weight
        for country, feature, category, weight in collect_tuples(coefficients_df)
    }
    assert len(weights) == reference.weights.size
    return np.array(
        [
            [weights[country, *feature] for country in reference.labels]
            for feature in reference.features
        ]
    )


@pytest.fixture(scope="module")
def kept_users(awkward_folder) -> list[dict]:
    users = sorted(
        made_up.read_table(awkward_folder, "train_users"),
        key=lambda user: user["row_no"],
    )
    return [user for user in users if "-unknown-" not in user.values()]


def test_weights_minimize_regularized_log_loss(spark, awkward_folder, kept_users):
    reference = fit_reference_model(kept_users)
    weights = build_weight_matrix(
        reference, attribute_models.logistic_coefficients(spark, awkward_folder)
    )
    assert reference.objective(weights) == pytest.approx(
        reference.objective(reference.weights), rel=1e-5
    )
    assert weights[-1].sum() == pytest.approx(0, abs=1e-9)


def test_predicted_probabilities_match_reference_model(
    spark, awkward_folder, kept_users
):
    test_users = made_up.read_table(awkward_folder, "test_users")
    probabilities = fit_reference_model(kept_users).probabilities(
        [indicators(user, USER_STRING_COLUMNS) for user in test_users]
    )
    expected = {
        user["id"]: user_probabilities
        for user, user_probabilities in zip(test_users, probabilities)
    }
    ranked = collect_tuples(attribute_models.logistic_top5(spark, awkward_folder))
    assert len(ranked) == 5 * len(test_users)
    for user_id, rank, country, probability in ranked:
        assert probability == pytest.approx(expected[user_id][country], abs=2e-3)
        assert probability == pytest.approx(
            sorted(expected[user_id].values())[-rank], abs=2e-3
        )


def test_single_iteration_reduces_loss_without_converging(
    spark, awkward_folder, kept_users
):
    users_df = attribute_models.read_training_users(
        Inputs(spark, awkward_folder), USER_STRING_COLUMNS
    )
    reference = fit_reference_model(kept_users)
    objective = reference.objective(
        build_weight_matrix(
            reference,
            attribute_models.fit_logistic(users_df, max_iter=1).coefficients(),
        )
    )
    assert (
        reference.objective(0 * reference.weights)
        > objective
        > 1.01 * reference.objective(reference.weights)
    )
