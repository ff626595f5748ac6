"""Single-machine reference implementations of feature encoding and model fitting, used to verify the distributed ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np

from landfall.schemas import USER_CATEGORICAL_COLUMNS


def is_missing(value) -> bool:
    return value is None or value != value


def indicators(row: Mapping, columns: Sequence[str]) -> frozenset[tuple[str, str]]:
    return frozenset(
        (name, str(row[name])) for name in columns if row[name] is not None
    )


def attribute_indicators(
    users: Sequence[Mapping], train_users: Sequence[Mapping]
) -> list[frozenset]:
    """Return each user's indicators, binarizing numeric columns at their training means and blanking unknown gender."""
    means = {}
    for name in ("age", "timestamp_first_active"):
        observed_values = [
            Fraction(user[name]) for user in train_users if not is_missing(user[name])
        ]
        means[name] = sum(observed_values) / len(observed_values)
    preprocessed_users = [
        user
        | {
            name: int(not is_missing(user[name]) and user[name] >= mean)
            for name, mean in means.items()
        }
        | {"gender": user["gender"] and user["gender"].replace("-unknown-", "")}
        for user in users
    ]
    return [
        indicators(user, [*means, *USER_CATEGORICAL_COLUMNS])
        for user in preprocessed_users
    ]


def top_five(user_id: str, probabilities: Mapping[str, float]) -> list[tuple]:
    top_predictions = sorted(
        ((probability, country) for country, probability in probabilities.items()),
        reverse=True,
    )[:5]
    return [
        (user_id, rank, country, probability)
        for rank, (probability, country) in enumerate(top_predictions, start=1)
    ]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ExactLogistic:
    """Multinomial logistic regression that minimizes c * total log loss + ||weights||^2 / 2 using Newton's method."""

    def __init__(
        self, rows: Sequence[frozenset], labels: Sequence[str], c: float = 1.0
    ):
        self.features = [*sorted(frozenset().union(*rows)), ("intercept", "")]
        self.labels, self.c = sorted(set(labels)), c
        self.x, self.y = self.design(rows), np.array(
            [[row_label == label for label in self.labels] for row_label in labels],
            float,
        )
        self.weights = np.zeros((len(self.features), len(self.labels)))
        self.penalised = np.ones_like(self.weights)
        self.penalised[-1] = 0
        for _ in range(50):
            p = softmax(self.x @ self.weights)
            gradient = c * self.x.T @ (p - self.y) + self.penalised * self.weights
            if np.abs(gradient).max() < 1e-6:
                return
            curvature = c * (
                p[:, :, None] * np.eye(len(self.labels)) - p[:, :, None] * p[:, None, :]
            )
            hessian = np.tensordot(
                self.x, self.x[:, None, :, None] * curvature[:, :, None, :], (0, 0)
            )
            hessian = hessian.reshape(gradient.size, -1) + np.diag(
                self.penalised.ravel() + 1e-8
            )
            step = np.linalg.solve(hessian, gradient.ravel()).reshape(gradient.shape)
            while (
                self.objective(self.weights - step)
                > self.objective(self.weights) + 1e-9
            ):
                step /= 2
            self.weights -= step
        raise AssertionError("Newton's method did not converge")

    def design(self, rows: Sequence[frozenset]) -> np.ndarray:
        return np.array(
            [
                [*(feature in row for feature in self.features[:-1]), True]
                for row in rows
            ],
            float,
        )

    def objective(self, weights: np.ndarray) -> float:
        log_loss = -np.log(softmax(self.x @ weights)[self.y == 1]).sum()
        return self.c * log_loss + (self.penalised * weights**2).sum() / 2

    def probabilities(self, rows: Sequence[frozenset]) -> list[dict[str, float]]:
        return [
            dict(zip(self.labels, row_probs))
            for row_probs in softmax(self.design(rows) @ self.weights)
        ]
