"""Tests for the decision tree, verifying every node by brute force."""

from __future__ import annotations

from collections import Counter

import pytest
from landfall.plans import attribute_models
from landfall.schemas import LABEL
from tests import made_up
from tests.brute_force import attribute_indicators
from tests.compare import collect_tuples


def gini(labels: list[str]) -> float:
    return 1 - sum((count / len(labels)) ** 2 for count in Counter(labels).values())


def check_subtree(nodes: dict, path: str, samples: list[tuple[frozenset, str]]) -> int:
    """Validate the subtree at ``path`` against its training samples and return its node count."""
    feature, category, user_count, impurity, country = nodes[path]
    labels = [label for _, label in samples]
    assert (user_count, impurity) == (len(samples), pytest.approx(gini(labels)))
    assert country == max((count, label) for label, count in Counter(labels).items())[1]
    if len(set(labels)) == 1 or len({features for features, _ in samples}) == 1:
        assert feature is None and category is None
        return 1

    def split_on(indicator: tuple) -> list[list]:
        return [
            [sample for sample in samples if (indicator in sample[0]) == is_set]
            for is_set in (False, True)
        ]

    def weighted_gini(indicator: tuple) -> float:
        return sum(
            len(subset) * gini([label for _, label in subset])
            for subset in split_on(indicator)
        )

    candidates = [
        indicator
        for indicator in frozenset().union(*(features for features, _ in samples))
        if all(split_on(indicator))
    ]
    assert (feature, category) in candidates
    assert weighted_gini((feature, category)) == pytest.approx(
        min(map(weighted_gini, candidates))
    )
    return 1 + sum(
        check_subtree(nodes, path + bit, subset)
        for bit, subset in zip("01", split_on((feature, category)))
    )


@pytest.fixture(scope="module")
def nodes(spark, awkward_folder):
    return attribute_models.decision_tree_nodes(spark, awkward_folder)


def test_tree_is_fully_grown_with_best_split_at_each_node(nodes, awkward_folder):
    train_users = made_up.read_table(awkward_folder, "train_users")
    samples = [
        (features, user[LABEL])
        for features, user in zip(
            attribute_indicators(train_users, train_users), train_users
        )
    ]
    rows = collect_tuples(nodes)
    assert check_subtree({path: rest for path, *rest in rows}, "", samples) == len(rows)
