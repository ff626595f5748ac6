"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from landfall.operators.sketches import frequent_values
from landfall.plans import estimates
from landfall.schemas import LOG_CATEGORICAL_COLUMNS
from tests import made_up
from tests.brute_force import is_missing
from tests.compare import collect_tuples


@pytest.fixture(
    scope="module", params=["larger_folder", "awkward_folder", "empty_folder"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def log(folder) -> list[dict]:
    return made_up.read_table(folder, "session_log")


def is_within_rank_error(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - rank_error) * n))
    max_rank = min(n, math.ceil((quantile + rank_error) * n))
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_medians_are_within_rank_error(spark, folder, log):
    durations_by_user = {
        row["user_id"]: [] for row in log if row["user_id"] is not None
    }
    for row in log:
        if row["user_id"] is not None and not is_missing(row["secs_elapsed"]):
            durations_by_user[row["user_id"]].append(row["secs_elapsed"])
    actual = collect_tuples(estimates.approx_duration_medians(spark, folder))
    assert {user: count for user, count, _ in actual} == {
        user: len(secs) for user, secs in durations_by_user.items()
    }
    for user, count, median in actual:
        assert (
            is_within_rank_error(median, durations_by_user[user], 0.5, 0.01)
            if count
            else median is None
        )


def test_approx_quartiles_are_within_rank_error(spark, folder, log):
    groups = defaultdict(list)
    for row in (row for row in log if not is_missing(row["secs_elapsed"])):
        for group in [("all", ""), ("device", row["device_type"])]:
            groups[group].append(row["secs_elapsed"])
    groups.pop(("device", None), None)
    actual = collect_tuples(estimates.approx_duration_quartiles(spark, folder))
    expected_counts = [
        (*key, quartile, len(secs))
        for key, secs in groups.items()
        for quartile in (1, 2, 3)
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected_counts)
    assert all(
        is_within_rank_error(secs, groups[scope, device], q / 4, 0.001)
        for scope, device, q, _, secs in actual
    )


def test_approx_reach_is_close_to_distinct_user_count(spark, folder, log):
    users = defaultdict(list)
    for row in log:
        for name in LOG_CATEGORICAL_COLUMNS:
            if row["user_id"] is not None and row[name] is not None:
                users[name, row[name]].append(row["user_id"])
    actual = collect_tuples(estimates.approx_category_reach(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(user_ids) for key, user_ids in users.items()
    }
    assert all(
        reach == pytest.approx(len(set(users[name, value])), rel=0.05, abs=2)
        for name, value, _, reach in actual
    )


def test_approx_frequent_values_are_within_error_bounds(spark, folder, log):
    actual = collect_tuples(estimates.approx_frequent_values(spark, folder))
    for name in ["user_id", *LOG_CATEGORICAL_COLUMNS]:
        counts = Counter(row[name] for row in log if row[name] is not None)
        stats_by_value, total = {
            value: stats for column, value, *stats in actual if column == name
        }, counts.total()
        assert all(
            value in stats_by_value
            for value, count in counts.items()
            if count >= 0.01 * total
        )
        for value, reported in stats_by_value.items():
            assert counts[value] >= 0.009 * total
            assert reported == [total, pytest.approx(counts[value], abs=0.001 * total)]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "if(id % 100 = 0, 'just enough', if(id % 1000 BETWEEN 1 AND 8, 'too rare', string(id)))"
    actual = collect_tuples(
        frequent_values(
            spark.range(400_000).selectExpr(f"{value_expr} AS x"), ["x"], 0.01
        )
    )
    assert actual == [("x", "just enough", 400_000, pytest.approx(4000, abs=400))]
