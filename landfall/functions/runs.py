"""Runs of equal codes in a sorted array, used to aggregate a small group's collected rows by code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a missing value. It sorts before every code and does not form a run.
NO_CODE = -1


def run_bounds(codes: Column) -> Column:
    """Return the start index of each run, followed by the exclusive end index of the last run."""

    def get_code(idx: Column) -> Column:
        return F.coalesce(F.get(codes, idx), F.lit(NO_CODE))

    return F.filter(
        F.sequence(F.lit(0), F.size(codes)),
        lambda idx: get_code(idx - 1) != get_code(idx),
    )


def map_runs(bounds: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``func(start, end)`` for each run, where ``end`` is exclusive."""
    return F.transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda end, run_idx: func(F.get(bounds, run_idx), end),
    )


def run_totals(bounds: Column, values: Column) -> Column:
    """Sum ``values`` within each run. A run with only nulls sums to 0."""

    def sum_run(start: Column, end: Column) -> Column:
        indices = F.sequence(start, end - 1)
        return F.aggregate(
            indices,
            F.lit(0.0),
            lambda acc, idx: acc + F.coalesce(F.get(values, idx), F.lit(0.0)),
        )

    return map_runs(bounds, sum_run)
