"""Tests for physical plans: column pruning, predicate pushdown, scan counts and operators that must not appear."""

from __future__ import annotations

import math
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from landfall.operators import joins
from landfall.plans import (
    evaluation,
    sessions,
)
from landfall.plans.steps import sessions as session_steps
from landfall.runtime import stage
from landfall.sources.inputs import Inputs


@pytest.fixture
def inputs(spark, sample_folder) -> Inputs:
    return Inputs(spark, sample_folder)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_wide_table_pivot_has_no_shuffle_or_join(inputs, plan):
    assert not re.search(
        "Exchange|Join", plan(sessions.pivot_log(sessions.read_user_log(inputs)).table)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, inputs, plan):
    devices_plan = plan(sessions.user_devices(spark, inputs.folder))
    assert (
        "ReadSchema: struct<user_id:string,device_type:string>" in devices_plan
        and "IsNotNull(user_id)" in devices_plan
    )
    train_df, _ = evaluation.split_train_holdout(inputs, ["language"])
    assert re.search(
        r"PushedFilters: .*LessThan\(row_no", plan(train_df)
    ) and "Exchange" not in plan(train_df)


def test_first_name_wins_reuses_materialized_counts_without_reaggregating(
    spark, sample_folder, plan
):
    assert "Aggregate" not in plan(
        sessions.session_counts_first_name_wins(spark, sample_folder)
    )


def test_materialized_rankings_are_evaluated_without_broadcast(inputs, plan):
    holdout_df = inputs.spark.range(4).selectExpr(
        "string(id) AS id", "string(id) AS country_destination"
    )
    rankings_df = inputs.spark.range(1, 3).selectExpr(
        "int(id) AS rank", "string(id - 1) AS country"
    )
    metrics_df = evaluation.evaluate_rankings(
        holdout_df,
        stage(holdout_df.filter("id < '3'").select("id").crossJoin(rankings_df)),
    )
    assert tuple(metrics_df.collect()[0]) == pytest.approx(
        (4, 1 / 4, 2 / 4, (1 + 1 / math.log2(3)) / 4)
    )
    assert "Broadcast" not in plan(metrics_df)


@pytest.fixture
def counting_scans(spark, monkeypatch):
    """Return a scan-counting DataFrame wrapper and its accumulator. Lower ``HOT_KEY_ROWS`` so some users are hot keys."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return lambda df: df.coalesce(1).mapInArrow(count_scan, df.schema), scan_count


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (sessions.session_features, 2),
        (session_steps.duration_medians, 2),
        (sessions.session_wide_table, 1),
        (session_steps.action_type_counts, 1),
    ],
)
def test_session_log_is_scanned_at_most_twice(
    spark, sample_folder, counting_scans, monkeypatch, query, expected
):
    (track_scans, scan_count), original_read = counting_scans, Inputs.read

    def read_with_scan_tracking(inputs, table, *args):
        df = original_read(inputs, table, *args)
        return track_scans(df) if table == "session_log" else df

    monkeypatch.setattr(Inputs, "read", read_with_scan_tracking)
    query(spark, sample_folder).collect()
    assert scan_count.value == expected
