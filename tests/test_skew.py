"""Data skew tests: joins, row numbering and quantiles stay exact and balanced when one key has a third of the rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from landfall.operators import joins
from landfall.operators.joins import Lookup
from landfall.operators.splits import ordered_split, random_side


@pytest.fixture
def events(spark) -> DataFrame:
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN pmod(hash(id), 400) END"
    )
    return spark.range(3000).selectExpr(
        "id AS n", f"{key_expr} AS key", "double(pmod(hash(id, 1), 997)) AS x"
    )


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_large_lookup_is_computed_once_and_never_collected(spark, monkeypatch):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    large_df = (
        spark.range(20)
        .selectExpr("repeat('x', 1000000) AS text")
        .mapInArrow(count_rows, "text string")
    )
    monkeypatch.setattr(type(large_df), "toArrow", None)
    lookup = Lookup.of(large_df)
    assert lookup.local is None and lookup.count() == rows_computed.value == 20


def test_lookup_is_broadcast_only_within_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert Lookup.of(spark.range(10)).local is not None
    assert Lookup.of(spark.range(11)).local is None
    assert Lookup.of(spark.range(2).selectExpr("repeat('x', 600)")).local is None


@pytest.mark.parametrize(
    ("rows", "share", "first"), [(5, 0.5, 2), (1, 0.5, 0), (0, 0.5, 0), (10, 1, 10)]
)
def test_ordered_split_rounds_first_split_size_down(spark, rows, share, first):
    df = spark.range(rows).selectExpr(
        "id div 3 AS a", "id - 100 * (id div 3) AS b", "id"
    )
    splits = ordered_split(df, ["a", "b"], share)
    assert [sorted(row.id for row in split.collect()) for split in splits] == [
        [*range(first)],
        [*range(first, rows)],
    ]


def test_random_split_assignment_depends_only_on_key_and_seed(spark):
    def get_test_ids(df: DataFrame, fraction: float = 0.25, seed: int = 0) -> set[int]:
        return {
            row.id
            for row in df.filter(
                random_side(F.col("id").cast("string"), fraction, seed) == "test"
            ).collect()
        }

    users_df = spark.range(10_000)
    test_ids = get_test_ids(users_df)
    assert abs(len(test_ids) - 2500) <= 2 * math.sqrt(10_000)
    assert get_test_ids(spark.range(5000).repartition(3)) == {
        key for key in test_ids if key < 5000
    }
    assert get_test_ids(users_df, seed=1) != test_ids
    assert get_test_ids(users_df, 0) == set() and get_test_ids(users_df, 0.5) > test_ids


@pytest.fixture
def log(events) -> DataFrame:
    columns = (
        "string(key) AS id",
        "string(nullif(n % 5, 0)) AS action",
        "string(n % 2) AS device_type",
    )
    return events.filter("key IS NOT NULL").selectExpr(
        *columns, "if(n % 7 = 0, null, x) AS secs_elapsed"
    )
