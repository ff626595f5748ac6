"""Tests for column, cleaning, encoding and pivot operators on small hand-written DataFrames."""

from __future__ import annotations

import datetime
import math
import re

import pytest

from landfall.operators import cleaning, columns
from landfall.operators.encoding import MeanBinarizer, OneHotEncoder, Standardizer
from landfall.operators.vocabulary import (
    empty_dictionary,
    extend_dictionary,
    first_seen_vocabulary,
    open_dictionary,
    sorted_vocabulary,
)
from landfall.runtime import (
    MEMORY_BUDGET_KEY,
    MemoryBudgetExceededError,
    collect_bounded,
    create_local_dataframe,
    write_table,
)
from tests.compare import collect_tuples
from tests.made_up import EDGE_CASE_STRINGS


@pytest.fixture
def letters(spark):
    return create_local_dataframe(
        spark,
        [(30, "b", "c"), (10, "b", "c"), (20, "a", "a")],
        "n long, x string, y string",
    )


def test_missing_columns_raise_error(letters):
    with pytest.raises(columns.MissingColumnsError, match="lacks the column.* z"):
        columns.drop_columns(letters, "x", "z")
    with pytest.raises(columns.MissingColumnsError):
        columns.rename_columns(letters, {"X": "z"})


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    df = create_local_dataframe(
        spark, [(1, 2, 3, 4)], "a int, b int, c int, d int"
    ).toDF("a.`b", "x", "a.`b", "X")
    deduplicated_df = columns.drop_duplicate_columns(df)
    assert (deduplicated_df.columns, collect_tuples(deduplicated_df)) == (
        ["a.`b", "x", "X"],
        [(1, 2, 4)],
    )


def test_aligned_dataframes_have_same_columns_in_same_order(spark):
    left_df = create_local_dataframe(spark, [(1, 2)], "a int, b int")
    right_df = create_local_dataframe(spark, [(4, 3)], "c int, b int")
    aligned_dfs = columns.align_columns(left_df, right_df)
    assert [df.columns for df in aligned_dfs] == [["a", "b", "c"]] * 2
    assert [collect_tuples(df) for df in aligned_dfs] == [[(1, 2, 0)], [(0, 3, 4)]]


def test_sanitized_column_names_are_valid_and_unique():
    names = columns.sanitize_column_names(
        ("c", text) for text in [*EDGE_CASE_STRINGS[1:], "a", "a_23", "x" * 1999]
    )
    assert all(re.fullmatch(r"[A-Za-z0-9_]{1,64}", name) for name in names)
    assert len({name.lower() for name in names}) == len(names)


def test_drop_marked_rows_requires_exact_match(spark):
    df = create_local_dataframe(
        spark,
        [("a", None), ("-unknown-", "b"), ("x-unknown-", "b")],
        "x string, y string",
    )
    assert collect_tuples(cleaning.drop_marked_rows(df), "x") == [
        ("a", None),
        ("x-unknown-", "b"),
    ]


def test_fill_unknowns_uses_type_specific_defaults(spark):
    rows = [("-unknown-", None, "-unknown-", math.nan, None)]
    df = create_local_dataframe(
        spark, rows, "id string, d date, s string, f double, i int"
    )
    filled_df = cleaning.fill_unknowns(df, keep=["id"])
    assert collect_tuples(filled_df) == [
        ("-unknown-", datetime.date(1970, 1, 1), "-NONE-", -1.0, -1)
    ]
    assert filled_df.dtypes == df.dtypes


@pytest.mark.parametrize(
    ("kind", "numbers", "flags"),
    [
        ("double", [1, 2, 3, None, math.nan], [0, 1, 1, 0, 0]),
        ("double", [0.1, 0.1, 0.1], [1, 1, 1]),
        ("double", [None], [0]),
        ("long", [2**62 - 1, 2**62, 2**62 + 1], [0, 1, 1]),
    ],
)
def test_mean_binarizer_threshold_is_inclusive(spark, kind, numbers, flags):
    df = create_local_dataframe(spark, enumerate(numbers), f"n int, x {kind}")
    assert collect_tuples(MeanBinarizer.fit(df, ["x"]).transform(df), "n") == list(
        enumerate(flags)
    )


def test_standardizer_uses_sample_stddev_and_zeroes_constant_columns(spark):
    df = create_local_dataframe(
        spark, [(1, 0.1), (3, 0.1), (5, 0.1)], "x int, y double"
    )
    scaled_df = df.orderBy("x").select(Standardizer.fit(df, ["x", "y"]).point())
    assert collect_tuples(scaled_df) == [([-1, 0],), ([0, 0],), ([1, 0],)]


def test_one_hot_encodes_null_and_unseen_values_as_all_zeros(spark, letters):
    df = create_local_dataframe(
        spark, enumerate(["a", "b", "z", None]), "n int, x string"
    )
    encoder = OneHotEncoder.fit(letters, ["x"])
    assert [row.ones for row in encoder.transform(df).orderBy("n").collect()] == [
        [0],
        [1],
        [],
        [],
    ]
    assert collect_tuples(encoder.to_columns(df), "n") == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_vocabulary_sorts_numbers_numerically_and_strings_by_code_point(spark):
    df = create_local_dataframe(
        spark, [(10, "\U0001f4f1"), (2, "Ｐ"), (-1, "a"), (2, "B")], "n int, s string"
    )
    entries_df = sorted_vocabulary(df, ["n", "s"]).entries.orderBy("code")
    assert [row.value for row in entries_df.collect()] == [
        "-1",
        "2",
        "10",
        "B",
        "a",
        "Ｐ",
        "\U0001f4f1",
    ]


def test_first_seen_vocabulary_assigns_codes_per_column(letters):
    encoded_df = first_seen_vocabulary(letters, ["x", "y"], ["n"]).encode(
        letters, ["x", "y"]
    )
    assert collect_tuples(encoded_df, "n") == [(10, 1, 1), (20, 2, 2), (30, 1, 1)]


def test_extending_saved_dictionary_preserves_existing_codes(spark, letters, tmp_path):
    initial_dictionary = extend_dictionary(
        empty_dictionary(spark), letters, ["x", "y"], ["n"], "train"
    )
    assert collect_tuples(initial_dictionary.encode(letters, ["x", "y"]), "n") == [
        (10, 1, 3),
        (20, 2, 2),
        (30, 1, 3),
    ]

    dictionary = open_dictionary(
        write_table(initial_dictionary.entries, str(tmp_path / "dictionary"))
    )
    new_df = create_local_dataframe(
        spark, [(2, "d"), (1, "e"), (3, "a")], "n long, x string"
    )
    for _ in range(2):
        dictionary = extend_dictionary(dictionary, new_df, ["x"], ["n"], "test")
        assert collect_tuples(
            dictionary.entries.select("code", "value"), "code"
        ) == list(enumerate("baced", start=1))


def test_exceeding_memory_budget_raises_instead_of_truncating(spark):
    session = spark.newSession()
    session.conf.set(MEMORY_BUDGET_KEY, 40)
    assert len(collect_bounded(session.range(5), "things")) == 5
    with pytest.raises(
        MemoryBudgetExceededError,
        match=f"The things take 48 bytes; raise {MEMORY_BUDGET_KEY}",
    ):
        collect_bounded(session.range(6), "things")
