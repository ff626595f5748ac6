"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import csv
import datetime
import io
import math
import random

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from landfall.functions import csv_fields, dates, durations, ranking, values
from landfall.runtime import create_local_dataframe

X = "x"


@pytest.fixture
def apply(spark):
    def evaluate(data_type: str, inputs: list, expression) -> list:
        df = create_local_dataframe(
            spark, enumerate(inputs), f"place int, x {data_type}"
        )
        return [
            row[1] for row in sorted(df.select("place", expression(F.col(X))).collect())
        ]

    return evaluate


def test_converts_birth_years_and_nulls_implausible_ages(apply):
    raw_ages = [None, math.nan, 17, 18, 29.5, 100, 101, 500, 501, 1915, 1985, 2014]
    expected = [None, None, None, 18, 29.5, 100, None, None, None, 100, 30, None]
    assert apply("double", raw_ages, values.plausible_age) == expected


def test_strip_substring_can_return_empty_string(apply):
    stripped = apply(
        "string",
        ["-unknown-", "x-unknown-", None],
        lambda x: values.strip_substring(x, "-unknown-"),
    )
    assert stripped == ["", "x", None]


def test_ascii_lower_preserves_non_ascii_letters_and_spaces(apply):
    assert apply("string", ["FEMALE ", "CAFÉ"], values.ascii_lower) == [
        "female ",
        "cafÉ",
    ]


def test_invalid_numeric_timestamps_parse_to_null(apply):
    invalid = [
        20140230101500,
        20141301080000,
        20140105240000,
        20140105103060,
        2014010510300,
        -20140105103000,
        None,
    ]
    seconds = apply(
        "long",
        [20140105103000, *invalid],
        lambda x: F.unix_seconds(dates.parse_numeric_timestamp(x)),
    )
    assert seconds == [1388917800] + [None] * len(invalid)


def test_parse_numeric_timestamp_supports_nanoseconds(apply):
    micros = apply(
        "long",
        [20140105103000],
        lambda x: F.unix_micros(dates.parse_numeric_timestamp(x, "ns")),
    )
    assert micros == [20140105103]
    with pytest.raises(ValueError, match="unit"):
        dates.parse_numeric_timestamp(F.col(X), "weeks")


def test_day_lag_rounds_down(apply):
    def lag(raw_timestamp: Column) -> Column:
        return dates.day_lag(
            F.lit("2014-01-05").cast("date"),
            dates.parse_numeric_timestamp(raw_timestamp),
        )

    assert apply(
        "long", [20140105103000, 20140105000000, 20140103103000, None], lag
    ) == [-1, 0, 1, None]


def test_weeks_start_on_sunday_and_epoch_seconds_use_utc_midnight(apply):
    days = [
        datetime.date(2014, 1, 5),
        datetime.date(2014, 1, 11),
        datetime.date(1969, 12, 31),
    ]
    assert apply("date", days, dates.weekday_code) == ["0", "6", "3"]
    assert apply("date", days, dates.epoch_seconds) == [1388880000, 1389398400, -86400]


def test_strict_parsing_accepts_only_plain_numbers_and_iso_dates(apply):
    strings = ["-12", "007", "1.5", "1.", ".5", "+1", "1e3", " 1", "1\n", "2147483648"]
    integers = apply(
        "string", strings, lambda x: csv_fields.parse_strictly(x, IntegerType())
    )
    assert integers == [-12, 7] + [None] * 8
    doubles = apply(
        "string", strings, lambda x: csv_fields.parse_strictly(x, DoubleType())
    )
    assert doubles == [-12, 7, 1.5] + [None] * 6 + [2147483648]
    days = apply(
        "string",
        ["2012-02-29", "2013-02-29", "2012-2-9", "2012-02-29 10:00"],
        dates.parse_date,
    )
    assert days == [datetime.date(2012, 2, 29), None, None, None]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(apply, quoting):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab ,"\\\té', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 7))
        ]
        for _ in range(300)
    ] + [['"' * 20_000, "," * 20_000]]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    assert (
        apply("string", buffer.getvalue().splitlines(), csv_fields.split_fields)
        == records
    )


def test_skip_spaces_preserves_tabs_trailing_spaces_and_quoted_spaces(apply):
    fields = apply(
        "string",
        [" a,  b ,\tc, ", ' a,  " b,",\tc, '],
        lambda x: csv_fields.split_fields(x, True),
    )
    assert fields == [["a", "b ", "\tc", ""], ["a", " b,", "\tc", ""]]


def test_ranking_breaks_ties_by_label_descending(apply):
    labels = ["A", "B", "C"]
    scores = [[0.25, 0.5, 0.25]]
    assert apply(
        "array<double>", scores, lambda x: ranking.top_k_labels(x, labels, 5)["label"]
    ) == [["B", "C", "A"]]
    assert apply(
        "array<double>", scores, lambda x: ranking.rank_of(F.lit("A"), x, labels)
    ) == [3]
    assert apply(
        "array<double>", scores, lambda x: ranking.rank_of(F.lit("Z"), x, labels)
    ) == [None]
    assert apply(
        "array<double>", scores, lambda x: ranking.score_of(F.lit("Z"), x, labels)
    ) == [0]


@pytest.mark.parametrize(
    ("secs", "expected"),
    [
        ([0, 2, 4, None], (6, 2, 0, 4, 2, 4, 0, 0, 3, 3)),
        ([None], (0, None, None, None, None, None, 0, 0, 0, 1)),
        (
            [0.1] * 9,
            (pytest.approx(0.9), pytest.approx(0.1), 0.1, 0.1, 0, 0, 0, 0, 9, 9),
        ),
    ],
)
def test_duration_statistics(spark, secs, expected):
    df = create_local_dataframe(spark, zip(secs), "x double")
    assert (
        tuple(
            df.agg(
                *durations.alias_aggregates(durations.duration_aggregates(F.col(X)))
            ).first()
        )
        == expected
    )


def test_pause_thresholds_are_exclusive_and_population_variance_is_supported(spark):
    df = create_local_dataframe(
        spark, zip([3599, 3600, 86400, 86401, 300000, 300001, None]), "x double"
    )
    assert tuple(
        df.agg(*durations.alias_aggregates(durations.pause_counts(F.col(X)))).first()
    ) == (3, 1, 1)
    population_aggs = durations.alias_aggregates(
        durations.dispersion(F.col(X), sample=False)
    )
    assert tuple(
        create_local_dataframe(spark, zip([1, 5]), "x double")
        .agg(*population_aggs)
        .first()
    ) == (2, 4)
