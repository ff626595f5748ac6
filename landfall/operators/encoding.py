"""Encoders that are fitted on one DataFrame and can be applied to any other, which keeps the encoding consistent."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from landfall.functions.basics import column
from landfall.functions.values import nan_to_null
from landfall.operators.columns import columns_of_type, sanitize_column_names
from landfall.operators.vocabulary import Vocabulary, sorted_vocabulary
from landfall.runtime import collect_bounded


def class_sizes(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count per non-null label, in code point order. All score arrays use this label order."""
    counts_df = df.filter(F.col(label_col).isNotNull()).groupBy(label_col).count()
    return dict(sorted(collect_bounded(counts_df, f"classes in {label_col}")))


def assemble_features(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return F.array(*map(column, columns)).cast("array<double>")


@dataclass(frozen=True)
class MeanBinarizer:
    """Maps values at or above the fitted mean to 1 and the rest to 0. A missing value or undefined mean gives 0."""

    thresholds: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MeanBinarizer:
        """Compute each column's threshold from its mean.

        Integers are summed exactly, since a rounded mean of 14-digit numbers would misclassify values equal to it.
        """
        integer_cols = columns_of_type(df, IntegralType)

        def summarize(name: str) -> Column:
            value = column(name) if name in integer_cols else nan_to_null(column(name))
            total = F.sum(
                value.cast("decimal(38, 0)" if name in integer_cols else "double")
            )
            return F.struct(total, F.count(value), F.min(value), F.max(value))

        thresholds = {}
        summaries = df.agg(*map(summarize, columns)).first() if columns else []
        for name, (total, count, min_value, max_value) in zip(columns, summaries):
            if not count:
                thresholds[name] = None
            elif name in integer_cols:
                thresholds[name] = math.ceil(Fraction(total) / count)
            else:
                thresholds[name] = min(max(total / count, min_value), max_value)
        return cls(thresholds)

    def flag(self, name: str) -> Column:
        return F.when(
            nan_to_null(column(name)) >= F.lit(self.thresholds[name]), 1
        ).otherwise(0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.flag(name) for name in self.thresholds})


@dataclass(frozen=True)
class Standardizer:
    """Standardizes columns using the fitted mean and sample standard deviation. A constant column becomes 0."""

    moments: Mapping[str, tuple[float, float] | None]
    fitted_rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        def summarize(value: Column) -> Column:
            has_variance = (F.min(value) < F.max(value)) & (F.stddev_samp(value) > 0)
            return F.when(has_variance, F.struct(F.avg(value), F.stddev_samp(value)))

        num_rows, *stats = df.agg(
            F.count("*"), *(summarize(column(name).cast("double")) for name in columns)
        ).first()
        return cls(
            {name: moments and tuple(moments) for name, moments in zip(columns, stats)},
            num_rows,
        )

    def scaled(self, name: str) -> Column:
        if self.moments[name] is None:
            return F.lit(0.0)
        mean, stddev = self.moments[name]
        return (column(name) - mean) / stddev

    def point(self) -> Column:
        """Return all scaled columns as one feature array."""
        return F.array(*map(self.scaled, self.moments))


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes each fitted value of each column as a 0/1 indicator, indexed from 0 by column and then value.

    No category is dropped. Nulls and unseen values set no indicator.
    """

    columns: tuple[str, ...]
    vocabulary: Vocabulary
    width: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        vocabulary = sorted_vocabulary(df, columns)
        return cls(tuple(columns), vocabulary, vocabulary.lookup.count())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``ones``, the ascending indices of the row's active indicators. This sparse form scales to any width."""
        return self.vocabulary.gather(df, self.columns, "ones")

    def indicators(self) -> list[tuple[str, str]]:
        """Return each indicator's column name and value, in index order."""
        entries = collect_bounded(
            self.vocabulary.entries.select("code", "column_name", "value"), "indicators"
        )
        return [(name, value) for _, name, value in sorted(entries)]

    def to_columns(
        self, df: DataFrame, names: Mapping[tuple[str, str], str] | None = None
    ) -> DataFrame:
        """Replace the encoded columns with one column per indicator, for tools that need dense input."""
        indicators = self.indicators()
        names = names or dict(zip(indicators, sanitize_column_names(indicators)))
        flag_exprs = [
            f"CAST(array_contains(ones, {i}) AS INT) AS {names[key]}"
            for i, key in enumerate(indicators)
        ]
        return (
            self.transform(df)
            .drop(*self.columns)
            .selectExpr("*", *flag_exprs)
            .drop("ones")
        )

    def column_names(self) -> dict[tuple[str, str], str]:
        """Return a sanitized column name for each indicator."""
        indicators = self.indicators()
        return dict(zip(indicators, sanitize_column_names(indicators)))
