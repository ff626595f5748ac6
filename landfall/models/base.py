"""Shared classifier interface and scoring helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import typed_literal
from landfall.operators.vocabulary import Vocabulary

PROBABILITIES = "probabilities"


class Classifier(Protocol):
    """A fitted model that predicts a probability for each of its ``labels`` on every row."""

    @property
    def labels(self) -> Sequence[str]: ...

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array in the order of ``labels``. All rows are preserved."""


def with_linear_scores(
    df: DataFrame,
    weights: Vocabulary,
    columns: Sequence[str],
    intercepts: Sequence[float],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the element-wise sum of ``intercepts`` and the weight array for each of the row's values.

    This scores any model that is linear in one-hot features, using one lookup per column instead of encoding them.
    """
    scores = F.aggregate(
        output_col,
        typed_literal(list(intercepts), "array<double>"),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    return weights.gather(df, columns, output_col).withColumn(output_col, scores)


def softmax_in_place(df: DataFrame, col_name: str) -> DataFrame:
    """Replace the logits in the array column ``col_name`` with their softmax probabilities."""
    exp_scores = F.aggregate(
        col_name,
        F.lit(-math.inf),
        lambda max_score, score: F.greatest(max_score, score),
        lambda max_score: F.transform(col_name, lambda score: F.exp(score - max_score)),
    )
    probabilities = F.aggregate(
        col_name,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(col_name, lambda x: x / total),
    )
    return df.withColumn(col_name, exp_scores).withColumn(col_name, probabilities)
