"""Baseline classifier that predicts from class frequencies within each segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import typed_literal
from landfall.functions.ranking import counts_by_label
from landfall.models.base import PROBABILITIES
from landfall.operators.encoding import class_sizes
from landfall.operators.joins import Lookup


@dataclass(frozen=True)
class SegmentFrequencyClassifier:
    """Predicts the class distribution of the training rows that match on ``columns``, using null-safe equality.

    Falls back to the overall class distribution for unseen segments, and for all rows if ``columns`` is empty.
    """

    columns: tuple[str, ...]
    class_sizes: Mapping[str, int]
    segments: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], label_col: str
    ) -> SegmentFrequencyClassifier:
        class_counts = class_sizes(df, label_col)
        segments_df = (
            df.groupBy(F.struct(*columns).alias("_segment"), label_col)
            .count()
            .groupBy("_segment")
            .agg(
                counts_by_label(
                    F.col(label_col), F.col("count"), list(class_counts)
                ).alias("counts")
            )
        )
        return cls(tuple(columns), class_counts, Lookup.of(segments_df))

    @property
    def labels(self) -> list[str]:
        return list(self.class_sizes)

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Add ``counts``, the number of training rows per class in the row's segment, or null for an unseen segment."""
        if not self.columns:
            return df.withColumn(
                "counts",
                typed_literal(list(self.class_sizes.values()), "array<bigint>"),
            )
        keyed_df = df.withColumn("_segment", F.struct(*self.columns))
        return self.segments.attach_to(keyed_df, ["_segment"]).drop("_segment")

    def transform(self, df: DataFrame) -> DataFrame:
        counts = F.coalesce(
            "counts", typed_literal(list(self.class_sizes.values()), "array<bigint>")
        )
        probabilities = F.aggregate(
            counts,
            F.lit(0.0),
            lambda acc, n: acc + n,
            lambda total: F.transform(counts, lambda n: n / total),
        )
        return (
            self.with_counts(df).withColumn(PROBABILITIES, probabilities).drop("counts")
        )
