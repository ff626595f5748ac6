"""Shared persistence, sampling and evaluation utilities for the document classifiers."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources import files

_MODEL_FILE = "model.json"


class Storable:
    """Adds ``save`` and ``load`` to a dataclass of numbers and NumPy arrays, so a fitted model can be reused."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` without loss of precision. An existing model is not overwritten."""
        fields = {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }
        dtypes = {
            name: value.dtype.name
            for name, value in asdict(self).items()
            if isinstance(value, np.ndarray)
        }
        payload = {"kind": type(self).__name__, "fields": fields, "array_types": dtypes}
        files.write_json_atomic(spark, files.join(folder, _MODEL_FILE), payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str):
        """Load the model saved in ``folder``. Raises ``FileNotFoundError`` if there is no model of this class."""
        path = files.join(folder, _MODEL_FILE)
        payload = files.read_json(spark, path) if files.exists(spark, path) else {}
        if payload.get("kind") != cls.__name__:
            raise FileNotFoundError(f"There is no {cls.__name__} in {folder}")
        fields = payload["fields"]
        return cls(
            **fields
            | {
                name: np.array(fields[name], dtype)
                for name, dtype in payload["array_types"].items()
            }
        )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``, assigned deterministically by CRC-32 of its digits. False if null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def sample_by_hash(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``doc_id``, so the result is independent of partitioning.

    The input is pre-filtered to about twice that size; otherwise every partition would send ``max_rows`` rows to a
    single task.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    candidates = df.filter(uniform_hash < (2 * max_rows + 50) / max(df.count(), 1))
    return candidates.orderBy(uniform_hash, *df.columns).limit(max_rows)


def threshold_report(
    predictions: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Evaluate ``score >= threshold`` against the binary ``label_col`` for thresholds from 0.1 to 0.9.

    Returns the counts of labelled ``documents``, ``positives`` and ``flagged`` documents, plus ``precision`` and
    ``recall``. Ids are deduplicated, keeping the highest score and label. A metric is null if its denominator is zero,
    and the result is empty if there are no labels.
    """
    ground_truth = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label_col) == 1).alias("positive"))
    )
    labelled_scores = (
        predictions.groupBy("doc_id")
        .agg(F.max("score").alias("score"))
        .join(ground_truth, "doc_id")
    )
    is_flagged = F.col("score") >= F.col("threshold")
    is_positive = F.col("positive")
    with_thresholds = labelled_scores.withColumn(
        "threshold", F.explode(F.lit([tenths / 10 for tenths in range(1, 10)]))
    )
    return with_thresholds.groupBy("threshold").agg(
        F.count("*").alias("documents"),
        F.count_if(is_positive).alias("positives"),
        F.count_if(is_flagged).alias("flagged"),
        F.try_divide(
            F.count_if(is_flagged & is_positive), F.count_if(is_flagged)
        ).alias("precision"),
        F.try_divide(
            F.count_if(is_flagged & is_positive), F.count_if(is_positive)
        ).alias("recall"),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
