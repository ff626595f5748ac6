"""Tests for the classifiers as Spark ML estimators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import VectorAssembler
from landfall.models.estimators import BoostedTreesClassifier
from landfall.runtime import create_local_dataframe


def make_dataframe_and_assembler(spark, x: np.ndarray, y: np.ndarray):
    feature_cols = [f"x{i}" for i in range(x.shape[1])]
    schema = ", ".join(
        ["id long", *(f"{name} double" for name in ["label", *feature_cols])]
    )
    assembler = VectorAssembler(
        inputCols=feature_cols, outputCol="features", handleInvalid="keep"
    )
    return (
        create_local_dataframe(
            spark, zip(range(len(x)), y.astype(float), *x.T), schema
        ),
        assembler,
    )


def test_fit_rejects_non_integer_labels(spark):
    df, assembler = make_dataframe_and_assembler(
        spark, np.ones((2, 1)), np.array([0, 1.5])
    )
    with pytest.raises(SparkRuntimeException, match="Labels must be whole numbers"):
        BoostedTreesClassifier().fit(assembler.transform(df))
