"""Multiclass boosted-tree and kernel SVM stages for Spark ML's ``Pipeline``, ``CrossValidator`` and evaluators.

Spark ML provides neither. Like its built-in classifiers, they take a feature vector (or a numeric array) and a class
index, and can be saved and loaded. They also require a unique ``keyCol``, from which all random sampling is derived.
"""

from __future__ import annotations

import json
from dataclasses import asdict, fields
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from landfall.functions.basics import sparse_map
from landfall.functions.ranking import top_label, score_of
from landfall.models.base import PROBABILITIES
from landfall.models.boosting import BoostedTrees, BoostingSettings
from landfall.models.svm import KernelSvm, SvmSettings


def _param(name: str, doc: str, converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _class_name(index: Column) -> Column:
    """Format a class index as a zero-padded label, so that labels sort in numeric order."""
    return F.format_string("%010d", index.cast("int"))


class _PipelineStage(
    HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def _values(self, dataset: DataFrame) -> Column:
        features_col = self.getFeaturesCol()
        is_array = isinstance(dataset.schema[features_col].dataType, ArrayType)
        return (
            F.col(features_col).cast("array<double>")
            if is_array
            else vector_to_array(F.col(features_col))
        )

    def _value_columns(
        self, dataset: DataFrame, num_features: int
    ) -> dict[str, Column]:
        return {f"_value_{i}": self._values(dataset)[i] for i in range(num_features)}


class _BaseClassifier(_PipelineStage, HasLabelCol, Estimator):
    """Base estimator with one ``Param`` for each field of ``_defaults``."""

    _defaults: ClassVar[BoostingSettings | SvmSettings]
    keyCol = _param(
        "keyCol", "name of a column that is unique per row", TypeConverters.toString
    )
    seed = _param("seed", "seed of the random draws", TypeConverters.toInt)

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(keyCol="id", **asdict(self._defaults))

    def _settings(self) -> BoostingSettings | SvmSettings:
        return type(self._defaults)(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(self._defaults)
            }
        )

    def _training_rows(
        self, dataset: DataFrame, features: dict[str, Column]
    ) -> DataFrame:
        index = F.col(self.getLabelCol())
        label_error = F.raise_error("Labels must be whole numbers from 0 on")
        label = F.when(
            (index >= 0) & (index == F.floor(index)), _class_name(index)
        ).otherwise(label_error)
        columns = {"key": F.col(self.getOrDefault(self.keyCol)), "label": label}
        return dataset.select(
            *(value.alias(name) for name, value in (columns | features).items())
        )


class _BaseModel(_PipelineStage, Model):
    fitted = _param("fitted", "the fitted model as JSON", TypeConverters.toString)

    def _document(self) -> dict[str, Any]:
        return json.loads(self.getOrDefault(self.fitted))


class BoostedTreesModel(_BaseModel, HasProbabilityCol):
    """Fitted boosted trees that add the class probability vector and the most probable class."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = BoostedTrees.from_document(self._document())
        scores = F.col(PROBABILITIES)
        indices = F.sequence(F.lit(0), F.lit(max(map(int, model.labels), default=0)))
        probabilities = F.transform(
            indices, lambda index: score_of(_class_name(index), scores, model.labels)
        )
        outputs = {
            self.getProbabilityCol(): array_to_vector(probabilities),
            self.getPredictionCol(): top_label(scores, model.labels).cast("double"),
        }
        scored_df = dataset.withColumn(
            PROBABILITIES, model.probabilities(sparse_map(self._values(dataset)))
        )
        return scored_df.withColumns(outputs).drop(*{PROBABILITIES} - outputs.keys())


class BoostedTreesClassifier(_BaseClassifier, HasProbabilityCol):
    """Multiclass gradient-boosted trees. NaN and null features are treated as missing values."""

    _defaults = BoostingSettings()
    rounds = _param("rounds", "number of trees per class", TypeConverters.toInt)
    max_depth = _param("max_depth", "greatest depth of a tree", TypeConverters.toInt)
    learning_rate = _param("learning_rate", "factor on each tree's leaf values")
    row_share = _param("row_share", "share of the rows on which each tree is grown")
    feature_share = _param(
        "feature_share", "share of the features that each tree may use"
    )
    l2_penalty = _param("l2_penalty", "penalty on squared leaf values")
    min_child_weight = _param("min_child_weight", "least summed Hessian of a node")
    max_bins = _param(
        "max_bins",
        "most bins into which a feature's values are sorted",
        TypeConverters.toInt,
    )

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        train_df = self._training_rows(
            dataset, {"features": sparse_map(self._values(dataset))}
        )
        model = BoostedTrees.fit(train_df, "key", "label", self._settings())
        return self._copyValues(
            BoostedTreesModel(fitted=json.dumps(model.to_document()))
        )


class KernelSvmModel(_BaseModel):
    """Fitted kernel SVM that adds the class predicted by one-vs-one voting."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = KernelSvm.from_document(self._document())
        features = self._value_columns(dataset, len(model.scaler.moments))
        prediction = model.prediction().cast("double")
        return (
            dataset.withColumns(features)
            .withColumn(self.getPredictionCol(), prediction)
            .drop(*features)
        )


class KernelSvmClassifier(_BaseClassifier):
    """Support vector classifier with a Gaussian (RBF) kernel. Standardises the features, which must not contain NaN."""

    _defaults = SvmSettings()
    cost = _param("cost", "weight of the hinge loss against the penalty")
    gamma = _param(
        "gamma", "the kernel's inverse squared width; by default 1 / features"
    )
    landmarks = _param(
        "landmarks",
        "number of rows through which the kernel is approximated",
        TypeConverters.toInt,
    )
    max_passes = _param("max_passes", "most passes over the rows", TypeConverters.toInt)
    tolerance = _param(
        "tolerance",
        "share of its objective by which a finished pair of classes may still improve",
    )

    def _fit(self, dataset: DataFrame) -> KernelSvmModel:
        columns = self._value_columns(
            dataset, dataset.agg(F.max(F.size(self._values(dataset)))).first()[0] or 1
        )
        model = KernelSvm.fit(
            self._training_rows(dataset, columns),
            list(columns),
            "label",
            ["key"],
            self._settings(),
        )
        return self._copyValues(KernelSvmModel(fitted=json.dumps(model.to_document())))
