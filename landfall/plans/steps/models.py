"""Steps that run individual models and convert their probabilities to labels."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.ranking import top_label, top_k_labels, label_name, score_of
from landfall.models.base import PROBABILITIES, Classifier
from landfall.models.boosting import BoostedTrees, BoostingSettings
from landfall.models.estimators import KernelSvmClassifier
from landfall.models.naive_bayes import NaiveBayes
from landfall.models.shares import SegmentFrequencyClassifier
from landfall.models.tree import DecisionTree
from landfall.operators.splits import in_first_split, ordered_split
from landfall.plans.attribute_models import (
    ATTRIBUTE_FEATURES,
    AttributeModel,
    fit_logistic,
    read_training_users,
    read_test_users,
)
from landfall.plans.clustering import filter_valid_vectors
from landfall.plans.evaluation import SEGMENT_COLUMNS, split_train_holdout
from landfall.plans.features import USER_COLUMNS, feature_rows
from landfall.plans.submissions import GUESSES, rank_destinations
from landfall.schemas import LABEL, ROW_NO, USER_STRING_COLUMNS
from landfall.sources.inputs import Inputs


def _predict_holdout(model: Classifier, holdout_df: DataFrame) -> DataFrame:
    probabilities = F.col(PROBABILITIES)
    return model.transform(holdout_df).select(
        "id",
        F.col(LABEL).alias("actual"),
        top_label(probabilities, model.labels).alias("predicted"),
        score_of(F.col(LABEL), probabilities, model.labels).alias("actual_probability"),
    )


def _prepare_segment_scoring(
    spark: SparkSession, folder: str
) -> tuple[SegmentFrequencyClassifier, DataFrame]:
    inputs = Inputs(spark, folder)
    model = SegmentFrequencyClassifier.fit(
        read_training_users(inputs, SEGMENT_COLUMNS), SEGMENT_COLUMNS, LABEL
    )
    return model, read_test_users(inputs, SEGMENT_COLUMNS)


def logistic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic regression holdout results: actual label, predicted label and the actual label's probability."""
    train_df, holdout_df = split_train_holdout(
        Inputs(spark, folder), USER_STRING_COLUMNS
    )
    return _predict_holdout(fit_logistic(train_df), holdout_df)


def tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return decision tree holdout results: actual label, predicted label and the actual label's probability."""
    train_df, holdout_df = split_train_holdout(
        Inputs(spark, folder), ATTRIBUTE_FEATURES
    )
    return _predict_holdout(AttributeModel.fit(train_df, DecisionTree), holdout_df)


def naive_bayes_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return naive Bayes holdout results: actual label, predicted label and the actual label's probability."""
    train_df, holdout_df = split_train_holdout(
        Inputs(spark, folder), ATTRIBUTE_FEATURES
    )
    return _predict_holdout(AttributeModel.fit(train_df, NaiveBayes), holdout_df)


def boosted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return boosted tree holdout results: actual label, predicted label and the actual label's probability."""
    inputs = Inputs(spark, folder)
    users = inputs.read("train_users", USER_COLUMNS)
    is_train = in_first_split(users, [ROW_NO])
    features_df, _ = feature_rows(inputs, users)
    return _predict_holdout(
        BoostedTrees.fit(features_df.filter(is_train), "id", LABEL, BoostingSettings()),
        features_df.filter(~is_train),
    )


def embedding_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual labels and kernel SVM predictions for the second half of the labelled embeddings."""
    labelled_df = filter_valid_vectors(
        Inputs(spark, folder).read("embeddings"), "embedding"
    ).filter("label IS NOT NULL")
    train_df, holdout_df = ordered_split(
        labelled_df.withColumn("features", array_to_vector("embedding")), ["vec_id"]
    )
    predictions = (
        KernelSvmClassifier(keyCol="vec_id").fit(train_df).transform(holdout_df)
    )
    return predictions.selectExpr(
        "vec_id", "label AS actual", "int(prediction) AS predicted"
    )


def segment_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's destination probabilities for each test user, in label order."""
    model, users = _prepare_segment_scoring(spark, folder)
    return model.transform(users).select("id", PROBABILITIES)


def likeliest_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's top destination for each test user."""
    model, users = _prepare_segment_scoring(spark, folder)
    return model.transform(users).select(
        "id", top_label(F.col(PROBABILITIES), model.labels).alias("country")
    )


def decoded_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the segment model's probabilities to one row per user and class, and add the destination name."""
    model, users = _prepare_segment_scoring(spark, folder)
    class_probabilities = model.transform(users).select(
        "id", F.posexplode(PROBABILITIES).alias("label_code", "probability")
    )
    return class_probabilities.withColumn(
        "country", label_name(F.col("label_code"), model.labels)
    )


def destination_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's top five destinations for each test user as an array, most probable first."""
    model, users = _prepare_segment_scoring(spark, folder)
    top_destinations = top_k_labels(F.col(PROBABILITIES), model.labels, GUESSES)
    return model.transform(users).select(
        "id", top_destinations["label"].alias("countries")
    )


def segment_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's top five destinations for each test user as ranked rows."""
    return rank_destinations(*_prepare_segment_scoring(spark, folder))
