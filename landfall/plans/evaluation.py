"""Holdout evaluation: fit the models on the earlier half of the training users and evaluate them on the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.ranking import top_label, rank_of, score_of
from landfall.models.base import PROBABILITIES, Classifier
from landfall.models.boosting import BoostedTrees, BoostingSettings
from landfall.models.naive_bayes import NaiveBayes
from landfall.models.shares import SegmentFrequencyClassifier
from landfall.models.tree import DecisionTree
from landfall.operators import metrics
from landfall.operators.splits import in_first_split, ordered_split
from landfall.plans.attribute_models import (
    ATTRIBUTE_FEATURES,
    AttributeModel,
    fit_logistic,
)
from landfall.plans.features import USER_COLUMNS, feature_rows
from landfall.plans.submissions import GUESSES, rank_destinations
from landfall.runtime import parallel_map, new_scratch_path, write_table
from landfall.schemas import LABEL, ROW_NO
from landfall.sources import files
from landfall.sources.inputs import Inputs

SEGMENT_COLUMNS = ("language", "signup_method")


def split_train_holdout(
    inputs: Inputs, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the labelled users into training and holdout sets by row order."""
    return ordered_split(
        inputs.read("train_users", ["id", ROW_NO, LABEL, *features]), [ROW_NO]
    )


def _score_holdout_by_segment(inputs: Inputs) -> tuple[DataFrame, Column, list[str]]:
    """Score the holdout set using class frequencies per language and sign-up method.

    Return the scored users, the probabilities column and the class labels.
    """
    train_df, holdout_df = split_train_holdout(inputs, SEGMENT_COLUMNS)
    model = SegmentFrequencyClassifier.fit(train_df, SEGMENT_COLUMNS, LABEL)
    return model.transform(holdout_df), F.col(PROBABILITIES), model.labels


def naive_bayes_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix and accuracy of naive Bayes on the holdout set."""
    train_df, holdout_df = split_train_holdout(
        Inputs(spark, folder), ATTRIBUTE_FEATURES
    )
    model = AttributeModel.fit(train_df, NaiveBayes)
    predicted = top_label(F.col(PROBABILITIES), model.labels)
    confusion_df = metrics.confusion_matrix(
        model.transform(holdout_df), F.col(LABEL), predicted
    )
    return confusion_df.filter(F.col("predicted").isNotNull()).withColumnRenamed(
        "rows", "users"
    )


def segment_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout accuracy of predicting the most frequent destination in each user's segment."""
    scored_df, probabilities, labels = _score_holdout_by_segment(Inputs(spark, folder))
    accuracy = metrics.accuracy(F.col(LABEL), top_label(probabilities, labels))
    return scored_df.agg(F.count("*").alias("users"), accuracy.alias("accuracy"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's holdout precision, recall and F1, per destination and averaged."""
    scored_df, probabilities, labels = _score_holdout_by_segment(Inputs(spark, folder))
    report_df = metrics.classification_report(
        scored_df, F.col(LABEL), top_label(probabilities, labels)
    )
    return report_df.withColumnRenamed("label", "country").drop("guesses", "right")


def run_model_class_reports(
    inputs: Inputs, output: str, *, own_means: bool = False
) -> DataFrame:
    """Write ``reports``: holdout precision, recall and F1 per destination for the decision tree and naive Bayes.

    If ``own_means`` is set, numeric holdout features are binarised at the holdout means instead of the training means.
    """
    train_df, holdout_df = split_train_holdout(inputs, ATTRIBUTE_FEATURES)
    model_classes = {"tree": DecisionTree, "naive_bayes": NaiveBayes}

    def build_report(name: str) -> DataFrame:
        model = AttributeModel.fit(train_df, model_classes[name])
        scored_df = (model.with_means_of(holdout_df) if own_means else model).transform(
            holdout_df
        )
        report_df = metrics.classification_report(
            scored_df, F.col(LABEL), top_label(F.col(PROBABILITIES), model.labels)
        )
        return report_df.select(F.lit(name).alias("model"), "*").filter(
            F.lit(bool(model.labels))
        )

    reports_df = reduce(
        DataFrame.unionByName, parallel_map(inputs.spark, build_report, model_classes)
    )
    renamed_df = reports_df.withColumnsRenamed(
        {"label": "country", "guesses": "predicted_users", "right": "correct_users"}
    )
    return write_table(renamed_df, files.join(output, "reports"))


def model_class_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout precision, recall and F1 for the decision tree and naive Bayes, per destination and overall."""
    return run_model_class_reports(
        Inputs(spark, folder), new_scratch_path(spark, "model_class_reports")
    )


def multiclass_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's holdout log loss, per true destination and overall."""
    scored_df, probabilities, labels = _score_holdout_by_segment(Inputs(spark, folder))
    report_df = metrics.log_loss_report(
        scored_df, F.col(LABEL), score_of(F.col(LABEL), probabilities, labels)
    )
    return report_df.withColumnsRenamed(
        {"label": "country", "rows": "users", "zero_rows": "zero_users"}
    )


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's holdout hit rate and NDCG at each cutoff from 1 to 5."""
    scored_df, probabilities, labels = _score_holdout_by_segment(Inputs(spark, folder))
    report_df = metrics.ranking_report(
        scored_df, rank_of(F.col(LABEL), probabilities, labels), GUESSES
    )
    return report_df.withColumnRenamed("rows", "users")


def evaluate_rankings(holdout_df: DataFrame, rankings_df: DataFrame) -> DataFrame:
    """Evaluate ``(id, rank, country)`` rankings against the true destinations and return one row of metrics."""
    # Force a sort-merge join: stored rankings compress so well that Spark would otherwise collect millions of rows
    # on the driver to broadcast them.
    ranks_df = holdout_df.select("id", F.col(LABEL).alias("country")).join(
        rankings_df.hint("merge"), ["id", "country"], "left"
    )
    return ranks_df.agg(
        F.count("*").alias("held_users"),
        metrics.hit_rate(F.col("rank"), 1).alias("accuracy"),
        metrics.hit_rate(F.col("rank"), GUESSES).alias("hit_rate"),
        metrics.ndcg(F.col("rank"), GUESSES).alias("ndcg"),
    )


def run_model_comparison(
    inputs: Inputs, output: str, *, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit every model on the same split; write top-5 holdout rankings to ``lists`` and metrics to ``scores``."""
    users_df = inputs.read("train_users", USER_COLUMNS)
    is_train = in_first_split(users_df, [ROW_NO])
    trainers: dict[str, Callable[[DataFrame], Classifier]] = {
        "boosted": lambda train_df: BoostedTrees.fit(train_df, "id", LABEL, settings),
        "tree": lambda train_df: AttributeModel.fit(train_df, DecisionTree),
        "naive_bayes": lambda train_df: AttributeModel.fit(train_df, NaiveBayes),
        "logistic": fit_logistic,
        "baseline": lambda train_df: SegmentFrequencyClassifier.fit(
            train_df, [], LABEL
        ),
    }

    def evaluate(name: str) -> DataFrame:
        features_df = (
            feature_rows(inputs, users_df)[0] if name == "boosted" else users_df
        )
        rankings_df = rank_destinations(
            trainers[name](features_df.filter(is_train)), features_df.filter(~is_train)
        )
        written_df = write_table(rankings_df, files.join(output, "lists", name))
        return evaluate_rankings(users_df.filter(~is_train), written_df).select(
            F.lit(name).alias("model"), "*"
        )

    scores_df = reduce(
        DataFrame.unionByName, parallel_map(inputs.spark, evaluate, trainers)
    )
    return write_table(scores_df, files.join(output, "scores"))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return accuracy, top-5 hit rate and NDCG for the four models and a top-5 popularity baseline."""
    return run_model_comparison(
        Inputs(spark, folder), new_scratch_path(spark, "model_comparison")
    )
