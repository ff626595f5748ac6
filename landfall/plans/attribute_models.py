"""Naive Bayes, decision tree and logistic regression models that predict a destination from user attributes only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.values import strip_substring
from landfall.models.logistic import DEFAULT_MAX_ITER, LogisticModel
from landfall.models.naive_bayes import NaiveBayes
from landfall.models.tree import DecisionTree
from landfall.operators.cleaning import drop_marked_rows
from landfall.operators.encoding import MeanBinarizer
from landfall.operators.joins import Lookup
from landfall.plans.submissions import deliver_top5
from landfall.runtime import new_scratch_path
from landfall.schemas import (
    LABEL,
    ROW_NO,
    UNKNOWN,
    USER_CATEGORICAL_COLUMNS,
    USER_STRING_COLUMNS,
)
from landfall.sources import files
from landfall.sources.inputs import Inputs
from landfall.sources.model_files import read_model, write_model

BINARIZED_FEATURES = ("age", "timestamp_first_active")
ATTRIBUTE_FEATURES = (*BINARIZED_FEATURES, *USER_CATEGORICAL_COLUMNS)
NAIVE_BAYES = "naive Bayes"


def read_training_users(
    inputs: Inputs, features: Sequence[str] = ATTRIBUTE_FEATURES
) -> DataFrame:
    return inputs.read("train_users", ["id", *features, LABEL], skip_spaces=True)


def read_test_users(
    inputs: Inputs, features: Sequence[str] = ATTRIBUTE_FEATURES
) -> DataFrame:
    return inputs.read("test_users", ["id", *features, ROW_NO], skip_spaces=True)


@dataclass(frozen=True)
class AttributeModel:
    """A classifier bundled with its preprocessing, so that every table it scores is transformed consistently.

    Preprocessing strips the "unknown" marker from gender and binarizes both numeric features at their training means.
    """

    flags: MeanBinarizer
    classifier: NaiveBayes | DecisionTree

    @classmethod
    def fit(
        cls,
        users: DataFrame,
        estimator: type[NaiveBayes | DecisionTree],
        features: Sequence[str] = ATTRIBUTE_FEATURES,
    ) -> AttributeModel:
        if not features or not set(features) <= set(ATTRIBUTE_FEATURES):
            raise ValueError(
                f"features must be some of {', '.join(ATTRIBUTE_FEATURES)}"
            )
        binarizer = MeanBinarizer.fit(
            users, [name for name in BINARIZED_FEATURES if name in features]
        )
        return cls(
            binarizer, estimator.fit(cls._prepare(users, binarizer), features, LABEL)
        )

    @staticmethod
    def _prepare(users: DataFrame, binarizer: MeanBinarizer) -> DataFrame:
        stripped = (
            {"gender": strip_substring(F.col("gender"), UNKNOWN)}
            if "gender" in users.columns
            else {}
        )
        return binarizer.transform(users).withColumns(stripped)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.classifier.columns

    @property
    def labels(self) -> list[str]:
        return self.classifier.labels

    def transform(self, users: DataFrame) -> DataFrame:
        return self.classifier.transform(self._prepare(users, self.flags))

    def with_means_of(self, users: DataFrame) -> AttributeModel:
        """Return a copy with the same classifier and the binarizer refitted on the ``users`` to be scored."""
        return replace(
            self, flags=MeanBinarizer.fit(users, list(self.flags.thresholds))
        )


def save_naive_bayes(model: AttributeModel, path: str) -> None:
    """Save the model's means, vocabularies, labels and counts as a single table."""
    fitted = model.classifier
    metadata = {
        "thresholds": model.flags.thresholds,
        "columns": fitted.columns,
        "class_sizes": fitted.class_sizes,
    }
    write_model(fitted.tallies, NAIVE_BAYES, metadata, path)


def load_naive_bayes(spark: SparkSession, path: str) -> AttributeModel:
    counts, metadata = read_model(spark, path, NAIVE_BAYES)
    classifier = NaiveBayes(
        tuple(metadata["columns"]), metadata["class_sizes"], Lookup.of(counts).frame
    )
    return AttributeModel(MeanBinarizer(metadata["thresholds"]), classifier)


def fit_logistic(
    users: DataFrame, c: float = 1.0, max_iter: int = DEFAULT_MAX_ITER
) -> LogisticModel:
    """Fit logistic regression on the string columns of users with no "unknown" marker. Any user can be scored."""
    return LogisticModel.fit(
        drop_marked_rows(users), USER_STRING_COLUMNS, LABEL, c, max_iter
    )


def run_naive_bayes_top5(
    inputs: Inputs,
    output: str,
    *,
    features: Sequence[str] = ATTRIBUTE_FEATURES,
    own_means: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Predict each test user's top five destinations with Gaussian naive Bayes; write ``ranked`` and ``submission``.

    If ``own_means`` is set, the test users' numeric features are binarized at the test means, not the training means.
    """
    test = read_test_users(inputs, features)
    train = read_training_users(inputs, features)
    model = AttributeModel.fit(train, NaiveBayes, features)
    return deliver_top5(
        model.with_means_of(test) if own_means else model, test, output, single_file
    )


def run_tree_top5(
    inputs: Inputs,
    output: str,
    *,
    features: Sequence[str] = ATTRIBUTE_FEATURES,
    own_means: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Predict each test user's top five destinations with a full decision tree; write ``ranked`` and ``submission``.

    If ``own_means`` is set, the test users' numeric features are binarized at the test means, not the training means.
    """
    test = read_test_users(inputs, features)
    train = read_training_users(inputs, features)
    model = AttributeModel.fit(train, DecisionTree, features)
    return deliver_top5(
        model.with_means_of(test) if own_means else model, test, output, single_file
    )


def run_logistic_top5(
    inputs: Inputs,
    output: str,
    *,
    c: float = 1.0,
    max_iter: int = DEFAULT_MAX_ITER,
    single_file: bool = False,
) -> DataFrame:
    """Predict each test user's top five destinations with logistic regression; write ``ranked`` and ``submission``."""
    test = read_test_users(inputs, USER_STRING_COLUMNS)
    train = read_training_users(inputs, USER_STRING_COLUMNS)
    return deliver_top5(fit_logistic(train, c, max_iter), test, output, single_file)


def run_fit_naive_bayes(inputs: Inputs, output: str) -> DataFrame:
    """Fit naive Bayes on the training users, save it as ``model`` for later scoring and return its parameters."""
    model = AttributeModel.fit(read_training_users(inputs), NaiveBayes)
    save_naive_bayes(model, files.join(output, "model"))
    return model.classifier.parameters().withColumnRenamed("label", "country")


def naive_bayes_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test user's top five destinations with Gaussian naive Bayes."""
    return run_naive_bayes_top5(
        Inputs(spark, folder), new_scratch_path(spark, "naive_bayes_top5")
    )


def tree_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test user's top five destinations with a decision tree."""
    return run_tree_top5(Inputs(spark, folder), new_scratch_path(spark, "tree_top5"))


def logistic_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test user's top five destinations with multinomial logistic regression."""
    return run_logistic_top5(
        Inputs(spark, folder), new_scratch_path(spark, "logistic_top5")
    )


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the naive Bayes prior, mean and variance for each destination and indicator."""
    model = AttributeModel.fit(read_training_users(Inputs(spark, folder)), NaiveBayes)
    return model.classifier.parameters().withColumnRenamed("label", "country")


def decision_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full tree's nodes: path from the root, split, user count, impurity and most frequent destination."""
    model = AttributeModel.fit(read_training_users(Inputs(spark, folder)), DecisionTree)
    return model.classifier.nodes().withColumnsRenamed(
        {"rows": "users", "label": "country"}
    )


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic regression coefficients per destination and indicator, and each destination's intercept."""
    model = fit_logistic(
        read_training_users(Inputs(spark, folder), USER_STRING_COLUMNS)
    )
    return model.coefficients().withColumnRenamed("label", "country")
