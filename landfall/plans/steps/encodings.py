"""Feature encoding steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.cleaning import fill_unknowns
from landfall.operators.columns import union_with_origin
from landfall.operators.encoding import OneHotEncoder, assemble_features
from landfall.operators.vocabulary import first_seen_vocabulary, sorted_vocabulary
from landfall.plans.clustering import MATRIX_COLUMNS, build_user_matrix
from landfall.plans.encodings import (
    build_aligned_one_hot_tables,
    binarize_date_column,
    build_user_vocabulary,
)
from landfall.schemas import LABEL, LOG_CATEGORICAL_COLUMNS, ROW_NO, USER_STRING_COLUMNS
from landfall.sources.inputs import Inputs


def aligned_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode training and test users separately, then align their indicator columns and union them."""
    tables, _ = build_aligned_one_hot_tables(
        Inputs(spark, folder).all_users(["id", *USER_STRING_COLUMNS]),
        USER_STRING_COLUMNS,
    )
    return union_with_origin(**tables)


def fitted_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the test users' string columns with an encoder fitted on the training users."""
    inputs = Inputs(spark, folder)
    encoder = OneHotEncoder.fit(
        inputs.read("train_users", USER_STRING_COLUMNS), USER_STRING_COLUMNS
    )
    return encoder.to_columns(inputs.read("test_users", ["id", *USER_STRING_COLUMNS]))


def first_seen_user_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training users' distinct string values, indexed per column in first-seen order."""
    users = Inputs(spark, folder).read("train_users", [ROW_NO, *USER_STRING_COLUMNS])
    return first_seen_vocabulary(users, USER_STRING_COLUMNS, [ROW_NO]).entries.select(
        "column_name", "value", "code"
    )


def destination_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class index and training user count for each destination."""
    classes = sorted_vocabulary(
        Inputs(spark, folder).read("train_users", [LABEL]), [LABEL]
    )
    return classes.entries.selectExpr(
        "value AS country", "code AS label_code", "rows AS users"
    )


def coded_log(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode each categorical log column independently in first-seen order, preserving nulls."""
    log = Inputs(spark, folder).read("session_log", [ROW_NO, *LOG_CATEGORICAL_COLUMNS])
    return first_seen_vocabulary(log, LOG_CATEGORICAL_COLUMNS, [ROW_NO]).encode(
        log, LOG_CATEGORICAL_COLUMNS
    )


def dictionary_coded_users(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all users' strings with one vocabulary, so equal values share a code across columns and tables."""
    users = fill_unknowns(
        Inputs(spark, folder).all_users(["id", ROW_NO, *USER_STRING_COLUMNS, LABEL]),
        keep=["id"],
    )
    return build_user_vocabulary(users).encode(
        users.drop(ROW_NO, LABEL), USER_STRING_COLUMNS
    )


def user_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the user matrix into one feature array per training user with no missing values."""
    matrix = build_user_matrix(Inputs(spark, folder).read("train_users"))
    return matrix.select("id", assemble_features(MATRIX_COLUMNS).alias("features"))


def late_booking_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each training user's first booking date to epoch seconds and flag those at or after the mean."""
    booking_date_column = "date_first_booking"
    return binarize_date_column(
        Inputs(spark, folder).read("train_users", ["id", booking_date_column]),
        booking_date_column,
        "booked",
    )
