"""Aggregation and join steps on the session log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import durations
from landfall.operators.columns import drop_duplicate_columns, rename_columns
from landfall.operators.joins import full_outer_join_all
from landfall.operators.ordering import number_rows
from landfall.operators.profiling import describe_column, profile_columns
from landfall.operators.quantiles import aggregate_with_median
from landfall.plans.sessions import (
    DURATION_COLUMN,
    most_used_device,
    pivot_log,
    read_user_log,
    count_rows_per_user,
)
from landfall.plans.user_actions import LOG_FIELDS, join_actions
from landfall.schemas import LABEL, LOG_CATEGORICAL_COLUMNS, LOG_SCHEMA, ROW_NO
from landfall.sources.inputs import Inputs


def _aggregate_user_durations(
    spark: SparkSession,
    folder: str,
    build_aggregates: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    return (
        read_user_log(Inputs(spark, folder), [DURATION_COLUMN])
        .groupBy("id")
        .agg(*durations.alias_aggregates(build_aggregates(F.col(DURATION_COLUMN))))
    )


def log_keyed_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the log's key columns to match the user tables' join key and avoid column name collisions."""
    return rename_columns(
        Inputs(spark, folder).read("session_log"),
        {"user_id": "id", ROW_NO: "log_row_no"},
    )


def users_with_log_columns_once(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join training users to their log row counts, dropping the second ``id`` that the expression join adds."""
    inputs = Inputs(spark, folder)
    users = inputs.read("train_users", ["id", LABEL])
    log_counts = count_rows_per_user(read_user_log(inputs, []))
    return drop_duplicate_columns(
        users.join(log_counts, users["id"] == log_counts["id"], "left")
    )


def users_with_duration_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join all users to their basic duration statistics. Users without log rows get null, not 0."""
    return (
        Inputs(spark, folder)
        .all_users(["id"])
        .join(duration_totals(spark, folder), "id", "left")
    )


def unfilled_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each training user's label to their actions without filling missing values."""
    inputs = Inputs(spark, folder)
    return join_actions(inputs.read("train_users", ["id", LABEL]), inputs, LOG_FIELDS)


def category_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct values per user in each of the four categorical log columns and outer-join the results."""
    log = read_user_log(Inputs(spark, folder), LOG_CATEGORICAL_COLUMNS)
    distinct_values = {
        name: log.select("id", name).na.drop().distinct()
        for name in LOG_CATEGORICAL_COLUMNS
    }
    distinct_counts = [
        df.groupBy("id").agg(F.count("*").alias(f"{name}_values"))
        for name, df in distinct_values.items()
    ]
    return full_outer_join_all(distinct_counts, "id")


def action_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the log to per-user row counts by action type, with null for action types a user has no rows for."""
    return pivot_log(
        read_user_log(Inputs(spark, folder), ["action_type", DURATION_COLUMN]),
        ["action_type"],
    ).table


def device_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the log to per-user total seconds by device, with null for unused devices."""
    return pivot_log(
        read_user_log(Inputs(spark, folder), ["device_type", DURATION_COLUMN]),
        ["device_type"],
    ).table


def greatest_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexicographically greatest device name for each user."""
    return (
        read_user_log(Inputs(spark, folder), ["device_type"])
        .distinct()
        .groupBy("id")
        .agg(most_used_device())
    )


def duration_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum, mean, minimum and maximum of each user's durations."""
    return _aggregate_user_durations(spark, folder, durations.basic_statistics)


def duration_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's median duration. The result is exact even for users with very high row counts."""
    return aggregate_with_median(
        read_user_log(Inputs(spark, folder), [DURATION_COLUMN]),
        "id",
        DURATION_COLUMN,
        f"{DURATION_COLUMN}_median",
    )


def duration_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sample standard deviation and variance of each user's durations."""
    return _aggregate_user_durations(spark, folder, durations.dispersion)


def pause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's day-long, long and short pauses."""
    return _aggregate_user_durations(spark, folder, durations.pause_counts)


def session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's log rows whose duration is not 0."""
    return _aggregate_user_durations(spark, folder, durations.session_length)


def duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, over all durations in the log."""
    return describe_column(
        Inputs(spark, folder).read("session_log", [DURATION_COLUMN]), DURATION_COLUMN
    )


def log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the raw log: type, missing count, range, mean and median."""
    return profile_columns(
        Inputs(spark, folder).read("session_log", LOG_SCHEMA.names)
    ).drop("filled")


def log_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log's row count and mean duration."""
    log = Inputs(spark, folder).read("session_log", [DURATION_COLUMN])
    return log.agg(
        F.count("*").alias("log_rows"), F.avg(DURATION_COLUMN).alias("mean_secs")
    )


def numbered_log(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each log row a zero-based index in source order. Unlike ``row_no``, the index has no gaps."""
    return number_rows(
        Inputs(spark, folder).read("session_log", [ROW_NO, "user_id"]), [ROW_NO]
    ).frame
