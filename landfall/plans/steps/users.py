"""Column, cleaning and date steps on the user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import dates, values
from landfall.functions.csv_fields import split_fields
from landfall.operators import cleaning, columns
from landfall.runtime import new_scratch_path
from landfall.schemas import (
    LABEL,
    ROW_NO,
    UNKNOWN,
    USER_ATTRIBUTES,
    USER_FIELDS,
    USER_SCHEMA,
)
from landfall.sources.csv_files import read_csv, write_csv
from landfall.sources.deliveries import LINE_KEY, USER_FILES, distinct_lines
from landfall.sources.inputs import Inputs

CREATED = "date_account_created"
FIRST_ACTIVE = "timestamp_first_active"


def _read_train_users(
    spark: SparkSession, folder: str, *column_names: str
) -> DataFrame:
    return Inputs(spark, folder).read(
        "train_users", ["id", *column_names] if column_names else USER_FIELDS
    )


def exported_users(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the training users through CSV in source order. CSV cannot distinguish empty strings from nulls."""
    path = new_scratch_path(spark, "exported_users")
    write_csv(
        Inputs(spark, folder).read("train_users").orderBy(ROW_NO).drop(ROW_NO), path
    )
    return read_csv(spark, path, USER_SCHEMA, multi_line=True, order_column="record_no")


def users_without_booking_date(spark: SparkSession, folder: str) -> DataFrame:
    """Drop ``date_first_booking`` from the training users to prevent label leakage."""
    return columns.drop_columns(_read_train_users(spark, folder), "date_first_booking")


def features_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """Union the key, label and attributes of both user tables, selecting by name to keep the test columns aligned."""
    inputs = Inputs(spark, folder)
    tables = {origin: inputs.read(f"{origin}_users") for origin in ("train", "test")}
    return columns.union_with_origin(
        **{
            origin: columns.select_features_label(users, "id", LABEL, USER_ATTRIBUTES)
            for origin, users in tables.items()
        }
    )


def birth_year_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training users whose ``age`` column holds a birth year."""
    return _read_train_users(spark, folder, "age").filter(
        values.is_birth_year(F.col("age"))
    )


def unmarked_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training users with no "unknown" marker, which are used to fit the logistic model."""
    return cleaning.drop_marked_rows(_read_train_users(spark, folder))


def complete_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training users with no missing values."""
    return cleaning.drop_incomplete_rows(_read_train_users(spark, folder))


def repaired_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Convert birth years to ages for the training users, without nulling out implausible ages."""
    return _read_train_users(spark, folder, "age").withColumn(
        "age", values.repair_birth_year(F.col("age"))
    )


def plausible_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training user's repaired age, or null if it is implausible."""
    return _read_train_users(spark, folder, "age").withColumn(
        "age", values.plausible_age(F.col("age"))
    )


def users_with_markers_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the "unknown" marker in the training users with the string fill value, preserving nulls."""
    return cleaning.replace_marker(_read_train_users(spark, folder), keep=["id"])


def filled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values in the training users with the default for each column's data type."""
    return cleaning.fill_by_type(_read_train_users(spark, folder))


def all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Union both user tables by column name. Test users get a null label."""
    return Inputs(spark, folder).all_users(USER_FIELDS)


def unstacked_test_users(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ages on the union of both user tables, then return only the test users."""
    cleaned_users = all_users(spark, folder).withColumn(
        "age", values.plausible_age(F.col("age"))
    )
    return columns.filter_by_origin(cleaned_users, "test").drop(LABEL)


def stripped_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the "unknown" marker from each training user's gender, matching the attribute models' preprocessing."""
    return _read_train_users(spark, folder, "gender").withColumn(
        "gender", values.strip_substring(F.col("gender"), UNKNOWN)
    )


def delivered_creation_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed creation date for each non-empty data line of the user CSV deliveries."""
    lines = distinct_lines(Inputs(spark, folder).read("user_csv_lines")).filter(
        "line_no != 1 AND line_text != ''"
    )
    raw_date = F.get(
        split_fields(F.col("line_text"), USER_FILES.skip_spaces),
        USER_FIELDS.index(CREATED),
    )
    return lines.select(*LINE_KEY, raw_date.alias("delivered")).withColumn(
        "parsed", dates.parse_date(F.col("delivered"))
    )


def first_activity_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each training user's first activity as datetime digits and as epoch nanoseconds (always in 1970)."""
    return _read_train_users(spark, folder, FIRST_ACTIVE).select(
        "id",
        dates.parse_numeric_timestamp(F.col(FIRST_ACTIVE)).alias("as_digits"),
        dates.parse_numeric_timestamp(F.col(FIRST_ACTIVE), "ns").alias(
            "as_nanoseconds"
        ),
    )


def creation_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the weekday from each training user's account creation date."""
    return _read_train_users(spark, folder, CREATED).select(
        "id", dates.weekday_code(F.col(CREATED)).alias("weekday")
    )


def creation_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the day, month and year from each training user's account creation date."""
    return _read_train_users(spark, folder, CREATED).withColumns(
        dates.calendar_parts(F.col(CREATED), "account_created")
    )


def creation_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the whole days from each training user's first activity to the start of the account creation day."""
    lag = dates.day_lag(
        F.col(CREATED), dates.parse_numeric_timestamp(F.col(FIRST_ACTIVE))
    )
    return _read_train_users(spark, folder, CREATED, FIRST_ACTIVE).select(
        "id", lag.alias("time_lag")
    )


def epoch_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each training user's account creation and first booking dates to epoch seconds."""
    return cleaning.dates_to_epoch(
        _read_train_users(spark, folder, CREATED, "date_first_booking")
    )
