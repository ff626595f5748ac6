"""Cleaning, profiling and enrichment of the user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import dates
from landfall.functions.values import (
    OLDEST,
    SNAPSHOT_YEAR,
    YOUNGEST,
    ascii_lower,
    is_birth_year,
    plausible_age,
)
from landfall.operators.cleaning import drop_marked_rows, is_complete
from landfall.operators.columns import ORIGIN
from landfall.operators.joins import Lookup
from landfall.operators.ordering import number_rows
from landfall.operators.profiling import describe_column, profile_columns
from landfall.operators.vocabulary import column_name, unpivot_columns
from landfall.schemas import (
    LABEL,
    ROW_NO,
    USER_ATTRIBUTES,
    USER_CATEGORICAL_COLUMNS,
    USER_FIELDS,
)
from landfall.sources.inputs import Inputs

WEEKDAY_COLUMNS = ("weekday_account_created", "weekday_first_active")
NUMERIC_CALENDAR_COLUMNS = (
    *(
        f"{part}_{event}"
        for event in ("account_created", "first_active")
        for part in ("day", "month", "year")
    ),
    "time_lag",
)


def with_calendar_features(users: DataFrame, nanoseconds: bool = False) -> DataFrame:
    """Replace the two raw time columns with ``first_active``, ``WEEKDAY_COLUMNS`` and ``NUMERIC_CALENDAR_COLUMNS``.

    ``timestamp_first_active`` is parsed as datetime digits, or as epoch nanoseconds if ``nanoseconds`` is true.
    """
    parsed_timestamp = dates.parse_numeric_timestamp(
        F.col("timestamp_first_active"), "ns" if nanoseconds else "digits"
    )
    created = F.col("date_account_created")
    first_active = F.col("first_active")
    features = {}
    for event, event_date in {
        "account_created": created,
        "first_active": dates.utc_date(first_active),
    }.items():
        features |= {
            f"weekday_{event}": dates.weekday_code(event_date)
        } | dates.calendar_parts(event_date, event)
    return (
        users.withColumn("first_active", parsed_timestamp)
        .withColumns(features | {"time_lag": dates.day_lag(created, first_active)})
        .drop("date_account_created", "timestamp_first_active")
    )


def population_by_age(buckets: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Compute each country's population and population share by gender and plausible integer age.

    Exploding the buckets to one row per age turns the range join with users into an equi-join.
    """
    bucket_pattern = r"\A([0-9]+)(?:-([0-9]+)|\+)\z"
    min_age, max_age = (
        F.regexp_extract("age_bucket", bucket_pattern, group).try_cast("double")
        for group in (1, 2)
    )
    plausible_ages = F.sequence(F.lit(YOUNGEST), F.lit(OLDEST))
    bucket_ages = F.filter(
        plausible_ages,
        lambda age: (age >= min_age) & (max_age.isNull() | (age <= max_age)),
    )
    population_sum = F.sum("population_in_thousands")
    return (
        buckets.filter(F.col("year") == year)
        .withColumn("everyone", population_sum.over(Window.partitionBy(LABEL)))
        .withColumn("age", F.explode(bucket_ages))
        .groupBy(
            ascii_lower(F.col("gender")).alias("gender"),
            "age",
            F.col(LABEL).alias("country"),
        )
        .agg(
            population_sum.alias("population_in_thousands"),
            F.try_divide(population_sum, F.max("everyone")).alias("population_share"),
        )
    )


def stack_users(spark: SparkSession, folder: str) -> DataFrame:
    """Union both user tables so features are built once. Rows are indexed from 0, training users first."""
    users = Inputs(spark, folder).all_users(["id", *USER_ATTRIBUTES, ROW_NO])
    indexed_users = number_rows(
        users.withColumn("is_test", F.col(ORIGIN) == "test"), ["is_test", ROW_NO]
    ).frame
    return indexed_users.select(ORIGIN, "row_index", "id", *USER_ATTRIBUTES)


def clean_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each user's age and report the outcome: ``missing``, ``blanked``, ``repaired`` or ``kept``."""
    raw_age = F.col("age")
    outcome = (
        F.when(raw_age.isNull(), "missing")
        .when(plausible_age(raw_age).isNull(), "blanked")
        .when(is_birth_year(raw_age), "repaired")
        .otherwise("kept")
    )
    users = Inputs(spark, folder).all_users(["id", "age"])
    return users.select(
        ORIGIN, "id", plausible_age(raw_age).alias("age"), outcome.alias("outcome")
    )


def birth_year_age_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for birth years in the ``age`` column, as a sanity check before repairing them."""
    birth_years = (
        Inputs(spark, folder).all_users(["age"]).filter(is_birth_year(F.col("age")))
    )
    return describe_column(birth_years, "age").withColumnRenamed("count", "users")


def user_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekday and date parts of each user's account creation and first activity, and the lag in days."""
    users = Inputs(spark, folder).all_users(
        ["id", "date_account_created", "timestamp_first_active"]
    )
    return with_calendar_features(users)


def known_training_users(spark: SparkSession, folder: str) -> DataFrame:
    """Drop training users with an "unknown" marker in any column and flag the remaining rows that have no nulls."""
    users = drop_marked_rows(Inputs(spark, folder).read("train_users", USER_FIELDS))
    return users.withColumn("complete", is_complete(users))


def profile_train_users(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the raw training users: type, missing count, range, mean and median."""
    return profile_columns(Inputs(spark, folder).read("train_users", USER_FIELDS)).drop(
        "filled"
    )


def user_population_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join each user to every destination's population for the user's age bucket and gender."""
    inputs = Inputs(spark, folder)
    users = inputs.all_users(["id", "gender", "age"]).withColumns(
        {
            "gender": ascii_lower(F.col("gender")),
            "age": F.floor(plausible_age(F.col("age"))).cast("int"),
        }
    )
    population_lookup = Lookup.of(population_by_age(inputs.read("age_gender_buckets")))
    return population_lookup.attach_to(users, ["gender", "age"], "inner").drop(
        "gender", "age"
    )


def destination_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each destination's share and lift per category value. A lift far from 1 indicates predictive signal."""
    users = (
        Inputs(spark, folder)
        .read("train_users", [*USER_CATEGORICAL_COLUMNS, LABEL])
        .withColumnRenamed(LABEL, "country")
    )
    overall_share_lookup = Lookup.of(
        users.groupBy("country").agg(
            (F.count("*") / users.count()).alias("overall_share")
        )
    )
    shares = (
        unpivot_columns(users, USER_CATEGORICAL_COLUMNS, ["country"])
        .groupBy("column_no", "value", "country")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share",
            F.col("users")
            / F.sum("users").over(Window.partitionBy("column_no", "value")),
        )
    )
    lift = (F.col("share") / F.col("overall_share")).alias("lift")
    return overall_share_lookup.attach_to(shares, ["country"]).select(
        column_name(USER_CATEGORICAL_COLUMNS),
        "value",
        "country",
        "users",
        "share",
        lift,
    )
