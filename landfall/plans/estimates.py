"""Single-pass approximate aggregations for logs too large to aggregate exactly.

Each one scans all rows into mergeable, bounded-size sketches, so a hot key uses no more memory than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.sketches import approx_distinct_per_value, frequent_values
from landfall.plans.sessions import DURATION_COLUMN, read_user_log
from landfall.schemas import LOG_CATEGORICAL_COLUMNS
from landfall.sources.inputs import Inputs

# Accuracy for percentile_approx: the rank error is at most group size / accuracy.
MEDIAN_ACCURACY = 1_000
QUARTILE_ACCURACY = 10_000


def approx_duration_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duration count and approximate median duration for each user."""
    median = F.percentile_approx(DURATION_COLUMN, 0.5, MEDIAN_ACCURACY)
    per_user = read_user_log(Inputs(spark, folder), [DURATION_COLUMN]).groupBy("id")
    return per_user.agg(
        F.count(DURATION_COLUMN).alias("durations"), median.alias("median_secs")
    )


def approx_duration_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate duration quartiles for the whole log (scope 'all') and per device (scope 'device')."""
    durations_df = (
        Inputs(spark, folder)
        .read("session_log", ["device_type", DURATION_COLUMN])
        .filter(F.col(DURATION_COLUMN).isNotNull())
    )
    rollup_df = durations_df.rollup("device_type").agg(
        F.when(F.grouping("device_type") == 1, "all")
        .otherwise("device")
        .alias("scope"),
        F.count("*").alias("durations"),
        F.percentile_approx(
            DURATION_COLUMN, [0.25, 0.5, 0.75], QUARTILE_ACCURACY
        ).alias("quartiles"),
    )
    return (
        rollup_df.filter((F.col("scope") == "all") | F.col("device_type").isNotNull())
        .select("*", F.posexplode("quartiles").alias("place", "secs"))
        .selectExpr(
            "scope",
            "coalesce(device_type, '') AS device_type",
            "place + 1 AS quartile",
            "durations",
            "secs",
        )
    )


def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct users per log category, which indicates how sparse its feature will be."""
    reach_df = approx_distinct_per_value(
        read_user_log(Inputs(spark, folder), LOG_CATEGORICAL_COLUMNS),
        LOG_CATEGORICAL_COLUMNS,
        "id",
    )
    return reach_df.withColumnsRenamed({"rows": "log_rows", "distinct": "users"})


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find users and categories with at least 1% of the log rows, to identify skew and the most useful features."""
    columns = ["user_id", *LOG_CATEGORICAL_COLUMNS]
    log_df = Inputs(spark, folder).read("session_log", columns)
    return frequent_values(log_df, columns, least_share=0.01).withColumnRenamed(
        "rows", "log_rows"
    )
