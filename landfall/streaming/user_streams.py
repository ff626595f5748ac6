"""Streaming jobs that score and aggregate new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import dates
from landfall.plans.attribute_models import (
    ATTRIBUTE_FEATURES,
    load_naive_bayes,
    run_fit_naive_bayes,
)
from landfall.plans.submissions import rank_destinations
from landfall.runtime import new_scratch_path
from landfall.schemas import ROW_NO
from landfall.sources import files
from landfall.sources.inputs import Inputs
from landfall.sources.stored_tables import AppendTable, KeyedTable
from landfall.streaming.runner import Pace, read_stream, run_stream


def run_stream_score_new_users(
    inputs: Inputs, output: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Append each new user's top five predicted destinations to ``predictions``.

    The first run fits the model and saves it to ``model``; later runs reuse it.
    """
    model_path = files.join(output, "model")
    if not files.is_write_complete(inputs.spark, model_path):
        run_fit_naive_bayes(inputs, output)
    model = load_naive_bayes(inputs.spark, model_path)
    predictions_table = AppendTable(inputs.spark, files.join(output, "predictions"))
    users_df = read_stream(inputs, "test_users", ["id", *ATTRIBUTE_FEATURES], pace)
    run_stream(
        users_df,
        output,
        pace,
        lambda batch_df, batch_id: predictions_table.append(
            rank_destinations(model, batch_df), batch_id
        ),
    )
    return predictions_table.read()


def run_stream_daily_new_users(
    inputs: Inputs, output: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Upsert daily totals into ``days`` and route users with a null or invalid first-active time to ``quarantine``."""
    daily_table = KeyedTable(inputs.spark, files.join(output, "days"), ["active_date"])
    quarantine_table = AppendTable(inputs.spark, files.join(output, "quarantine"))
    first_active = F.col("first_active")
    lag_days = dates.day_lag(F.col("date_account_created"), first_active)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = F.when(
            F.col("timestamp_first_active").isNull(), "missing_time"
        ).otherwise("impossible_time")
        quarantine_table.append(
            batch_df.filter(first_active.isNull())
            .withColumn("reason", reason)
            .drop("first_active"),
            batch_id,
        )
        aggregations = {
            "users": F.count("*"),
            "booked_users": F.count("date_first_booking"),
            "lags": F.count(lag_days),
            "lag_total": F.sum(lag_days),
        }
        grouped_by_day = batch_df.filter(first_active.isNotNull()).groupBy(
            dates.utc_date(first_active).alias("active_date")
        )
        batch_totals_df = grouped_by_day.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        daily_table.accumulate(
            batch_totals_df, batch_id, dict.fromkeys(aggregations, F.sum)
        )

    columns = [
        "id",
        ROW_NO,
        "date_account_created",
        "timestamp_first_active",
        "date_first_booking",
    ]
    users_df = read_stream(inputs, "train_users", columns, pace)
    parsed_df = users_df.withColumn(
        "first_active", dates.parse_numeric_timestamp(F.col("timestamp_first_active"))
    )
    run_stream(parsed_df, output, pace, write_batch)
    mean_lag = F.try_divide("lag_total", "lags").alias("mean_time_lag")
    return daily_table.read().select("active_date", "users", "booked_users", mean_lag)


def stream_score_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stream of test users with naive Bayes and return each user's top five destinations."""
    return run_stream_score_new_users(
        Inputs(spark, folder), new_scratch_path(spark, "stream_score_new_users")
    )


def stream_daily_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return new and booked user counts and mean account creation lag by first-active date, including late data."""
    return run_stream_daily_new_users(
        Inputs(spark, folder), new_scratch_path(spark, "stream_daily_new_users")
    )
