"""Streaming jobs over the action log and its raw CSV deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import durations
from landfall.operators.cleaning import fill_unknowns
from landfall.operators.columns import ORIGIN, union_with_origin
from landfall.operators.joins import HotKeys
from landfall.plans.sessions import DURATION_COLUMN, aggregate_category_features_salted
from landfall.runtime import cached, new_scratch_path
from landfall.schemas import FILE_LINES_SCHEMA, LABEL, LOG_CATEGORICAL_COLUMNS, ROW_NO
from landfall.sources import files
from landfall.sources.deliveries import (
    SESSION_FILES,
    validate_lines,
    distinct_lines,
    split_accepted_rejected,
)
from landfall.sources.inputs import Inputs
from landfall.sources.stored_tables import AppendTable, KeyedTable
from landfall.streaming.runner import Pace, read_stream, run_stream


def _read_user_log_stream(
    inputs: Inputs, columns: Sequence[str], pace: Pace
) -> DataFrame:
    log_df = read_stream(inputs, "session_log", ["user_id", *columns], pace)
    return log_df.withColumnRenamed("user_id", "id").filter(F.col("id").isNotNull())


def run_stream_session_files(
    inputs: Inputs, output: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate incoming log lines, append them to ``accepted`` or ``quarantine``, and return a per-file summary."""
    tables = [
        AppendTable(inputs.spark, files.join(output, name))
        for name in ("accepted", "quarantine")
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, df in zip(tables, split_accepted_rejected(batch_df, SESSION_FILES)):
            table.append(df, batch_id)

    lines_df = distinct_lines(
        read_stream(inputs, "session_csv_lines", FILE_LINES_SCHEMA.names, pace)
    )
    run_stream(validate_lines(lines_df, SESSION_FILES), output, pace, write_batch)
    return (
        union_with_origin(accepted=tables[0].read(), rejected=tables[1].read())
        .groupBy("file_name")
        .agg(
            *(
                F.count_if(F.col(ORIGIN) == origin).alias(origin)
                for origin in ("accepted", "rejected")
            ),
            F.count_distinct("user_id").alias("users"),
            durations.total(F.col(DURATION_COLUMN)).alias("total_secs"),
        )
    )


def run_stream_action_counts(
    inputs: Inputs, output: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the ``action_counts`` table with each user's category counts and seconds per device.

    There are roughly as many aggregate rows as log rows, and they never expire. Each micro-batch is therefore merged
    directly into the table, which avoids keeping a second copy in the streaming state store.
    """
    table = KeyedTable(
        inputs.spark, files.join(output, "action_counts"), ["id", "feature", "category"]
    )
    columns = [*LOG_CATEGORICAL_COLUMNS, DURATION_COLUMN]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = aggregate_category_features_salted(
            batch_df, HotKeys.of(batch_df, ["id"]), F.xxhash64(*columns)
        )
        table.accumulate(partials_df.drop("piece"), batch_id, {"value": F.sum})

    run_stream(_read_user_log_stream(inputs, columns, pace), output, pace, write_batch)
    return table.read()


def run_stream_duration_stats(
    inputs: Inputs, output: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the ``duration_stats`` table with each user's duration statistics and pause counts."""
    table = KeyedTable(inputs.spark, files.join(output, "duration_stats"), ["id"])
    agg_exprs = durations.alias_aggregates(
        durations.duration_aggregates(F.col(DURATION_COLUMN))
    )
    run_stream(
        _read_user_log_stream(inputs, [DURATION_COLUMN], pace)
        .groupBy("id")
        .agg(*agg_exprs),
        output,
        pace,
        table.upsert,
        "update",
    )
    return table.read()


def run_stream_destination_activity(
    inputs: Inputs, output: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the ``destination_activity`` table with log totals per destination and action type."""
    table = KeyedTable(
        inputs.spark,
        files.join(output, "destination_activity"),
        ["country", "action_type"],
    )
    users_df = inputs.read("train_users", ["id", LABEL]).withColumnRenamed(
        LABEL, "country"
    )
    # Partition and sort by the join key before caching, so users are read, shuffled and sorted once, not per batch.
    users_df = users_df.repartition("id").sortWithinPartitions("id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to a few rows per user so that highly active accounts do not skew the join.
        user_totals_df = batch_df.groupBy("id", "action_type").agg(
            F.count("*").alias("log_rows"),
            durations.total(F.col(DURATION_COLUMN)).alias("total_secs"),
            F.max(ROW_NO).alias("last_row_no"),
        )
        joined_df = (
            fill_unknowns(user_totals_df, keep=["id"]).join(users_df, "id").drop("id")
        )
        table.accumulate(
            joined_df,
            batch_id,
            {"log_rows": F.sum, "total_secs": F.sum, "last_row_no": F.max},
        )

    with cached(users_df):
        run_stream(
            _read_user_log_stream(
                inputs, [ROW_NO, "action_type", DURATION_COLUMN], pace
            ),
            output,
            pace,
            write_batch,
        )
    return table.read()


def stream_session_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw log files and return each file's accepted and rejected counts, user count and total seconds."""
    return run_stream_session_files(
        Inputs(spark, folder), new_scratch_path(spark, "stream_session_files")
    )


def stream_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full log and return each user's category counts and seconds per device."""
    return run_stream_action_counts(
        Inputs(spark, folder), new_scratch_path(spark, "stream_action_counts")
    )


def stream_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full log and return each user's duration statistics and pause counts."""
    return run_stream_duration_stats(
        Inputs(spark, folder), new_scratch_path(spark, "stream_duration_stats")
    )


def stream_destination_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full log and return row count, total seconds and last row number per destination and action type."""
    return run_stream_destination_activity(
        Inputs(spark, folder), new_scratch_path(spark, "stream_destination_activity")
    )
