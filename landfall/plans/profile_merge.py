"""Incrementally update per-user duration statistics from new log files, without rescanning the historical log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import durations
from landfall.plans.sessions import DURATION_COLUMN, most_used_device, read_user_log
from landfall.runtime import (
    create_local_dataframe,
    new_scratch_path,
    stage,
    write_table,
)
from landfall.sources import files
from landfall.sources.deliveries import SESSION_FILES, load_files
from landfall.sources.inputs import Inputs
from landfall.sources.stored_tables import KeyedTable

_COUNT_COLUMNS = ("day_pauses", "long_pauses", "short_pauses", "session_length")


def build_partial_profile(log_df: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates per user. ``spread`` is the sum of squared deviations from the mean."""
    secs = F.col(DURATION_COLUMN)
    return log_df.groupBy("id").agg(
        F.count("*").alias("log_rows"),
        F.count(secs).alias("timed"),
        durations.total(secs).alias("total"),
        F.coalesce(F.var_pop(secs) * F.count(secs), F.lit(0.0)).alias("spread"),
        F.min(secs).alias("least"),
        F.max(secs).alias("greatest"),
        *durations.alias_aggregates(
            durations.pause_counts(secs) | durations.session_length(secs)
        ),
        most_used_device(),
    )


def merge_partial_profiles(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the users in ``new_df`` with their stored aggregates merged in.

    Sums of squared deviations are combined using the parallel variance algorithm of Chan, Golub and LeVeque (1979).
    """
    old = F.col("old")
    mean_delta = F.try_divide("total", "timed") - F.try_divide(
        old["total"], old["timed"]
    )
    correction = F.try_divide(
        mean_delta * mean_delta * F.col("timed") * old["timed"],
        F.col("timed") + old["timed"],
    )
    merged_columns = {
        name: F.col(name) + F.zeroifnull(old[name])
        for name in ("log_rows", "timed", "total", *_COUNT_COLUMNS)
    } | {
        "spread": F.col("spread")
        + F.zeroifnull(old["spread"])
        + F.zeroifnull(correction),
        "least": F.least("least", old["least"]),
        "greatest": F.greatest("greatest", old["greatest"]),
        "most_used_device": F.greatest("most_used_device", old["most_used_device"]),
    }
    return (
        new_df.join(stored_df.select("id", F.struct("*").alias("old")), "id", "left")
        .withColumns(merged_columns)
        .drop("old")
    )


@dataclass(frozen=True)
class StoredProfile:
    """The ``profile`` table under ``folder``, with a manifest of the input lines processed by each merge step.

    A step's manifest is written first and only takes effect once the step is committed. After a failure at any point,
    each line is therefore either both merged and recorded, or neither.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, files.join(self.folder, "profile"), ["id"])

    def is_started(self) -> bool:
        return self.table.next_step() > 0

    def start(self, log_df: DataFrame) -> None:
        self.table.upsert(build_partial_profile(log_df), 0)

    def merged_lines(self) -> DataFrame:
        """Return each step's bitmask (``bits``) of merged lines per ``file_name`` and 64-line ``block``."""
        manifest_paths = [
            files.join(self._merge_folder(step), "lines")
            for step in range(1, self.table.next_step())
        ]
        schema = "file_name string, block long, bits long"
        return (
            self.spark.read.schema(schema).parquet(*manifest_paths)
            if manifest_paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def merge(self, lines_df: DataFrame) -> None:
        """Merge unprocessed lines, including late arrivals for previously seen files. Invalid lines are quarantined."""
        step = self.table.next_step()
        if step == 0:
            raise ValueError(f"There is no profile to merge into at {self.folder}")
        block = F.shiftright("line_no", 6)
        bit = F.expr("shiftleft(1L, int(line_no & 63))")
        processed_df = self.merged_lines().withColumnRenamed("file_name", "known_file")
        is_same_block = (F.col("file_name") == F.col("known_file")) & (
            block == F.col("block")
        )
        new_lines_df = stage(
            lines_df.join(
                processed_df,
                is_same_block & (F.col("bits").bitwiseAND(bit) != 0),
                "anti",
            )
        )
        if new_lines_df.isEmpty():
            return
        load_result = load_files(new_lines_df, SESSION_FILES, self._merge_folder(step))
        manifest_df = new_lines_df.groupBy("file_name", block.alias("block")).agg(
            F.bit_or(bit).alias("bits")
        )
        write_table(manifest_df, files.join(self._merge_folder(step), "lines"))
        log_df = load_result.accepted.withColumnRenamed("user_id", "id").filter(
            F.col("id").isNotNull()
        )
        self.table.upsert(
            merge_partial_profiles(build_partial_profile(log_df), self.table.read()),
            step,
        )

    def statistics(self) -> DataFrame:
        duration_count = F.col("timed")
        sum_squared_deviations = F.when(
            F.col("least") == F.col("greatest"), 0.0
        ).otherwise(F.col("spread"))
        return self.table.read().select(
            "id",
            "log_rows",
            F.col("total").alias(f"{DURATION_COLUMN}_sum"),
            F.try_divide("total", duration_count).alias(f"{DURATION_COLUMN}_mean"),
            F.col("least").alias(f"{DURATION_COLUMN}_min"),
            F.col("greatest").alias(f"{DURATION_COLUMN}_max"),
            F.when(
                duration_count > 1, sum_squared_deviations / (duration_count - 1)
            ).alias(f"{DURATION_COLUMN}_var"),
            *_COUNT_COLUMNS,
            "most_used_device",
        )

    def _merge_folder(self, step: int) -> str:
        return files.join(self.folder, "merges", f"{step:010d}")


def run_session_profile_merge(inputs: Inputs, output: str) -> DataFrame:
    """Merge new log files into the stored ``profile``. The action log is read only once, to initialise the table."""
    profile = StoredProfile(inputs.spark, output)
    if not profile.is_started():
        profile.start(read_user_log(inputs, ["device_type", DURATION_COLUMN]))
    profile.merge(inputs.read("session_csv_lines"))
    return profile.statistics()


def session_profile_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-user duration statistics across the action log and the incremental log files."""
    return run_session_profile_merge(
        Inputs(spark, folder), new_scratch_path(spark, "session_profile_merge")
    )
