"""DataFrame helpers for materialising scratch tables and adding temporary columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.runtime import new_scratch_path
from landfall.sources import files

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def settle(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``frame`` as Parquet, by default in the shared scratch directory, which survives executor loss.

    Materialising an aggregate before joining it back to its input also helps with skew: Spark then knows its size, and
    can broadcast it or split the join's hot keys. It cannot split a join whose direct input is an aggregation.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "settled")
    with releasing_shuffles(spark):
        frame.write.option(files.SUCCESS_MARKER_KEY, True).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(frame.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the latest checkpoint under ``folder`` if it is complete, otherwise write the result of ``compute`` there.

    Each attempt gets its own directory, so an interrupted write is never read or overwritten.
    """
    suffixes = (
        name.removeprefix("attempt-") for name in files.list_names(spark, folder)
    )
    latest_attempt = max(map(int, filter(str.isdecimal, suffixes)), default=0)
    latest_path = files.join(folder, f"attempt-{latest_attempt}")
    if files.is_write_complete(spark, latest_path):
        return spark.read.parquet(latest_path)
    return settle(compute(), files.join(folder, f"attempt-{latest_attempt + 1}"))


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Prefix ``base_name`` with underscores so that it does not collide with any column of ``frame``."""
    existing_names = {name.lower() for name in frame.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``frame`` as a top-level column, replacing any column of the same name."""
    tmp_col = unique_column_name(frame, "fields")
    df = frame.withColumn(tmp_col, struct)
    return df.withColumns(
        {name: F.col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def valid_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
