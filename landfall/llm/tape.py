"""Compute cumulative row offsets in a seeded order, without a window over an entire table or group.

Rows are ordered by a hash whose leading bits select a bucket, so a row's offset is the running total within its bucket
plus the total size of all preceding buckets. The bucket count scales with the cluster and does not affect the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import shuffle_partitions


def assign_buckets(
    df: DataFrame, tiebreakers: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``bucket`` and the within-bucket offset ``in_bucket`` to rows with a ``size`` and a 64-bit hash ``draw``.

    ``tiebreakers`` order rows with equal ``draw``. Offsets are computed per ``group_cols`` key, which must be non-null.
    """
    bucket_bits = (8 * shuffle_partitions(df)).bit_length()
    bucketed = df.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    window = (
        Window.partitionBy(*group_cols, "bucket")
        .orderBy("draw", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.withColumn("in_bucket", F.sum("size").over(window) - F.col("size"))


def compute_bucket_offsets(
    bucketed: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per bucket with its ``bucket_size`` and its ``bucket_start`` offset within its group."""
    bucket_sizes = bucketed.groupBy(*group_cols, "bucket").agg(
        F.sum("size").alias("bucket_size")
    )
    window = Window.partitionBy(*group_cols).orderBy("bucket")
    return bucket_sizes.withColumn(
        "bucket_start", F.sum("bucket_size").over(window) - F.col("bucket_size")
    )
