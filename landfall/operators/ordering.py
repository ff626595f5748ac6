"""Globally ordered row numbers and running totals that avoid a single-partition window over the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_or_salted_join
from landfall.runtime import checkpoint, measure


class NumberedRows(NamedTuple):
    frame: DataFrame
    rows: int


def number_presorted_rows(
    df: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
    start: int = 0,
    within: Sequence[str] = (),
) -> NumberedRows:
    """Number rows that are already in sorted runs, such as file splits, without shuffling them.

    Rows with equal values in the non-null columns ``within`` and ``run_cols`` must be contiguous in one partition.
    Runs are ordered by ``run_cols``, and numbering restarts for each ``within`` group. Only per-run counts are
    shuffled.
    """
    keys = [*within, *run_cols]
    # Checkpoint the nondeterministic row IDs so that the run statistics stay valid under recomputation.
    indexed_df = checkpoint(df.withColumn("_place", F.monotonically_increasing_id()))
    run_stats_df = indexed_df.groupBy(*keys).agg(
        F.max("_place").alias("_last"), F.count("*").alias("_rows")
    )
    last_row_number = (
        start - 1 + F.sum("_rows").over(Window.partitionBy(*within).orderBy(*run_cols))
    )
    offsets = measure(
        run_stats_df.select(
            *keys, "_rows", (last_row_number - F.col("_last")).alias("_shift")
        )
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(output_col)
    (num_rows,) = offsets.frame.agg(F.zeroifnull(F.sum("_rows"))).first()
    return NumberedRows(
        broadcast_or_salted_join(indexed_df, offsets, keys).select(
            *df.columns, row_number
        ),
        num_rows,
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "row_index",
    start: int = 0,
    within: Sequence[str] = (),
) -> NumberedRows:
    """Number rows by the unique key ``order_by``, restarting for each value of the low-cardinality key ``within``.

    The sort is range-partitioned, so a ``within`` group may be of any size.
    """
    keys = [*within, *order_by]
    sorted_df = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
    )
    numbered_df, num_rows = number_presorted_rows(
        sorted_df, ["_range"], output_col, start, within
    )
    return NumberedRows(numbered_df.drop("_range"), num_rows)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add running totals that include the current row. ``totals`` maps each output column to the column to sum.

    Rows are ordered by the unique key ``order_by``. Totals restart for each non-null ``within`` group, of any size.
    """
    keys = [*within, "_range"]
    partitioned_df = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sums_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(source).alias(name) for name, source in totals.items())
    )
    range_win = Window.partitionBy(*within).orderBy("_range")
    row_win = Window.partitionBy(*keys).orderBy(*order_by)
    offsets = measure(
        sums_df.withColumns(
            {name: F.sum(name).over(range_win) - F.col(name) for name in totals}
        )
    )
    running_totals = {
        name: F.col(name) + F.sum(source).over(row_win)
        for name, source in totals.items()
    }
    return (
        broadcast_or_salted_join(partitioned_df, offsets, keys)
        .withColumns(running_totals)
        .drop("_range")
    )
