"""Single-pass approximate counts using Spark's mergeable sketches. Shuffle size does not grow with the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import column
from landfall.operators.vocabulary import column_name, unpivot_columns


def approx_distinct_per_value(
    df: DataFrame, columns: Sequence[str], distinct_col: str, rsd: float = 0.01
) -> DataFrame:
    """Return the exact ``rows`` and approximate ``distinct`` count of ``distinct_col`` per column and value.

    ``rsd`` is the estimate's relative standard deviation; at 1% each value's sketch takes 13 KB. Duplicate rows
    do not change the estimate.
    """
    return (
        unpivot_columns(df, columns, [distinct_col])
        .groupBy("column_no", "value")
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct(column(distinct_col), rsd).alias("distinct"),
        )
        .select(column_name(columns), "value", "rows", "distinct")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], least_share: float
) -> DataFrame:
    """Return the values that make up at least ``least_share`` of each string column's non-null ``column_rows``.

    The counts in ``rows`` are approximate, with an error below 5% of that threshold, so values just under the
    threshold may also be returned.
    """
    max_items_tracked = math.ceil(100 / least_share)
    k = math.ceil(1.2 / least_share)
    sketch = F.expr(f"approx_top_k(value, {k}, {max_items_tracked})")
    return (
        unpivot_columns(df, columns)
        .groupBy("column_no")
        .agg(F.count("*").alias("column_rows"), sketch.alias("top"))
        .select(column_name(columns), "column_rows", F.inline("top"))
        .filter(F.col("count") >= 0.95 * least_share * F.col("column_rows"))
        .selectExpr("column_name", "item AS value", "column_rows", "count AS rows")
    )
