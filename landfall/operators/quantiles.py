"""Exact quantiles for groups of any size, without a full sort.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead uses a histogram to
find the buckets containing the target positions, and refines only those until each holds a single value. That takes
one pass for integers in a small range and rarely more than three, and each pass shuffles only counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from landfall.functions.basics import typed_literal
from landfall.operators.joins import HotKeys, Lookup
from landfall.runtime import stage

# Buckets with at most this many unweighted rows are split by distinct value, and larger ones into equal-width ranges.
MAX_BUCKET_ROWS = 1_000_000
RANGES_PER_BUCKET = 4096


def _magnitude_bucket(value: Column) -> Column:
    """Return an order-preserving log-scale bucket about 0.1% wide, which avoids a pass to find the value range."""
    return F.zeroifnull(
        F.signum(value).cast("long")
        * F.floor(512 * (F.log2(F.abs(value.cast("double"))) + 1100))
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's ``value`` at each sorted ``position``, and the count of rows below that value (``before``).

    ``positions`` is an array of zero-based indices. It may reference ``total``, the group's count of non-null, non-NaN
    values, which is also returned. ``weight_col`` holds frequency weights. Keys are returned in the struct ``group``.
    """
    value, offset, num_rows, min_value, max_value = map(
        F.col, ("value", "before", "rows", "least", "greatest")
    )
    names = [f"key_{i}" for i in range(len(keys))]
    values_df = (
        df.select(*keys, value_col, weight_col or F.lit(1))
        .toDF(*names, "value", "weight")
        .filter(value.isNotNull() & ~F.isnan(value))
        .withColumn("magnitude", _magnitude_bucket(value))
    )
    # Wrap the keys in a struct to make the join null-safe.
    group = (
        F.struct(*(F.col(name).alias(key) for name, key in zip(names, keys)))
        if keys
        else F.lit(0)
    ).alias("group")
    bucket_aggs = [
        F.sum("weight").alias("rows"),
        F.count("*").alias("stored_rows"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    ]
    end_offset = offset + F.sum(num_rows).over(
        Window.partitionBy("group", offset).orderBy(min_value)
    )
    bucket_positions = F.filter(
        positions,
        lambda position: (position >= offset) & (position < offset + num_rows),
    )
    range_index = F.floor(
        (value - min_value) / (max_value - min_value) * RANGES_PER_BUCKET
    )
    sub_bucket = F.when(F.col("stored_rows") > MAX_BUCKET_ROWS, range_index).otherwise(
        value
    )

    buckets_df = (
        values_df.groupBy(*names, "magnitude")
        .agg(*bucket_aggs)
        .select(group, F.lit(0).alias("before"), "*")
    )
    buckets_df = buckets_df.withColumn(
        "total", F.sum(num_rows).over(Window.partitionBy("group", offset))
    )
    results = []
    while True:
        offsets_df = buckets_df.withColumn("before", end_offset - num_rows).withColumn(
            "positions", bucket_positions
        )
        targets = Lookup.of(offsets_df.filter(F.size("positions") > 0).drop(*names))
        exact_df = targets.frame.filter(min_value == max_value)
        results.append(
            exact_df.select(
                "group",
                "total",
                F.explode("positions").alias("position"),
                min_value,
                offset,
            )
        )
        if targets.frame.filter(min_value < max_value).isEmpty():
            return reduce(DataFrame.union, results).withColumnRenamed("least", "value")
        buckets_df = (
            targets.attach_to(
                values_df.select(group, "magnitude", value, "weight"),
                ["group", "magnitude"],
                "inner",
            )
            .filter((min_value < max_value) & value.between(min_value, max_value))
            .groupBy("group", "magnitude", "total", offset, sub_bucket.alias("part"))
            .agg(*bucket_aggs)
        )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``keys`` and ``quantiles``, one per probability, for each group with a non-null, non-NaN value.

    Quantile p is at position p * (n - 1) of the sorted values, linearly interpolated between adjacent values.
    """
    positions = F.transform(
        typed_literal(list(probabilities), "array<double>"),
        lambda p: p * (F.col("total") - 1),
    )
    indices = F.array_distinct(
        F.flatten(
            F.transform(positions, lambda pos: F.array(F.floor(pos), F.ceil(pos)))
        )
    )
    stats_df = (
        order_statistics(df, keys, value_col, indices, weight_col)
        .groupBy("group", "total")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("position", F.col("value").cast("double")))
            ).alias("value_at")
        )
    )

    def interpolate(pos: Column) -> Column:
        low = F.col("value_at")[F.floor(pos)]
        high = F.col("value_at")[F.ceil(pos)]
        fraction = pos - F.floor(pos)
        return F.when(low == high, low).otherwise(
            (1 - fraction) * low + fraction * high
        )

    quantiles = F.transform(positions, interpolate)
    return stats_df.select(*(F.col("group")[key] for key in keys), quantiles).toDF(
        *keys, "quantiles"
    )


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    low, high = (
        F.get(sorted_values, F.shiftright(F.size(sorted_values) - offset, 1))
        for offset in (1, 0)
    )
    return low / 2 + high / 2


def aggregate_with_median(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    *aggregates: Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``aggregates`` and the exact median of ``value_col``, grouped by a non-null key with mostly small groups.

    ``df`` is scanned once, plus once more to find hot keys unless ``hot`` is provided. Small groups collect their
    values alongside the other aggregates. Hot groups are counted by value in the same shuffle, and their medians are
    computed from those counts alone.
    """

    def aggregate_groups(
        grouped: GroupedData, values: Column, *extra_aggs: Column
    ) -> DataFrame:
        # Sorting a short list is several times faster than Spark's ``median``, which keeps a hash map per group.
        collected = grouped.agg(
            *aggregates,
            *extra_aggs,
            F.sort_array(F.collect_list(values)).alias(output_col),
        )
        return collected.withColumn(output_col, median_of_sorted(F.col(output_col)))

    hot = hot or HotKeys.of(df, [key])
    value = F.col(value_col)
    is_small = F.col("_pieces").isNull()
    if hot.is_empty():
        return aggregate_groups(df.groupBy(key), value)
    subkeys = F.when(is_small | value.isNull(), F.array(F.lit(None))).otherwise(
        F.array(F.lit(None), value)
    )
    grouped = (
        hot.mark(df, F.xxhash64(value))
        .withColumn("_tallied", F.explode(subkeys))
        .groupBy(key, "_tallied")
    )
    staged = stage(
        aggregate_groups(grouped, F.when(is_small, value), F.count("*").alias("_rows"))
    )
    hot_medians = Lookup.of(exact_quantiles(staged, [key], "_tallied", [0.5], "_rows"))
    joined = staged.filter(F.col("_tallied").isNull()).join(
        hot_medians.hinted(), key, "left"
    )
    return joined.withColumn(
        output_col, F.coalesce(output_col, F.get("quantiles", 0))
    ).drop("quantiles", "_tallied", "_rows")
