"""Per-user aggregations of the action log.

Category counts are stored sparsely, as long-format ``(id, feature, category, value)`` rows or per-user arrays or maps,
so cost scales with the number of entries rather than the vocabulary size. Before aggregation, the log is repartitioned
by user into fixed-size partitions, with hot keys salted, so task memory does not grow with the log.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from landfall.functions import durations
from landfall.functions.basics import typed_literal
from landfall.functions.runs import NO_CODE, map_runs, run_bounds, run_totals
from landfall.operators.columns import ORIGIN, rename_columns
from landfall.operators.joins import HotKeys, Lookup
from landfall.operators.pivots import Pivot, compute_column_stats, pivot_cells
from landfall.operators.quantiles import exact_quantiles, median_of_sorted
from landfall.operators.vocabulary import (
    column_name,
    unpivot_columns,
    first_seen_vocabulary,
    sorted_vocabulary,
)
from landfall.runtime import (
    checkpoint,
    new_scratch_path,
    run_concurrently,
    stage,
    write_table,
)
from landfall.schemas import LABEL, LOG_CATEGORICAL_COLUMNS, ROW_NO
from landfall.sources import files
from landfall.sources.inputs import Inputs

DURATION_COLUMN = "secs_elapsed"
MEDIAN_COLUMN = f"{DURATION_COLUMN}_median"
# Device features hold total seconds per device; the other categorical features hold row counts.
DURATION_WEIGHTED_COLUMN = "device_type"
# Target number of log rows per aggregation task.
LOG_ROWS_PER_TASK = 500_000
# Each salt bucket holds a hot key's rows from a range of this many consecutive log rows.
LOG_ROWS_PER_SALT_BUCKET = 20_000
DURATION_STATISTICS = (
    *(
        f"{DURATION_COLUMN}_{statistic}"
        for statistic in ("sum", "mean", "min", "max", "median", "std", "var")
    ),
    "day_pauses",
    "long_pauses",
    "short_pauses",
    "session_length",
)


def read_user_log(
    inputs: Inputs, columns: Sequence[str] = (*LOG_CATEGORICAL_COLUMNS, DURATION_COLUMN)
) -> DataFrame:
    """Read the log rows with a non-null ``user_id``, renaming that column to ``id``."""
    log_df = inputs.read("session_log", ["user_id", *columns])
    return rename_columns(log_df, {"user_id": "id"}).filter(F.col("id").isNotNull())


def count_rows_per_user(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy("id").agg(F.count("*").alias("log_rows"))


def most_used_device() -> Column:
    """Return the aggregate expression for the ``most_used_device`` model feature.

    Despite its name, the feature is the lexicographically greatest device name. See ``user_devices``.
    """
    return F.max("device_type").alias("most_used_device")


def aggregate_category_features(
    log_df: DataFrame,
    columns: Sequence[str] = LOG_CATEGORICAL_COLUMNS,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one row per observed combination of user (or other ``keys``), categorical column and non-null value."""
    feature = column_name(columns)
    return (
        unpivot_columns(log_df, columns, [*keys, DURATION_COLUMN])
        .groupBy(*keys, "column_no", F.col("value").alias("category"))
        .agg(
            F.count("*").alias("rows"),
            durations.total(F.col(DURATION_COLUMN)).alias("secs"),
        )
        .withColumn("feature", feature)
        .withColumn(
            "value",
            F.when(
                F.col("feature") == DURATION_WEIGHTED_COLUMN, F.col("secs")
            ).otherwise(F.col("rows")),
        )
        .select(*keys, "feature", "category", "value")
    )


def aggregate_category_features_salted(
    log_df: DataFrame,
    hot_keys: HotKeys,
    salt_hash: Column,
    columns: Sequence[str] = LOG_CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Aggregate category features from a stored or cached log, salting hot keys.

    The log rows are shuffled once; the more numerous feature rows are not shuffled. ``salt_hash`` distributes each hot
    key's rows across salt buckets (``piece``), whose partial aggregates must still be summed. Other users have a null
    ``piece`` and are fully aggregated.
    """
    keys = ["id", "piece"]
    num_partitions = math.ceil(log_df.count() / LOG_ROWS_PER_TASK)
    marked_df = hot_keys.mark(log_df.withColumn("_spread", salt_hash), F.col("_spread"))
    salted_df = marked_df.select(
        "id", F.pmod("_spread", "_pieces").alias("piece"), *columns, DURATION_COLUMN
    )
    repartitioned_df = salted_df.repartition(
        max(num_partitions, log_df.sparkSession.sparkContext.defaultParallelism), *keys
    )
    # Sorting keeps each user's output rows adjacent, which greatly improves compression in files and later shuffles.
    return aggregate_category_features(
        repartitioned_df.sortWithinPartitions("id"), columns, keys
    )


def _aggregate_salt_buckets(salted_df: DataFrame, with_durations: bool) -> DataFrame:
    """Aggregate encoded log rows (``counted`` codes and ``device_code``) into one row per ``id`` and ``piece``.

    If ``with_durations`` is set, hot-key buckets also retain their raw ``seconds``, needed for the final statistics.
    """
    duration_aggs = durations.duration_aggregates(F.col(DURATION_COLUMN))
    category_codes = F.col("counted")
    device_codes = F.col("devices")
    seconds = F.col("seconds")
    count_bounds = F.col("count_bounds")
    device_bounds = F.col("device_bounds")
    device_durations = F.sort_array(
        F.collect_list(F.struct("device_code", DURATION_COLUMN))
    )
    aggregated_df = (
        salted_df.groupBy("id", "piece")
        .agg(
            F.sort_array(F.flatten(F.collect_list("counted")))
            .cast("array<int>")
            .alias("counted"),
            # Extract these fields here, or Spark would inline the extraction in the lambdas and repeat it per element.
            device_durations["device_code"].alias("devices"),
            device_durations[DURATION_COLUMN].alias("seconds"),
            F.max("device_code").alias("device_code"),
            *durations.alias_aggregates(duration_aggs),
        )
        .withColumns(
            {
                "count_bounds": run_bounds(category_codes),
                "device_bounds": run_bounds(device_codes),
            }
        )
        .withColumn("in_order", F.sort_array(F.array_compact(seconds)))
    )
    codes = F.concat(
        map_runs(count_bounds, lambda start, _: F.get(category_codes, start)),
        map_runs(device_bounds, lambda start, _: F.get(device_codes, start)),
    )
    counts = map_runs(count_bounds, lambda start, end: (end - start).cast("double"))
    summary_columns = [
        codes.alias("codes"),
        F.concat(counts, run_totals(device_bounds, seconds)).alias("values"),
    ]
    if with_durations:
        hot_key_seconds = F.when(F.col("piece").isNotNull(), seconds).alias("seconds")
        summary_columns += [
            *duration_aggs,
            median_of_sorted(F.col("in_order")).alias(MEDIAN_COLUMN),
            hot_key_seconds,
        ]
    return aggregated_df.select("id", "piece", "device_code", *summary_columns)


def _merge_salt_buckets(buckets_df: DataFrame, with_durations: bool) -> DataFrame:
    """Merge salt buckets into one row per hot key. Row size is bounded at one entry per category value."""
    entry = F.when(F.col("codes").isNotNull(), F.struct("codes", "values"))
    max_device_code = F.max("device_code").alias("device_code")
    merged_df = (
        buckets_df.select(
            "id", "device_code", F.inline_outer(F.arrays_zip("codes", "values"))
        )
        .groupBy("id", "codes")
        .agg(F.sum("values").alias("values"), max_device_code)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(entry)).alias("cells"), max_device_code)
        .select("id", "device_code", "cells.codes", "cells.values")
    )
    if not with_durations:
        return merged_df
    durations_df = buckets_df.select("id", F.explode("seconds").alias(DURATION_COLUMN))
    stats_df = durations_df.groupBy("id").agg(
        *durations.alias_aggregates(
            durations.duration_aggregates(F.col(DURATION_COLUMN))
        )
    )
    medians_df = exact_quantiles(durations_df, ["id"], DURATION_COLUMN, [0.5]).select(
        "id", F.get("quantiles", 0).alias(MEDIAN_COLUMN)
    )
    return merged_df.join(stats_df, "id").join(medians_df, "id", "left")


@dataclass(frozen=True)
class LogSummary:
    """A materialised summary with one row per user, built with two scans and one shuffle of the log.

    ``headings`` maps each observed ``feature`` and ``category`` to a zero-based ``code``, ordered by feature and then
    category. Each row of ``users`` holds a sparse vector (ascending ``codes`` and their ``values``) and the user's
    maximum ``device_code``.
    """

    log: DataFrame
    headings: Lookup
    users: DataFrame
    busy: HotKeys

    @classmethod
    def of(
        cls,
        log_df: DataFrame,
        columns: Sequence[str] = LOG_CATEGORICAL_COLUMNS,
        with_durations: bool = True,
    ) -> LogSummary:
        """Build the summary, including all ``DURATION_STATISTICS`` if ``with_durations`` is set.

        ``log_df`` must be read from files so that row order is deterministic across task retries.
        """
        spark = log_df.sparkSession
        keys = ["id", *columns]
        counts_df = stage(
            log_df.groupingSets([[name] for name in keys], *keys).agg(
                F.count("*").alias("log_rows")
            )
        )
        user_counts_df = counts_df.filter(F.col("id").isNotNull())
        hot_keys, vocabulary, (row_count,) = run_concurrently(
            spark,
            lambda: HotKeys.among(user_counts_df, ["id"], "log_rows"),
            lambda: sorted_vocabulary(counts_df, columns),
            lambda: user_counts_df.agg(F.zeroifnull(F.sum("log_rows"))).first(),
        )
        feature_lookup = Lookup.of(
            vocabulary.entries.selectExpr(
                "code", "column_name AS feature", "value AS category"
            )
        )

        codes = {name: F.coalesce(name, F.lit(NO_CODE)) for name in columns}
        device_code = codes.pop(DURATION_WEIGHTED_COLUMN, F.lit(NO_CODE))
        code_type = "short" if feature_lookup.count() < 2**15 else "int"
        category_codes = F.array(
            *(code.cast(code_type) for code in codes.values() or [F.lit(NO_CODE)])
        )
        salt_bucket = F.when(
            F.col("_pieces").isNotNull(),
            F.expr(f"_place div {LOG_ROWS_PER_SALT_BUCKET}"),
        )
        encoded_df = vocabulary.encode(
            log_df.select(
                *keys, DURATION_COLUMN, F.monotonically_increasing_id().alias("_place")
            ),
            columns,
        )
        salted_df = hot_keys.mark(encoded_df, F.xxhash64("_place")).select(
            "id",
            salt_bucket.alias("piece"),
            device_code.alias("device_code"),
            DURATION_COLUMN,
            category_codes.alias("counted"),
        )
        num_partitions = max(
            math.ceil(row_count / LOG_ROWS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        buckets_df = stage(
            _aggregate_salt_buckets(
                salted_df.repartition(num_partitions, "id", "piece"), with_durations
            )
        )
        users_df = buckets_df.filter(F.col("piece").isNull()).drop("piece", "seconds")
        if not hot_keys.is_empty():
            users_df = users_df.unionByName(
                stage(
                    _merge_salt_buckets(
                        buckets_df.filter(F.col("piece").isNotNull()), with_durations
                    )
                )
            )
        return cls(log_df, feature_lookup, users_df, hot_keys)

    @property
    def cells(self) -> DataFrame:
        """The category features in long format: ``(id, feature, category, value)``."""
        encoded_df = self.users.select(
            "id", F.inline(F.arrays_zip("codes", "values"))
        ).toDF("id", "code", "value")
        return self.headings.attach_to(encoded_df, ["code"], "inner").select(
            "id", "feature", "category", "value"
        )

    def keyed_by(self, mapping_df: DataFrame, key_column: str) -> DataFrame:
        """Return ``users`` with a ``keys`` array aligned with ``codes``.

        Each element is the ``key_column`` value in ``mapping_df`` for that feature and category, or null if unmatched.
        """
        keys_df = mapping_df.select(
            "feature", "category", F.col(key_column).alias("key")
        )
        key_lookup = Lookup.of(
            self.headings.frame.join(keys_df, ["feature", "category"], "left").select(
                "code", "key"
            )
        )
        if key_lookup.local is not None:
            keys_by_code = typed_literal(
                key_lookup.local.sort_by("code")["key"].to_pylist(),
                ArrayType(mapping_df.schema[key_column].dataType),
            )
            return self.users.withColumn(
                "keys", F.transform("codes", lambda code: F.get(keys_by_code, code))
            )
        entries_df = key_lookup.attach_to(
            self.users.select("id", F.explode("codes").alias("code")), ["code"]
        )
        sorted_entries = F.sort_array(F.collect_list(F.struct("code", "key")))
        user_keys_df = (
            entries_df.repartition("id")
            .groupBy("id")
            .agg(sorted_entries["key"].alias("keys"))
        )
        return self.users.join(user_keys_df, "id", "left").withColumn(
            "keys", F.coalesce("keys", F.array())
        )

    def name_devices(self, df: DataFrame, output_column: str) -> DataFrame:
        """Replace ``device_code`` with the device name in ``output_column``, or null for users without a device."""
        devices_df = self.headings.frame.filter(
            F.col("feature") == DURATION_WEIGHTED_COLUMN
        ).select("code", "category")
        return (
            Lookup.of(devices_df.toDF("device_code", output_column))
            .attach_to(df, ["device_code"])
            .drop("device_code")
        )


def build_session_profile(summary: LogSummary) -> DataFrame:
    """Return one row per user with a map per categorical column, ``most_used_device`` and ``DURATION_STATISTICS``."""
    code_ranges = (
        summary.headings.frame.groupBy("feature")
        .agg(F.min("code"), F.max("code"))
        .collect()
    )
    code_ranges = {name: bounds for name, *bounds in code_ranges}

    def build_category_map(name: str) -> Column:
        code_range = code_ranges.get(name, (NO_CODE, NO_CODE))
        entries = F.filter(
            "cells", lambda _, index: F.get("codes", index).between(*code_range)
        )
        return F.when(F.size("codes") > 0, F.map_from_entries(entries))

    decoded_df = summary.keyed_by(summary.headings.frame, "category").withColumn(
        "cells", F.arrays_zip("keys", "values")
    )
    profile_df = decoded_df.withColumns(
        {name: build_category_map(name) for name in LOG_CATEGORICAL_COLUMNS}
    )
    device = F.array_max(F.map_keys("device_type")).alias("most_used_device")
    return profile_df.select(
        "id", *LOG_CATEGORICAL_COLUMNS, device, *DURATION_STATISTICS
    )


def unpivot_profile(profile_df: DataFrame) -> DataFrame:
    """Unpivot the profile to ``(id, feature, category, value)``, dropping nulls. Numeric features use category ''."""
    device_map = F.when(
        F.col("most_used_device").isNotNull(),
        F.create_map("most_used_device", F.lit(1.0)),
    )
    numeric_maps = {
        name: F.create_map(F.lit(""), F.col(name).cast("double"))
        for name in DURATION_STATISTICS
    }
    maps_df = profile_df.withColumns(
        numeric_maps | {"most_used_device": device_map}
    ).unpivot("id", None, "feature", "cells")
    return maps_df.select(
        "id", "feature", F.explode_outer("cells").alias("category", "value")
    ).na.drop(subset="value")


def pivot_log(
    log_df: DataFrame, columns: Sequence[str] = LOG_CATEGORICAL_COLUMNS
) -> Pivot:
    """Pivot the log to one row per user and one column per value of ``columns``. Missing combinations are null."""
    summary = LogSummary.of(
        stage(log_df.select("id", *columns, DURATION_COLUMN)),
        columns,
        with_durations=False,
    )
    suffixes = {
        name: "sum" if name == DURATION_WEIGHTED_COLUMN else "count" for name in columns
    }
    return pivot_cells(summary.users, "id", summary.headings.frame, suffixes)


def run_session_features(inputs: Inputs, output: str) -> DataFrame:
    """Aggregate the action log to one row per user and write the ``profile`` table."""
    return write_table(
        build_session_profile(LogSummary.of(read_user_log(inputs))),
        files.join(output, "profile"),
    )


def session_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-user action counts, seconds per device, device and duration statistics from the written profile."""
    return unpivot_profile(
        run_session_features(
            Inputs(spark, folder), new_scratch_path(spark, "session_features")
        )
    )


def run_session_wide_table(inputs: Inputs, output: str) -> DataFrame:
    """Write the ``wide`` table, with a column per action, type, detail and device, and its column ``catalogue``."""
    wide_df, metadata_df = pivot_log(read_user_log(inputs))
    written_df = write_table(wide_df, files.join(output, "wide"))
    catalogue_df = metadata_df.join(
        compute_column_stats(written_df, written_df.columns[1:]), "column_no"
    ).selectExpr(
        "feature AS source",
        "category",
        "column_no",
        "cells AS users",
        "total",
        "largest",
        "column_name",
    )
    return write_table(catalogue_df, files.join(output, "catalogue"))


def session_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source, category and summary statistics for each column of the wide per-user table."""
    return run_session_wide_table(
        Inputs(spark, folder), new_scratch_path(spark, "session_wide_table")
    )


def session_counts_first_name_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-user category features named ``<value>_count``, for consumers that expect these short names.

    A value that occurs in several log columns would cause a name collision, so only its first source column is kept.
    """
    log_df = read_user_log(Inputs(spark, folder))
    first_sources_df = (
        unpivot_columns(log_df, LOG_CATEGORICAL_COLUMNS)
        .groupBy(F.col("value").alias("category"))
        .agg(F.min("column_no").alias("column_no"))
        .select(column_name(LOG_CATEGORICAL_COLUMNS).alias("feature"), "category")
    )
    deduplicated_df = Lookup.of(first_sources_df).attach_to(
        LogSummary.of(log_df).cells, ["feature", "category"], "inner"
    )
    return deduplicated_df.selectExpr(
        "id", "category || '_count' AS column_name", "feature AS source", "value"
    )


def user_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's lexicographically greatest device (used by the models) and most frequent device."""
    device = F.col("device_type")
    row_count = F.col("rows")
    per_device = read_user_log(Inputs(spark, folder), ["device_type"]).groupBy(
        "id", device
    )
    return (
        per_device.agg(F.count(device).alias("rows"))
        .groupBy("id")
        .agg(
            F.max(device).alias("greatest_device"),
            F.min(F.struct(-row_count, device))["device_type"].alias(
                "commonest_device"
            ),
            F.max(row_count).alias("commonest_rows"),
        )
    )


def first_seen_log_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct values of the log's categorical columns, indexed in order of first appearance."""
    log_df = Inputs(spark, folder).read(
        "session_log", [ROW_NO, *LOG_CATEGORICAL_COLUMNS]
    )
    entries_df = first_seen_vocabulary(
        log_df, LOG_CATEGORICAL_COLUMNS, [ROW_NO]
    ).entries
    return entries_df.selectExpr(
        "column_name", "value", "code", "row_no AS first_row_no", "rows AS log_rows"
    )


def session_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched and unmatched users and log rows to show what an inner join would drop."""
    inputs = Inputs(spark, folder)
    log_df = rename_columns(
        inputs.read("session_log", ["user_id"]), {"user_id": "id"}
    ).withColumn(ORIGIN, F.lit("log"))
    counts = [
        F.count_if(F.col(ORIGIN) == origin).alias(origin)
        for origin in ("train", "test", "log")
    ]
    user_counts_df = (
        inputs.all_users(["id"]).unionByName(log_df).groupBy("id").agg(*counts)
    )

    is_train = F.col("train") > 0
    is_test = F.col("test") > 0
    has_sessions = F.col("log") > 0
    has_id = F.col("id").isNotNull()
    segments = {
        "train_with_sessions": is_train & has_sessions,
        "train_without_sessions": is_train & ~has_sessions,
        "test_with_sessions": is_test & has_sessions,
        "test_without_sessions": is_test & ~has_sessions,
        "unknown_user": has_id & ~is_train & ~is_test,
        "no_user": ~has_id,
    }
    summaries = [
        F.struct(
            F.lit(segment).alias("segment"),
            F.count_if(in_segment & has_id).alias("users"),
            F.zeroifnull(F.sum(F.when(in_segment, F.col("log")))).alias("log_rows"),
            F.zeroifnull(F.max(F.when(in_segment & has_id, F.col("log")))).alias(
                "max_log_rows"
            ),
        )
        for segment, in_segment in segments.items()
    ]
    return user_counts_df.agg(F.array(*summaries).alias("segments")).select(
        F.inline("segments")
    )


def activity_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise session activity per destination, aggregating per user first so heavy users count only once."""
    inputs = Inputs(spark, folder)
    secs = F.col(DURATION_COLUMN)
    log_df = read_user_log(inputs, [DURATION_COLUMN])
    activity_df = log_df.groupBy("id").agg(
        F.count("*").alias("log_rows"),
        durations.total(secs).alias("total_secs"),
        (F.count_if(secs > durations.DAY_GAP_SECONDS) > 0).cast("int").alias("paused"),
    )
    labelled_df = inputs.read("train_users", ["id", LABEL]).withColumnRenamed(
        LABEL, "country"
    )
    users_df = checkpoint(labelled_df.join(activity_df, "id", "left").drop("id"))

    measures = ["log_rows", "total_secs"]
    medians_df = (
        exact_quantiles(
            users_df.unpivot("country", measures, "measure", "value"),
            ["country", "measure"],
            "value",
            [0.5],
        )
        .groupBy("country")
        .pivot("measure", measures)
        .agg(F.max(F.get("quantiles", 0)))
        .withColumnsRenamed({measure: f"median_{measure}" for measure in measures})
    )
    means_df = users_df.groupBy("country").agg(
        F.count("*").alias("users"),
        F.count("log_rows").alias("active_users"),
        F.avg("log_rows").alias("mean_log_rows"),
        F.avg("paused").alias("day_pause_share"),
    )
    return means_df.join(medians_df, "country", "left").select(
        "country",
        "users",
        "active_users",
        "mean_log_rows",
        "median_log_rows",
        "median_total_secs",
        "day_pause_share",
    )
