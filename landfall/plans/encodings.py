"""Binarization, one-hot encoding and label encoding of the user tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import epoch_seconds
from landfall.operators.cleaning import fill_unknowns
from landfall.operators.columns import (
    ORIGIN,
    align_columns,
    union_with_origin,
    filter_by_origin,
)
from landfall.operators.encoding import MeanBinarizer, OneHotEncoder
from landfall.operators.joins import Lookup
from landfall.operators.pivots import compute_column_stats
from landfall.operators.vocabulary import (
    Vocabulary,
    unpivot_columns,
    empty_dictionary,
    extend_dictionary,
    sorted_vocabulary,
)
from landfall.plans.sessions import most_used_device, read_user_log
from landfall.plans.users import WEEKDAY_COLUMNS, with_calendar_features
from landfall.runtime import (
    checkpoint,
    create_local_dataframe,
    new_scratch_path,
    write_table,
)
from landfall.schemas import (
    LABEL,
    ROW_NO,
    USER_CATEGORICAL_COLUMNS,
    USER_STRING_COLUMNS,
)
from landfall.sources import files
from landfall.sources.inputs import Inputs

JOINT_CATEGORIES = (*USER_CATEGORICAL_COLUMNS, "most_used_device", *WEEKDAY_COLUMNS)


def binarize_at_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Binarize age and first activity at both the mean of the user's own split and the training mean.

    Models use the training mean. A mismatch between the two flags indicates drift between the training and test sets.
    """
    flag_names = {"age": "age_flag", "timestamp_first_active": "first_active_flag"}
    users = Inputs(spark, folder).all_users(["id", *flag_names])
    binarizers = {
        origin: MeanBinarizer.fit(filter_by_origin(users, origin), list(flag_names))
        for origin in ("train", "test")
    }

    def binarize_split(origin: str) -> DataFrame:
        split_flags = [
            binarizers[origin].flag(name).alias(flag)
            for name, flag in flag_names.items()
        ]
        fitted_flags = [
            binarizers["train"].flag(name).alias(f"fitted_{flag}")
            for name, flag in flag_names.items()
        ]
        return filter_by_origin(users, origin).select("id", *split_flags, *fitted_flags)

    return union_with_origin(train=binarize_split("train"), test=binarize_split("test"))


def binarize_date_column(users: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """Return ``id``, the date as ``<prefix>_epoch``, and ``<prefix>_flag`` (1 on or after the table's mean date)."""
    epoch_col = f"{prefix}_epoch"
    epoch_df = users.select("id", epoch_seconds(F.col(date_col)).alias(epoch_col))
    return epoch_df.withColumn(
        f"{prefix}_flag", MeanBinarizer.fit(epoch_df, [epoch_col]).flag(epoch_col)
    )


def binarize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's account creation date in epoch seconds and whether it is on or after its split's mean."""
    date_col = "date_account_created"
    users = Inputs(spark, folder).all_users(["id", date_col])
    return union_with_origin(
        **{
            origin: binarize_date_column(
                filter_by_origin(users, origin), date_col, "created"
            )
            for origin in ("train", "test")
        }
    )


def one_hot_joint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's active one-hot indicators, using a vocabulary fitted on both training and test users."""
    inputs = Inputs(spark, folder)
    devices = (
        read_user_log(inputs, ["device_type"])
        .distinct()
        .groupBy("id")
        .agg(most_used_device())
    )
    raw = inputs.all_users(
        [
            "id",
            "date_account_created",
            "timestamp_first_active",
            *USER_CATEGORICAL_COLUMNS,
        ]
    )
    users = checkpoint(
        with_calendar_features(raw)
        .join(devices, "id", "left")
        .select(ORIGIN, "id", *JOINT_CATEGORIES)
    )
    vocabulary = OneHotEncoder.fit(
        users, JOINT_CATEGORIES
    ).vocabulary.entries.selectExpr(
        "column_no",
        "value",
        "column_name || '_' || value AS indicator",
        "code AS indicator_no",
    )
    unpivoted = unpivot_columns(users, JOINT_CATEGORIES, [ORIGIN, "id"])
    return (
        Lookup.of(vocabulary)
        .attach_to(unpivoted, ["column_no", "value"], "inner")
        .drop("column_no", "value")
    )


def one_hot_fitted_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each user as a sparse vector, using a vocabulary fitted on the training users only."""
    users = Inputs(spark, folder).all_users(["id", *USER_STRING_COLUMNS, LABEL])
    encoder = OneHotEncoder.fit(filter_by_origin(users, "train"), USER_STRING_COLUMNS)
    width = F.lit(encoder.width).alias("width")
    label = F.col(LABEL).alias("label")
    return encoder.transform(users).select(ORIGIN, "id", width, "ones", label)


def build_aligned_one_hot_tables(
    users: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, DataFrame], dict[tuple[str, str], str]]:
    """One-hot encode the training and test users separately, then align their indicator columns.

    Returns the tables keyed by origin, and a mapping from ``(column, value)`` to column name, in column order.
    """
    names = OneHotEncoder.fit(users, columns).column_names()
    splits = {origin: filter_by_origin(users, origin) for origin in ("train", "test")}
    aligned = align_columns(
        *(
            OneHotEncoder.fit(df, columns).to_columns(df, names)
            for df in splits.values()
        )
    )
    return {
        origin: table.selectExpr("id", *names.values())
        for origin, table in zip(splits, aligned)
    }, names


def run_align_encoded_columns(inputs: Inputs, output: str) -> DataFrame:
    """Write ``train`` and ``test`` with aligned indicator columns, and a ``report`` of the columns added to each."""
    tables, names = build_aligned_one_hot_tables(
        inputs.all_users(["id", *USER_STRING_COLUMNS]), USER_STRING_COLUMNS
    )
    report = create_local_dataframe(
        inputs.spark,
        [
            ("_".join(indicator), name, index)
            for index, (indicator, name) in enumerate(names.items())
        ],
        "indicator string, column_name string, indicator_no int",
    )
    for origin, table in tables.items():
        stats = compute_column_stats(
            write_table(table, files.join(output, origin)), list(names.values())
        )
        stats = stats.selectExpr(
            "column_no - 1 AS indicator_no", f"bigint(total) AS {origin}_ones"
        )
        report = report.join(stats, "indicator_no", "left").na.fill(0)
    added_to = (
        F.when(F.col("train_ones") == 0, "train")
        .when(F.col("test_ones") == 0, "test")
        .otherwise("none")
    )
    columns = [
        "indicator",
        "indicator_no",
        "train_ones",
        "test_ones",
        added_to.alias("added_to"),
        "column_name",
    ]
    return write_table(report.select(*columns), files.join(output, "report"))


def align_encoded_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report each indicator's count in the separately encoded user tables and which table, if any, was missing it."""
    output = new_scratch_path(spark, "align_encoded_columns")
    return run_align_encoded_columns(Inputs(spark, folder), output).drop("column_name")


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training user's destination as the class index used by the models, along with its decoded value."""
    users = Inputs(spark, folder).read("train_users", ["id", LABEL])
    vocabulary = sorted_vocabulary(users, [LABEL])
    encoded = vocabulary.encode(users, {LABEL: "label_code"})
    return vocabulary.decode(encoded, "label_code", "decoded").select(
        "id", "label_code", "decoded"
    )


def build_user_vocabulary(users: DataFrame) -> Vocabulary:
    """Build the shared vocabulary of the unioned, imputed users: fit on training users, then extend with test users."""
    empty = empty_dictionary(users.sparkSession)
    train_vocab = extend_dictionary(
        empty,
        filter_by_origin(users, "train"),
        [*USER_STRING_COLUMNS, LABEL],
        [ROW_NO],
        "train",
    )
    return extend_dictionary(
        train_vocab,
        filter_by_origin(users, "test"),
        USER_STRING_COLUMNS,
        [ROW_NO],
        "test",
    )


def shared_dictionary_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each string in the user tables with its code and first occurrence. Test users only append new codes."""
    users = Inputs(spark, folder).all_users([ROW_NO, *USER_STRING_COLUMNS, LABEL])
    return build_user_vocabulary(fill_unknowns(users)).entries
