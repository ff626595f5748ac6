"""Select, rename and align columns. Unlike Spark's built-in methods, these raise an error for missing columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from landfall.functions.basics import column, quoted

ORIGIN = "origin"
_MAX_NAME_PART_LENGTH = 48


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    present = df.columns
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(present)}"
        )


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by case-sensitive name, keeping the first occurrence."""
    names = df.columns
    positional_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    return positional_df.selectExpr(
        *(f"_{names.index(name)} AS {quoted(name)}" for name in dict.fromkeys(names))
    )


def select_features_label(
    df: DataFrame, key_col: str, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Select the key, label and feature columns, in that order. A missing label column is added as null."""
    require_columns(df, [key_col, *features])
    label = (
        column(label_col)
        if label_col in df.columns
        else F.lit(None).cast("string").alias(label_col)
    )
    return df.select(column(key_col), label, *map(column, features))


def align_columns(
    left_df: DataFrame, right_df: DataFrame, fill_value: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Align two DataFrames to the same columns and column order, filling missing columns with ``fill_value``."""
    dtypes = dict(left_df.dtypes) | dict(right_df.dtypes)

    def add_missing_columns(df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"CAST({fill_value:d} AS {dtype}) AS {quoted(name)}"
            for name, dtype in dtypes.items()
        }
        return df.selectExpr(
            *(fill_exprs | {name: quoted(name) for name in df.columns}).values()
        )

    return add_missing_columns(left_df), add_missing_columns(right_df)


def union_with_origin(**dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``origin`` holds the keyword name of each row's source."""
    tagged_dfs = [
        df.select(F.lit(origin).alias(ORIGIN), "*") for origin, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_by_origin(union_df: DataFrame, origin: str) -> DataFrame:
    """Return the rows from one input of ``union_with_origin``, without the ``origin`` column."""
    return union_df.filter(F.col(ORIGIN) == origin).drop(ORIGIN)


def sanitize_column_names(name_parts: Iterable[Sequence[str]]) -> list[str]:
    """Join each sequence of parts into a case-insensitively unique name of ASCII letters, digits and underscores."""
    names, seen = [], set()
    for position, parts in enumerate(name_parts, start=1):
        name = "_".join(
            re.sub(r"[^A-Za-z0-9]+", "_", part)[:_MAX_NAME_PART_LENGTH]
            for part in parts
        )
        while name.lower() in seen:
            name = f"{name}_{position}"
        seen.add(name.lower())
        names.append(name)
    return names
