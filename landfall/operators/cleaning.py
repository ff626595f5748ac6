"""Drop or fill missing values and "unknown" sentinels across all columns of a DataFrame."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AnsiIntervalType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    TimeType,
)

from landfall.functions.basics import column
from landfall.functions.dates import epoch_seconds
from landfall.functions.values import nan_to_null
from landfall.operators.columns import columns_of_type
from landfall.schemas import MISSING_STRING_PLACEHOLDER, UNKNOWN

# Placeholders used to fill missing values, by data type.
FILL_VALUES = {
    (StringType, BinaryType): MISSING_STRING_PLACEHOLDER,
    (DateType, TimestampNTZType): "1970-01-01",
    TimestampType: "1970-01-01T00:00:00Z",
    TimeType: "00:00:00",
    BooleanType: False,
    (NumericType, AnsiIntervalType): -1,
}


def nans_to_null(df: DataFrame) -> DataFrame:
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def drop_marked_rows(df: DataFrame, sentinel: str = UNKNOWN) -> DataFrame:
    """Drop rows where any string column equals ``sentinel``. Nulls do not count as a match."""
    conditions = [
        ~column(name).eqNullSafe(sentinel) for name in columns_of_type(df, StringType)
    ]
    return df.filter(reduce(operator.and_, conditions, F.lit(True)))


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null or NaN values."""
    not_null = [column(name).isNotNull() for name in df.columns]
    not_nan = [
        ~F.isnan(column(name)) for name in columns_of_type(df, DoubleType, FloatType)
    ]
    return reduce(operator.and_, not_null + not_nan)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_complete(df))


def replace_marker(
    df: DataFrame,
    sentinel: str = UNKNOWN,
    replacement: str = MISSING_STRING_PLACEHOLDER,
    keep: Collection[str] = (),
) -> DataFrame:
    """Replace string values equal to ``sentinel``, skipping the columns in ``keep``."""
    string_cols = {
        name: column(name)
        for name in columns_of_type(df, StringType)
        if name not in keep
    }
    replaced_cols = {
        name: F.when(col == sentinel, replacement).otherwise(col)
        for name, col in string_cols.items()
    }
    return df.withColumns(replaced_cols)


def fill_value(data_type: DataType) -> Column:
    """Return the type's fill value, or null for arrays, maps, structs and decimals with no integer digits."""
    value = next(
        (value for types, value in FILL_VALUES.items() if isinstance(data_type, types)),
        None,
    )
    return F.lit(value).try_cast(data_type)


def fill_by_type(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace nulls and NaN with the fill value for the column's type, skipping the columns in ``keep``."""
    float_cols = columns_of_type(df, DoubleType, FloatType)

    def fill_column(name: str) -> Column:
        value = nan_to_null(column(name)) if name in float_cols else column(name)
        return F.coalesce(value, fill_value(df.schema[name].dataType))

    return df.withColumns(
        {name: fill_column(name) for name in df.columns if name not in keep}
    )


def fill_unknowns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace "unknown" sentinels and missing values with one placeholder per type, to avoid dropping rows."""
    return fill_by_type(replace_marker(df, keep=keep), keep)


def dates_to_epoch(df: DataFrame) -> DataFrame:
    """Convert every date column to Unix epoch seconds, as a double."""
    date_cols = columns_of_type(df, DateType)
    return df.withColumns(
        {name: epoch_seconds(column(name)).cast("double") for name in date_cols}
    )
