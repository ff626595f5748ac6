"""Date and timestamp parsing, and calendar features. Everything is in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_numeric_timestamp(number: Column, unit: str = "digits") -> Column:
    """Parse a numeric column as a timestamp.

    With ``unit="digits"`` the value must be a valid 14-digit yyyyMMddHHmmss timestamp, otherwise the result is null.
    With ``unit="ns"`` the value is nanoseconds since the Unix epoch.
    """
    if unit == "ns":
        return F.timestamp_micros(F.call_function("div", number, F.lit(1000)))
    if unit != "digits":
        raise ValueError(f"unit must be 'digits' or 'ns', not {unit!r}")
    year = (number / 10**10).cast("int")
    month, day, hour, minute, second = (
        (number % 10 ** (exp + 2) / 10**exp).cast("int") for exp in (8, 6, 4, 2, 0)
    )
    timestamp = F.try_make_timestamp(
        year, month, day, hour, minute, second, F.lit("UTC")
    )
    # Spark would roll second 60 over into the next minute.
    return F.when(number.between(10**13, 10**14 - 1) & (second < 60), timestamp)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_seconds(day: Column) -> Column:
    """Return the Unix time in seconds at the start of ``day``."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def weekday_code(day: Column) -> Column:
    """Return the weekday as a categorical string, from '0' (Sunday) to '6' (Saturday)."""
    return (F.dayofweek(day) - 1).cast("string")


def calendar_parts(day: Column, suffix: str) -> dict[str, Column]:
    """Return day-of-month, month and year columns, keyed by names ending in ``suffix``."""
    return {
        f"day_{suffix}": F.dayofmonth(day),
        f"month_{suffix}": F.month(day),
        f"year_{suffix}": F.year(day),
    }


def day_lag(day: Column, timestamp: Column) -> Column:
    """Return the days from ``timestamp`` to the start of ``day``, rounded down (-1 if it is later that same day)."""
    is_past_midnight = F.unix_micros(timestamp) % (SECONDS_PER_DAY * 10**6) != 0
    return F.datediff(day, utc_date(timestamp)) - is_past_midnight.cast("int")
