"""Split CSV lines into fields and parse them into typed values.

Spark's ``from_csv`` does not report a line's field count, and its casts accept text such as ``1e3`` or
``2014-1-5``. Validation needs exact counts and strict parsing, so this module uses string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from landfall.functions.dates import parse_date

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "NaN", "NULL")

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.endswith('"') & (field != '"'), unquoted
    ).otherwise(field)


def split_fields(line: Column, skip_spaces: bool = False) -> Column:
    """Split a CSV line into an array of unquoted fields. ``skip_spaces`` strips leading spaces from each field."""
    padding = " *+" if skip_spaces else ""
    pattern = f"{padding}({_QUOTED_FIELD}|[^,]*+),"
    with_quotes = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(pattern)), _unquote
    )
    without_quotes = F.split(F.ltrim(line) if skip_spaces else line, f",{padding}")
    return F.when(line.contains('"'), with_quotes).otherwise(without_quotes)


def null_if_token(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    return F.when(~text.isin(*tokens), text)


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse a plain integer, plain decimal or ISO date that fits ``data_type``, else null. Strings pass through."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL), text.try_cast(data_type))
    raise TypeError(f"A CSV field cannot hold {data_type.simpleString()}")
