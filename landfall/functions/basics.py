"""Column references and literals."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a typed array or map literal, passed to the JVM in a single call regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def dense_array(sparse: Column, size: int) -> Column:
    """Convert a map of zero-based indices to doubles into a dense array in one pass, filling gaps with null."""
    null_value = F.lit(None).cast("double")
    indices = F.sort_array(F.array_prepend(F.map_keys(sparse), -1))
    segments = F.zip_with(
        F.sort_array(F.map_entries(sparse)),
        F.slice(indices, 1, F.size(sparse)),
        lambda entry, prev_idx: F.array_append(
            F.array_repeat(null_value, entry["key"] - prev_idx - 1), entry["value"]
        ),
    )
    return F.concat(
        F.flatten(segments), F.array_repeat(null_value, size - 1 - F.array_max(indices))
    )


def sparse_map(values: Column) -> Column:
    """Convert an array to an index-to-value map, skipping null and NaN elements."""
    entries = F.transform(
        values,
        lambda value, idx: F.struct(
            idx.alias("key"), value.cast("double").alias("value")
        ),
    )
    return F.map_from_entries(
        F.filter(
            entries, lambda entry: entry["value"].isNotNull() & ~F.isnan(entry["value"])
        )
    )
