"""Conversions between sparse cells and wide tables with data-dependent columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import dense_array
from landfall.operators.columns import sanitize_column_names
from landfall.runtime import collect_bounded, create_local_dataframe


class Pivot(NamedTuple):
    table: DataFrame
    catalogue: DataFrame


def pivot_cells(
    sparse_df: DataFrame, key: str, headers_df: DataFrame, suffixes: Mapping[str, str]
) -> Pivot:
    """Pivot the sparse arrays ``codes`` and ``values`` (one row per key) into columns. Missing cells are null.

    Each ``(feature, category)`` in ``headers_df`` becomes a column, ordered by its zero-based ``code``. Categories may
    be arbitrary strings, so the catalogue maps them to ``column_no`` and a sanitized ``column_name``.
    No shuffle is needed, and missing cells are materialized only in the final projection.
    """
    header_rows = collect_bounded(
        headers_df.select("code", "feature", "category"), "names of the columns"
    )
    headers = [(feature, category) for _, feature, category in sorted(header_rows)]
    names = sanitize_column_names(
        (feature, category, suffixes[feature]) for feature, category in headers
    )
    catalogue_df = create_local_dataframe(
        sparse_df.sparkSession,
        [
            (*header, column_no, name)
            for column_no, (header, name) in enumerate(zip(headers, names), start=1)
        ],
        "feature string, category string, column_no int, column_name string",
    )
    cells_df = sparse_df.select(
        key, F.map_from_arrays("codes", "values").alias("cells")
    )
    cells_df = cells_df.withColumn("cells", dense_array(F.col("cells"), len(names)))
    return Pivot(
        cells_df.selectExpr(
            key, *(f"cells[{i}] AS {name}" for i, name in enumerate(names))
        ),
        catalogue_df,
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count (``cells``), sum (``total``) and maximum (``largest``).

    ``column_no`` is the column's one-based position in ``columns``.
    """
    values_df = df.selectExpr(
        f"posexplode(CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>)) AS (place, value)"
    )
    return (
        values_df.filter(F.col("value").isNotNull())
        .groupBy((F.col("place") + 1).alias("column_no"))
        .agg(
            F.count("*").alias("cells"),
            F.sum("value").alias("total"),
            F.max("value").alias("largest"),
        )
    )
