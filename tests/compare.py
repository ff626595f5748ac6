"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from __future__ import annotations

import csv
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.schemas import TABLE_SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by exact-valued columns first, so floating-point error does not affect the order."""
    is_inexact = [
        pa.types.is_floating(field.type) or pa.types.is_list(field.type)
        for field in table.schema
    ]
    column_order = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)
    rows = zip(
        *(
            values.cast(_normalize_type(values.type)).to_pylist()
            for values in table.columns
        )
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    if (
        isinstance(actual, Sequence)
        and isinstance(expected, Sequence)
        and not isinstance(actual, str)
    ):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns {columns[0]} should be {columns[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} should be {expected_row}"


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def read_submission_records(folder: Path) -> list[list[str]]:
    """Read a submission's part files in filename order using the standard library CSV reader."""
    records = []
    for part_path in sorted(folder.glob("part-*")):
        with part_path.open(newline="") as csv_file:
            header, *part_records = csv.reader(csv_file)
        assert header == ["id", "country"]
        records += part_records
    return records
