"""Read and write CSV files with a header, or read them as numbered raw lines."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.basics import column
from landfall.functions.csv_fields import NULL_TOKENS, null_if_token, parse_strictly
from landfall.operators.columns import require_columns
from landfall.operators.ordering import number_presorted_rows
from landfall.sources import files

# Candidate types for schema inference, narrowest first. The fallback is string.
INFERRED_TYPES = (LongType(), DoubleType(), DateType())


def all_parse_as(string_col: Column, data_type: DataType) -> Column:
    """Return an aggregate that is true if there are non-null values and all of them parse as ``data_type``."""
    return F.count(parse_strictly(string_col, data_type)) == F.greatest(
        F.count(string_col), F.lit(1)
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column, in a single pass over all rows."""
    type_checks_df = df.agg(
        *(
            F.array(
                *(all_parse_as(column(name), data_type) for data_type in INFERRED_TYPES)
            )
            for name in df.columns
        )
    )
    return StructType(
        [
            StructField(
                name,
                next(
                    (
                        data_type
                        for data_type, parses in zip(INFERRED_TYPES, type_checks)
                        if parses
                    ),
                    StringType(),
                ),
            )
            for name, type_checks in zip(df.columns, type_checks_df.first())
        ]
    )


def _file_split_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    skip_spaces: bool = False,
    multi_line: bool = False,
    order_column: str | None = None,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Read a CSV file or directory, matching columns by header name. Types are inferred if no schema is given.

    ``skip_spaces`` strips leading whitespace from each field. ``multi_line`` allows line breaks in quoted fields, but
    limits parallelism to one task per file. If ``order_column`` is not in the files, it is added as a 1-based row
    number ordered by file name and position in the file. A record with the wrong field count, or a value that cannot
    be cast to its declared type, fails the job; use ``landfall.sources.deliveries`` for files that may be malformed.
    """
    # Disable column pruning so that the parser can check each record's field count.
    raw_df = spark.read.options(mode="FAILFAST", columnPruning=False).csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        ignoreLeadingWhiteSpace=skip_spaces,
        multiLine=multi_line,
    )
    derive_order = order_column is not None and order_column not in raw_df.columns
    column_names = [
        name
        for name in (schema.names if schema else raw_df.columns)
        if not (derive_order and name == order_column)
    ]
    require_columns(raw_df, column_names, path)

    string_cols = {
        name: null_if_token(column(name), null_tokens).alias(name)
        for name in column_names
    }
    target_schema = schema or infer_schema(raw_df.select(*string_cols.values()))
    typed_cols = [
        string_col.cast(target_schema[name].dataType).alias(name)
        for name, string_col in string_cols.items()
    ]
    if not derive_order:
        return raw_df.select(*typed_cols)
    numbered_df = number_presorted_rows(
        raw_df.select(*typed_cols, *_file_split_columns()),
        ["_file", "_split"],
        order_column,
        start=1,
    ).frame
    return numbered_df.select(
        *map(column, dict.fromkeys([*target_schema.names, order_column]))
    )


def _relative_file_path(spark: SparkSession, path: str, file_uri: Column) -> Column:
    """Return the decoded path of ``file_uri`` relative to the deepest wildcard-free directory in ``path``."""
    base_path = re.match(r"[^*?\[{]*", path)[0]
    if base_path != path or files.is_file(spark, path):
        base_path = base_path[: base_path.rfind("/") + 1] or "."
    depth = urlsplit(files.to_uri(spark, base_path)).path.rstrip("/").count("/")
    relative_path = F.regexp_replace(
        file_uri, rf"^[^/]*:(?://[^/]*)?+/(?:[^/]+/){{{depth}}}", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name``, 1-based ``line_no`` and ``line_text``. Large files are read in splits.

    ``file_name`` is relative to the input directory, so same-named files in different subdirectories do not collide.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line_text"), *_file_split_columns()
    )
    numbered_df = number_presorted_rows(
        lines_df, ["_split"], "line_no", start=1, within=["_file"]
    ).frame
    return numbered_df.select(
        _relative_file_path(spark, path, F.col("_file")).alias("file_name"),
        "line_no",
        "line_text",
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header per partition, overwriting previous output and preserving whitespace."""
    files.create_overwrite_writer(df, path).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
