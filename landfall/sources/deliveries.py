"""Validation of delivered CSV files, represented as ``(file_name, line_no, line_text)`` rows.

Lines may be duplicated or arrive out of order. Line 1 is the file's header, and a record never spans multiple lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from landfall.functions.csv_fields import null_if_token, parse_strictly, split_fields
from landfall.runtime import stage, write_table
from landfall.schemas import LOG_SCHEMA, USER_SCHEMA
from landfall.sources import files
from landfall.sources.csv_files import INFERRED_TYPES, all_parse_as

LINE_KEY = ["file_name", "line_no"]

# Line validation statuses. The last three are rejection reasons.
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
WRONG_WIDTH = "wrong_width"
MISSING_VALUE = "missing_value"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class FileLayout:
    """A file's record schema, its required (non-null) fields, and whether to strip leading spaces from fields."""

    record: StructType
    required: tuple[str, ...] = ()
    skip_spaces: bool = False

    @property
    def header(self) -> str:
        return ",".join(self.record.names)


USER_FILES = FileLayout(USER_SCHEMA, required=("id",), skip_spaces=True)
SESSION_FILES = FileLayout(LOG_SCHEMA)


class LoadResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by file name and line number. On a stream, every key is kept in state indefinitely."""
    return lines.dropDuplicates(LINE_KEY)


def validate_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the typed fields, a validation ``status`` and, for missing or invalid values, the first ``faulty_field``."""
    # Wrap the split in a generator so that Spark does not re-evaluate it for each reference in a filter.
    fields = F.explode_outer(
        F.array(split_fields(F.col("line_text"), layout.skip_spaces))
    )
    string_cols = {
        name: null_if_token(F.get("_fields", index))
        for index, name in enumerate(layout.record.names)
    }
    typed_df = lines.withColumn("_fields", fields).withColumns(
        {
            field.name: parse_strictly(string_cols[field.name], field.dataType)
            for field in layout.record
        }
    )

    def find_first_matching_field(conditions: dict[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(condition, name) for name, condition in conditions.items()),
            F.lit(None).cast("string"),
        )

    non_string_fields = [
        field.name for field in layout.record if field.dataType != StringType()
    ]
    missing_field = find_first_matching_field(
        {name: string_cols[name].isNull() for name in layout.required}
    )
    invalid_field = find_first_matching_field(
        {
            name: string_cols[name].isNotNull() & F.col(name).isNull()
            for name in non_string_fields
        }
    )
    has_expected_field_count = F.size("_fields") == len(layout.record)
    status = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(~has_expected_field_count, WRONG_WIDTH)
        .when(missing_field.isNotNull(), MISSING_VALUE)
        .when(invalid_field.isNotNull(), BAD_VALUE)
        .otherwise(ACCEPTED)
    )
    validation_cols = {
        "status": status,
        "faulty_field": F.when(
            has_expected_field_count, F.coalesce(missing_field, invalid_field)
        ),
    }
    return typed_df.withColumns(validation_cols).drop("_fields")


def split_accepted_rejected(validated_df: DataFrame, layout: FileLayout) -> LoadResult:
    """Split validated lines into typed records and rejected lines with a reason. Each data line is in exactly one."""
    status = F.col("status")
    return LoadResult(
        validated_df.filter(status == ACCEPTED).select(*LINE_KEY, *layout.record.names),
        validated_df.filter(status.isin(WRONG_WIDTH, MISSING_VALUE, BAD_VALUE)).select(
            *LINE_KEY, "line_text", status.alias("reason"), "faulty_field"
        ),
    )


def load_files(lines: DataFrame, layout: FileLayout, output_dir: str) -> LoadResult:
    """Overwrite the ``accepted`` and ``quarantine`` tables under ``output_dir`` and return both.

    Lines are parsed once and staged in a scratch table that omits the raw text of accepted lines. Duplicates of a line
    get the same status, so each output table is deduplicated independently.
    """
    text_if_rejected = F.when(F.col("status") != ACCEPTED, F.col("line_text"))
    validated_df = validate_lines(lines, layout).withColumn(
        "line_text", text_if_rejected
    )
    accepted_df, rejected_df = map(
        distinct_lines, split_accepted_rejected(stage(validated_df), layout)
    )
    quarantine_df = write_table(rejected_df, files.join(output_dir, "quarantine"))
    return LoadResult(
        write_table(accepted_df, files.join(output_dir, "accepted")), quarantine_df
    )


def build_file_report(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Report each file's distinct ``lines``, ``redelivered`` duplicates, count per status and ``header_ok`` flag."""
    deduplicated_df = lines.groupBy(*LINE_KEY, "line_text").agg(
        F.count("*").alias("copies")
    )
    statuses = (HEADER, EMPTY, WRONG_WIDTH, MISSING_VALUE, BAD_VALUE, ACCEPTED)
    return (
        validate_lines(deduplicated_df, layout)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("copies") - 1).alias("redelivered"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            ),
            F.bool_or(
                (F.col("line_no") == 1) & (F.col("line_text") == layout.header)
            ).alias("header_ok"),
        )
    )


def infer_file_types(lines: DataFrame, skip_spaces: bool = False) -> DataFrame:
    """Infer the narrowest type and count ``present`` and ``missing`` values for each column of each file.

    Lines whose field count differs from the header's are ignored. Values are aggregated by field count before the
    join with the header, which avoids a row-level join on large files.
    """
    fields = split_fields(F.col("line_text"), skip_spaces)

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = distinct_lines(df).select("file_name", fields.alias("fields"))
        exploded_df = split_df.select(
            "file_name", F.size("fields").alias("width"), F.posexplode_outer("fields")
        )
        return exploded_df.toDF("file_name", "width", "place", "text")

    join_keys = ["file_name", "width", "place"]
    value = F.col("value")
    column_stats_df = (
        explode_fields(
            lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
        )
        .withColumn("value", null_if_token(F.col("text")))
        .groupBy(*join_keys)
        .agg(
            F.count(value).alias("present"),
            F.count_if(value.isNull()).alias("missing"),
            F.coalesce(
                F.when(F.count(value) == 0, "empty"),
                *(
                    F.when(all_parse_as(value, data_type), data_type.simpleString())
                    for data_type in INFERRED_TYPES
                ),
                F.lit("string"),
            ).alias("inferred_type"),
        )
    )
    return (
        explode_fields(lines.filter(F.col("line_no") == 1))
        .join(column_stats_df, join_keys, "left")
        .na.fill({"present": 0, "missing": 0, "inferred_type": "empty"})
        .selectExpr(
            "file_name",
            "place + 1 AS field_no",
            "text AS column_name",
            "present",
            "missing",
            "inferred_type",
        )
    )
