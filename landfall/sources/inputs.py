"""Locate and read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.cleaning import nans_to_null
from landfall.operators.columns import require_columns, union_with_origin
from landfall.runtime import stage
from landfall.schemas import FILE_LINES_SCHEMA, ROW_NO, TABLE_SCHEMAS
from landfall.sources import files
from landfall.sources.csv_files import read_csv, read_lines

FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class Inputs:
    """Input tables, each a file or directory at ``<folder>/<table>.<format>`` unless overridden in ``paths``.

    ``multi_line`` allows line breaks in quoted CSV fields, but limits parallelism to one task per file.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = False

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )

    def path(self, table: str) -> str:
        """Return the table's path. Raises ``FileNotFoundError`` if it does not exist."""
        path = self.paths.get(table) or files.join(
            self.folder, f"{table}.{self.format}"
        )
        if not files.glob_exists(self.spark, path):
            raise FileNotFoundError(f"There is no table {table} at {path}")
        return path

    def read(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        skip_spaces: bool = False,
    ) -> DataFrame:
        """Read the requested columns (all by default), casting to their declared types and replacing NaN with null.

        Raises ``MissingColumnsError`` if a column is missing. CSV files are parsed once and staged in a scratch table,
        since jobs make several passes over a few columns. For CSV input, a missing ``row_no`` is derived from the
        record order, and ``skip_spaces`` strips leading whitespace from each field.
        """
        declared_schema = TABLE_SCHEMAS[table]
        path = self.path(table)
        schema = StructType(
            [declared_schema[name] for name in columns or declared_schema.names]
        )
        if self.format == "parquet":
            raw_df = self.spark.read.parquet(path)
            require_columns(raw_df, schema.names, path)
            df = raw_df.selectExpr(
                *(
                    f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                    for f in schema
                )
            )
        elif declared_schema == FILE_LINES_SCHEMA:
            df = read_lines(self.spark, path).select(*schema.names)
        else:
            order_column = ROW_NO if ROW_NO in schema.names else None
            csv_options = {"skip_spaces": skip_spaces, "multi_line": self.multi_line}
            df = stage(
                read_csv(
                    self.spark, path, schema, order_column=order_column, **csv_options
                )
            )
        return nans_to_null(df)

    def all_users(self, columns: Sequence[str]) -> DataFrame:
        """Union the training and test users, tagged with an ``origin`` column. Test users have a null label."""
        test_columns = [
            name for name in columns if name in TABLE_SCHEMAS["test_users"].names
        ]
        return union_with_origin(
            train=self.read("train_users", columns),
            test=self.read("test_users", test_columns),
        )

    def fingerprint(self, *tables: str) -> str:
        """Return a metadata-only fingerprint that changes when these tables' files are added, removed or rewritten."""
        files_df = self.spark.read.load(
            list(map(self.path, tables)), format="binaryFile", recursiveFileLookup=True
        )
        file_count, digest = files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{file_count}-{(digest or 0) % 2**64:016x}"
