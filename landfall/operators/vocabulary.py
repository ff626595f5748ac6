"""Build and apply vocabularies, the lookup tables that map categorical values to codes.

A vocabulary is a DataFrame, so it may be of any size. Its size is measured once and determines how it is applied: as
an inline map literal, a broadcast join or a salted shuffle join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StringType

from landfall.functions.basics import column, typed_literal, quoted
from landfall.operators.columns import columns_of_type
from landfall.operators.joins import Lookup
from landfall.operators.ordering import number_rows
from landfall.runtime import create_local_dataframe

# Spark searches a map literal linearly, which is faster than a join only for small maps.
MAX_INLINE_ENTRIES = 64


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null cell: ``id_cols``, zero-based ``column_no`` and string ``value``."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    long_df = df.selectExpr(
        *map(quoted, id_cols), f"posexplode(array({cast_exprs})) AS (column_no, value)"
    )
    return long_df.filter(F.col("value").isNotNull())


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_no`` back to its column name. Grouping by the index first keeps the shuffle keys small."""
    return F.get(
        typed_literal(list(columns), "array<string>"), F.col("column_no")
    ).alias("column_name")


def _first_occurrences(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row count (``rows``) and the first ``order_by`` key per ``column_no`` and ``value``.

    A composite key is resolved one column per pass, because the minimum of a struct would make Spark sort every cell.
    """
    long_df, (leading_col, *remaining_cols) = (
        unpivot_columns(df, columns, order_by),
        order_by,
    )
    first_df = long_df.groupBy("column_no", "value").agg(
        F.count("*").alias("rows"), F.min(leading_col).alias(leading_col)
    )
    for name in remaining_cols:
        ties_df = Lookup.of(first_df).attach_to(
            long_df, first_df.drop("rows").columns, "inner"
        )
        first_df = ties_df.groupBy(*first_df.columns).agg(F.min(name).alias(name))
    return first_df


def assign_codes(
    entries_df: DataFrame,
    order_by: Sequence[str],
    start: int,
    within: Sequence[str] = (),
) -> Lookup:
    """Add a sequential ``code`` from ``start`` by the unique key ``order_by``, restarting for each ``within`` group."""
    lookup = Lookup.of(entries_df)
    if lookup.local is None:
        numbered_df = number_rows(lookup.frame, order_by, "code", start, within).frame
        return Lookup(numbered_df.withColumn("code", F.col("code").cast("int")), None)
    sorted_table = lookup.local.sort_by([(name, "ascending") for name in order_by])
    group_counts, codes = Counter(), []
    for entry in sorted_table.to_pylist():
        group = tuple(entry[name] for name in within)
        codes.append(start + group_counts[group])
        group_counts[group] += 1
    coded_table = sorted_table.append_column("code", pa.array(codes, pa.int32()))
    return Lookup(entries_df.sparkSession.createDataFrame(coded_table), coded_table)


@dataclass(frozen=True)
class Vocabulary:
    """Maps each string ``value`` to a ``payload``, by default its code.

    An entry applies to the column named in its ``column_name``, or to every column if the vocabulary is ``shared``.
    """

    lookup: Lookup
    payload: str = "code"
    shared: bool = False

    @property
    def entries(self) -> DataFrame:
        return self.lookup.frame

    def encode(
        self, df: DataFrame, columns: Sequence[str] | Mapping[str, str]
    ) -> DataFrame:
        """Replace each column's values with their payloads, or write them to the output columns given by a mapping.

        Nulls and out-of-vocabulary values map to null. No rows are dropped.
        """
        output_cols = (
            dict(columns)
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )
        joined_df, payloads = df, {}
        for i, (input_col, output_col) in enumerate(output_cols.items()):
            key_expr = column(input_col).cast("string")
            key = f"_value_{i}"
            payload_col = f"_payload_{i}"
            inline_map = self._inline_map(input_col)
            if inline_map is not None:
                payloads[output_col] = F.try_element_at(inline_map, key_expr)
                continue
            keys_df = df.select(key_expr.alias(key))
            lookup = self._join_table(input_col, keys_df, payload_col)
            joined_df = lookup.attach_to(
                joined_df.withColumn(key, key_expr), [key], counted_on=keys_df
            ).drop(key)
            payloads[output_col] = F.col(payload_col)
        projection = {name: column(name) for name in df.columns} | payloads
        return joined_df.select(
            *(expr.alias(name) for name, expr in projection.items())
        )

    def decode(self, df: DataFrame, code_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, the value for each code in ``code_col``. Codes must be unique across all columns."""
        return Lookup.of(
            self.entries.select("code", "value").toDF(code_col, output_col)
        ).attach_to(df, [code_col])

    def gather(
        self, df: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array of the non-null payloads for the row's values, in the order of ``columns``."""
        temp_cols = {input_col: f"_gathered_{i}" for i, input_col in enumerate(columns)}
        payloads = F.array_compact(F.array(*temp_cols.values()))
        return (
            self.encode(df, temp_cols)
            .withColumn(output_col, payloads)
            .drop(*temp_cols.values())
        )

    def _local_entries(self, input_col: str) -> pa.Table | None:
        local = self.lookup.local
        return (
            local
            if local is None or self.shared
            else local.filter(pc.equal(local["column_name"], input_col))
        )

    def _inline_map(self, input_col: str) -> Column | None:
        local = self._local_entries(input_col)
        if local is None or local.num_rows > MAX_INLINE_ENTRIES:
            return None
        payload_by_value = dict(
            zip(local["value"].to_pylist(), local[self.payload].to_pylist())
        )
        return typed_literal(
            payload_by_value,
            MapType(StringType(), self.entries.schema[self.payload].dataType),
        )

    def _join_table(
        self, input_col: str, keys_df: DataFrame, payload_col: str
    ) -> Lookup:
        (key,) = keys_df.columns
        entries_df = (
            self.entries
            if self.shared
            else self.entries.filter(F.col("column_name") == input_col)
        )
        lookup_df = entries_df.select("value", self.payload).toDF(key, payload_col)
        local = self._local_entries(input_col)
        if local is not None:
            return Lookup(
                lookup_df,
                local.select(["value", self.payload]).rename_columns(
                    [key, payload_col]
                ),
            )
        # Most columns use only a few entries of a large vocabulary, and those can be broadcast to avoid a shuffle.
        return Lookup.of(lookup_df.join(keys_df.distinct(), key, "semi"))


def sorted_vocabulary(
    df: DataFrame, columns: Sequence[str], start: int = 0
) -> Vocabulary:
    """Build a vocabulary with codes from ``start`` across all columns, ordered by column and then value.

    Numbers sort numerically and strings by code point. Entries also include ``rows``, the value's row count.
    """
    counts_df = (
        unpivot_columns(df, columns)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("rows"))
    )
    numeric_indices = [
        i for i, name in enumerate(columns) if name in columns_of_type(df, NumericType)
    ]
    numeric_value = F.when(
        F.col("column_no").isin(numeric_indices), F.col("value").try_cast("double")
    ).alias("size")
    entries_df = counts_df.select("*", column_name(columns), numeric_value)
    return Vocabulary(assign_codes(entries_df, ["column_no", "size", "value"], start))


def first_seen_vocabulary(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> Vocabulary:
    """Build a vocabulary with codes from 1 per column, in order of first occurrence by the unique key ``order_by``.

    Entries also include the key of the first occurrence and ``rows``, the value's row count.
    """
    entries_df = _first_occurrences(df, columns, order_by).select(
        "*", column_name(columns)
    )
    return Vocabulary(assign_codes(entries_df, order_by, 1, ["column_no"]))


def empty_dictionary(spark: SparkSession) -> Vocabulary:
    """Create an empty shared vocabulary."""
    return open_dictionary(
        create_local_dataframe(
            spark, [], "value string, code int, origin string, column_name string"
        )
    )


def open_dictionary(entries_df: DataFrame) -> Vocabulary:
    """Load a shared vocabulary from its stored entries."""
    return Vocabulary(Lookup.of(entries_df), shared=True)


def extend_dictionary(
    dictionary: Vocabulary,
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    origin: str,
) -> Vocabulary:
    """Append unseen values to a shared vocabulary, assigning the next codes by column and then first occurrence.

    Existing codes never change. New entries record ``origin`` and the column where they first occurred.
    """
    unseen_df = (
        _first_occurrences(df, columns, order_by)
        .groupBy("value")
        .agg(F.min(F.struct("column_no", *order_by)).alias("first"))
        .select("value", "first.*")
        .join(dictionary.entries, "value", "anti")
    )
    coded_df = assign_codes(
        unseen_df, ["column_no", *order_by], dictionary.lookup.count() + 1
    ).frame
    new_entries_df = coded_df.select(
        "value", "code", F.lit(origin).alias("origin"), column_name(columns)
    )
    return open_dictionary(dictionary.entries.unionByName(new_entries_df))
