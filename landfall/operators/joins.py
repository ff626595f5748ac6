"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from landfall.functions.basics import column
from landfall.operators.columns import columns_of_type
from landfall.runtime import Measured, create_local_dataframe, measure

# A table is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 * 2**20

# A key with more rows than this is considered hot and is salted.
HOT_KEY_ROWS = 20_000


def _max_salt_buckets(df: DataFrame) -> int:
    """Return the maximum number of salt buckets per key.

    A few buckets per shuffle partition even out the hash distribution; more would only add replication.
    """
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _can_broadcast(table: Measured) -> bool:
    return table.rows <= BROADCAST_ROWS and table.bytes <= BROADCAST_BYTES


@dataclass(frozen=True)
class HotKeys:
    """The non-null keys with too many rows for one task, each with its number of salt buckets (``_pieces``)."""

    keys: list[str]
    lookup: Lookup

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        return cls.among(
            df.select(*keys).na.drop().groupBy(*keys).agg(F.count("*").alias("_rows")),
            keys,
            "_rows",
        )

    @classmethod
    def among(cls, counts_df: DataFrame, keys: Sequence[str], rows: str) -> HotKeys:
        """Find hot keys from precomputed row counts per key, stored in the column named by ``rows``."""
        num_buckets = F.least(
            F.ceil(4 * F.col(rows) / HOT_KEY_ROWS), F.lit(_max_salt_buckets(counts_df))
        ).cast("int")
        hot_df = counts_df.filter(F.col(rows) > HOT_KEY_ROWS).select(
            *keys, num_buckets.alias("_pieces")
        )
        return cls(list(keys), Lookup.of(hot_df))

    def is_empty(self) -> bool:
        return self.lookup.local is not None and self.lookup.local.num_rows == 0

    def mark(self, rows: DataFrame, spread: Column) -> DataFrame:
        """Add ``_pieces``, which is null unless the key is hot. ``spread`` is a hash that varies among a key's rows.

        If the hot keys are too many to broadcast, each is replicated to a fixed number of tasks. The replication
        factor is at most a quarter of any hot key's row count.
        """
        if self.lookup.local is not None:
            return rows.join(self.lookup.hinted(), self.keys, "left")
        num_copies = max(1, min(HOT_KEY_ROWS // 4, _max_salt_buckets(rows)))
        replicated_df = self.lookup.frame.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )
        salted_df = rows.withColumn(
            "_copy", F.pmod(spread, F.lit(num_copies)).cast("int")
        )
        return salted_df.join(replicated_df, [*self.keys, "_copy"], "left").drop(
            "_copy"
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_cols: Sequence[str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key. ``how`` is inner, left or right.

    Rows with a hot key are salted by a hash of ``salt_cols`` (by default all atomic columns), and the matching rows of
    ``lookup_df`` are replicated to each salt bucket. Hashing keeps the salt deterministic across task retries. Hot
    keys are computed from ``df`` unless ``hot`` is provided.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"how must be 'inner', 'left' or 'right', not {how!r}")
    keys = list(keys)
    hot = hot or HotKeys.of(df, keys)
    if hot.is_empty():
        return df.join(lookup_df, keys, how)
    buckets = F.coalesce("_pieces", F.lit(1))
    row_hash = F.xxhash64(*map(column, salt_cols or columns_of_type(df, AtomicType)))
    salted = hot.mark(df, row_hash).withColumns(
        {"_salt": F.pmod(row_hash, buckets).cast("int"), "_met": F.lit(True)}
    )
    marked = lookup_df.join(hot.lookup.hinted(), keys, "left")
    replicated = marked.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), buckets - 1))
    )
    joined = salted.drop("_pieces").join(replicated, [*keys, "_salt"], how)
    if how == "right":
        # A hot key always has matches on the left, so a replica in an empty salt bucket is not a true unmatched row.
        joined = joined.filter(F.col("_met") | F.col("_pieces").isNull())
    return joined.drop("_salt", "_met", "_pieces")


def broadcast_or_salted_join(
    df: DataFrame, lookup: Measured, keys: Sequence[str]
) -> DataFrame:
    """Inner join to ``lookup``, keeping it as a DataFrame. Use a broadcast join if it is small, else a salted join."""
    if _can_broadcast(lookup):
        return df.join(F.broadcast(lookup.frame), list(keys))
    return salted_join(df, lookup.frame, keys)


def full_outer_join_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames that each have one row per ``key``."""
    return reduce(lambda left, right: left.join(right, key, "full"), dfs)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose measured size determines a safe join strategy."""

    frame: DataFrame
    local: pa.Table | None

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` in driver memory if it is within the broadcast limits, else in shared storage."""
        measured = measure(df)
        if not _can_broadcast(measured):
            return cls(measured.frame, None)
        arrow_table = measured.frame.toArrow()
        return cls(
            create_local_dataframe(df.sparkSession, arrow_table, df.schema), arrow_table
        )

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small. Use when the other join side has no hot keys."""
        return self.frame if self.local is None else F.broadcast(self.frame)

    def renamed(self, *names: str) -> Lookup:
        """Return a copy with its columns renamed to ``names``."""
        return Lookup(
            self.frame.toDF(*names),
            None if self.local is None else self.local.rename_columns(list(names)),
        )

    def count(self) -> int:
        return self.frame.count() if self.local is None else self.local.num_rows

    def attach_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        counted_on: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table, using a broadcast join if the table is small, else a salted join."""
        if self.local is None:
            hot = HotKeys.of(rows if counted_on is None else counted_on, keys)
            return salted_join(rows, self.frame, keys, how, hot=hot)
        return rows.join(self.hinted(), list(keys), how)
