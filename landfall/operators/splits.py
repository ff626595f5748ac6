"""Deterministic train/test splits and cross-validation folds, independent of storage layout and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.ordering import number_rows
from landfall.operators.quantiles import order_statistics
from landfall.runtime import checkpoint


def _check_share(share: float) -> None:
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")


def with_ordered_side(
    df: DataFrame, order_by: Sequence[str], train_share: float = 0.5
) -> DataFrame:
    """Add ``row_index`` and ``side``: 'train' for the first floor(n * train_share) rows and 'test' for the rest."""
    _check_share(train_share)
    numbered_df, num_rows = number_rows(df, order_by)
    is_train = F.col("row_index") < math.floor(num_rows * train_share)
    return numbered_df.withColumn("side", F.when(is_train, "train").otherwise("test"))


def in_first_split(
    df: DataFrame,
    order_by: Sequence[str],
    share: float = 0.5,
    counts_df: DataFrame | None = None,
) -> Column:
    """Return a predicate matching the first floor(n * share) rows by the unique numeric key ``order_by``.

    The cutoff key is found from histograms, so no rows are sorted or shuffled. The predicate compares against that
    key and can therefore be pushed down to the scan. If ``counts_df`` provides the ``rows`` per value of the leading
    key, the only scan needed is the one for the rows at the cutoff.
    """
    _check_share(share)
    return _before_position(df, order_by, F.floor(F.col("total") * share), counts_df)


def _before_position(
    df: DataFrame,
    order_by: Sequence[str],
    position: Column,
    counts_df: DataFrame | None,
) -> Column:
    leading_col, *remaining_cols = order_by
    keys_df, weight_col = (df, None) if counts_df is None else (counts_df, "rows")
    cutoff_rows = order_statistics(
        keys_df, [], leading_col, F.array(position), weight_col
    ).collect()
    if not cutoff_rows:
        return F.lit(True)
    (cutoff,) = cutoff_rows
    is_before = F.col(leading_col) < cutoff.value
    is_tied = F.col(leading_col) == cutoff.value
    if not remaining_cols:
        return is_before
    ties = checkpoint(df.filter(is_tied).select(*remaining_cols))
    return is_before | (
        is_tied
        & _before_position(
            ties, remaining_cols, F.lit(cutoff.position - cutoff.before), None
        )
    )


def ordered_split(
    df: DataFrame, order_by: Sequence[str], share: float = 0.5
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the first floor(n * share) rows and the rest."""
    is_first_split = in_first_split(df, order_by, share)
    return df.filter(is_first_split), df.filter(~is_first_split)


def random_side(key: Column, test_share: float = 0.25, seed: int = 0) -> Column:
    """Return 'test' with probability ``test_share``, else 'train', based only on a hash of the key and seed.

    Any table that has the key can compute the same split assignment without a join.
    """
    _check_share(test_share)
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), key), 11) / 2.0**53
    )
    return F.when(uniform_hash < test_share, "test").otherwise("train")


def with_stratified_folds(
    df: DataFrame, label_col: str, order_by: Sequence[str], num_folds: int
) -> DataFrame:
    """Add ``fold``, assigned round-robin within each label so that every fold has the same class distribution."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    numbered_df = number_rows(df, order_by, "fold", within=[label_col]).frame
    return numbered_df.withColumn("fold", F.pmod("fold", F.lit(num_folds)).cast("int"))
