"""Batch and streaming aggregates over the seconds between a user's actions, keyed by output column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gap thresholds in seconds. All three comparisons are strict, and a long gap also counts as a day gap.
DAY_GAP_SECONDS = 86_400
LONG_GAP_SECONDS = 300_000
SHORT_GAP_SECONDS = 3_600


def alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    """Alias each aggregate with its key, for use as arguments to ``agg``."""
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def total(secs: Column) -> Column:
    """Return the sum, or 0 if all values are null."""
    return F.coalesce(F.sum(secs), F.lit(0.0))


def basic_statistics(secs: Column) -> dict[str, Column]:
    return {
        "secs_elapsed_sum": total(secs),
        "secs_elapsed_mean": F.avg(secs),
        "secs_elapsed_min": F.min(secs),
        "secs_elapsed_max": F.max(secs),
    }


def dispersion(secs: Column, sample: bool = True) -> dict[str, Column]:
    """Return the sample (or, if not ``sample``, population) standard deviation and variance; exactly 0 if constant."""
    raw_variance = F.var_samp(secs) if sample else F.var_pop(secs)
    variance = F.when(
        raw_variance.isNotNull() & (F.min(secs) == F.max(secs)), 0.0
    ).otherwise(raw_variance)
    return {"secs_elapsed_std": F.sqrt(variance), "secs_elapsed_var": variance}


def pause_counts(secs: Column) -> dict[str, Column]:
    return {
        "day_pauses": F.count_if(secs > DAY_GAP_SECONDS),
        "long_pauses": F.count_if(secs > LONG_GAP_SECONDS),
        "short_pauses": F.count_if(secs < SHORT_GAP_SECONDS),
    }


def session_length(secs: Column) -> dict[str, Column]:
    """Count the rows whose duration is non-zero or null."""
    return {"session_length": F.count_if(~secs.eqNullSafe(0.0))}


def duration_aggregates(secs: Column) -> dict[str, Column]:
    """Return the duration statistics that need only constant state per user, i.e. all except the median."""
    return (
        basic_statistics(secs)
        | dispersion(secs)
        | pause_counts(secs)
        | session_length(secs)
    )
