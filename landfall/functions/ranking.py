"""Convert class scores to probabilities and ranked labels. Scores are arrays aligned with a list of labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.basics import typed_literal


def label_array(labels: Sequence[str]) -> Column:
    return typed_literal(list(labels), "array<string>")


def label_code(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``labels``, or -1 if it is not found."""
    return (F.array_position(label_array(labels), label) - 1).cast("int")


def label_name(code: Column, labels: Sequence[str]) -> Column:
    """Return the label for ``code``, or null if it is out of range. Inverse of ``label_code``."""
    return F.get(label_array(labels), code)


def counts_by_label(label: Column, count: Column, labels: Sequence[str]) -> Column:
    """Aggregate a group's rows, at most one per label, into an array of counts with 0 for absent labels."""
    counts = F.map_from_entries(F.collect_list(F.struct(label, count)))
    return F.transform(
        label_array(labels),
        lambda name: F.coalesce(F.try_element_at(counts, name), F.lit(0)),
    )


def top_k_labels(scores: Column, labels: Sequence[str], k: int) -> Column:
    """Return the top ``k`` ``(score, label)`` structs, ordered by score descending, then label descending."""
    pairs = F.arrays_zip(scores.alias("score"), label_array(labels).alias("label"))
    return F.slice(F.sort_array(pairs, asc=False), 1, k)


def top_label(scores: Column, labels: Sequence[str]) -> Column:
    return F.get(top_k_labels(scores, labels, 1), 0)["label"]


def score_of(label: Column, scores: Column, labels: Sequence[str]) -> Column:
    """Return the score for ``label``, or 0 if it is not in ``labels``."""
    return F.coalesce(F.get(scores, label_code(label, labels)), F.lit(0.0))


def rank_of(label: Column, scores: Column, labels: Sequence[str]) -> Column:
    """Return the one-based rank of ``label``, or null if it is not in ``labels``."""
    return F.nullif(
        F.array_position(top_k_labels(scores, labels, len(labels))["label"], label),
        F.lit(0),
    )
