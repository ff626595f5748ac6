"""Substring deduplication: remove long passages that already appear in an earlier document.

Recompression assigns each sliding window of words an anchor symbol shared by identical windows. Consecutive windows
with the same anchor form a *window range*. Only ranges are shuffled, about one per fifteen words. Three aggregations
then narrow down the duplicates:

1. Drop ranges whose anchor occurs in only one document, which eliminates most of a corpus.
2. Mark ranges that appear verbatim in an earlier document as duplicates. This handles any number of exact copies.
3. Compare distinct ranges that share an anchor, such as those at the ends of a shared passage, window by window.

Each step computes a minimum per key, with map-side aggregation, and joins it back with skewed keys split by adaptive
query execution. Passages are considered equal if their anchors and 64-bit content hashes match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sliced_udf,
    slice_batches,
    to_struct_array,
)
from landfall.llm.frames import settle, unique_column_name, with_struct_fields
from landfall.llm.recompression import NO_ANCHOR, window_anchors
from landfall.llm.words import PhraseHasher, Words

WINDOW_WORDS = 50

_WINDOW_RANGE_SCHEMA = (
    "doc_id long, version int, anchor long, name long, start int, windows int"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every span of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Spans are matched against the original input, not the deduplicated text. Words are removed with their trailing
    whitespace; all other bytes of ``text`` are preserved. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (zero-based word offsets, end exclusive). Returns exactly one row per input row.

    Null text stays null and has zero words. Rows with a null id are excluded from matching. Duplicates within one text
    or between rows that share an id are ignored. Texts may be of any length.
    """
    match_col = unique_column_name(docs, "found")
    spans = find_duplicate_spans(docs, window).select(
        F.struct("doc_id", "version", "spans").alias(match_col)
    )
    join_condition = (F.col("doc_id") == F.col(match_col)["doc_id"]) & (
        _text_version() == F.col(match_col)["version"]
    )
    result = sliced_udf(
        lambda: _remove_spans,
        _DEDUP_RESULT_SCHEMA,
        F.col("text").cast("string"),
        F.col(match_col)["spans"],
    )
    return with_struct_fields(docs.join(spans, join_condition, "left"), result).drop(
        match_col
    )


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return one row per text with duplicates: ``doc_id``, ``version`` and word ``spans``, which may overlap."""
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        _text_version().alias("version"),
        F.col("text").cast("string"),
    )
    ranges = settle(
        texts.mapInArrow(
            partial(_extract_window_ranges, window=window), _WINDOW_RANGE_SCHEMA
        )
    )
    candidates = settle(
        ranges.join(_find_shared_keys(ranges, "anchor"), "anchor", "semi")
    )

    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    range_matches = settle(
        candidates.join(
            _find_shared_keys(candidates, "anchor", "name"), ["anchor", "name"], "left"
        )
    )
    originals = range_matches.filter(~is_duplicate)
    unresolved = originals.join(
        _find_shared_keys(originals, "anchor"), "anchor", "semi"
    )

    to_expand = unresolved.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("anchor", "start", "windows")).alias("stretches")
    )
    windows = settle(
        texts.join(to_expand, ["doc_id", "version"]).mapInArrow(
            partial(_expand_windows, window=window), _WINDOW_RANGE_SCHEMA
        )
    )
    window_matches = windows.join(
        _find_shared_keys(windows, "anchor", "name"), ["anchor", "name"]
    )

    duplicates = range_matches.unionByName(window_matches).filter(is_duplicate)
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + window - 1).alias("end")
    )
    return settle(
        duplicates.groupBy("doc_id", "version").agg(F.collect_set(span).alias("spans"))
    )


def _text_version() -> Column:
    """Return a hash of ``text`` to distinguish different texts that share an id."""
    return F.hash(F.col("text").cast("string"))


def _find_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in multiple documents, with the smallest ``doc_id`` as ``first_id``."""
    id_bounds = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return settle(
        id_bounds.filter(F.col("first_id") < F.col("last_id")).drop("last_id")
    )


def _extract_window_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        word_hashes = words.names()
        hasher = PhraseHasher(word_hashes)
        windows_per_text = np.maximum(np.diff(words.text_words) - window + 1, 0)
        starts = concat_ranges(words.text_words[:-1], windows_per_text)
        anchors = window_anchors(word_hashes, window)[starts]
        # A window with no high-level symbol falls back to the minimum hash of its half-window phrases.
        # These windows mostly occur in periodic text, where that hash stays constant.
        unanchored = np.flatnonzero(anchors == NO_ANCHOR)
        half_window = (window + 1) // 2
        for shift in range(window - half_window + 1):
            anchors[unanchored] = np.minimum(
                anchors[unanchored],
                hasher.names(starts[unanchored] + shift, half_window),
            )

        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[lengths_to_offsets(windows_per_text)] = True
        bounds = np.flatnonzero(is_boundary)
        # Polynomial hashes are only reliable for short phrases, so cap each range at `window` windows.
        n_chunks = -(-np.diff(bounds) // window)
        first_windows = np.repeat(bounds[:-1], n_chunks) + window * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        counts = np.diff(first_windows, append=len(starts))
        hashes = hasher.names(starts[first_windows], counts + window - 1)
        yield _build_window_range_batch(
            batch, words, anchors[first_windows], hashes, starts[first_windows], counts
        )


def _expand_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        anchors, offsets, counts = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        starts = concat_ranges(
            words.text_words[pc.list_parent_indices(batch["stretches"]).to_numpy()]
            + offsets,
            counts,
        )
        hashes = PhraseHasher(words.names()).names(starts, window)
        yield _build_window_range_batch(
            batch,
            words,
            np.repeat(anchors, counts),
            hashes,
            starts,
            np.ones_like(starts),
        )


def _build_window_range_batch(
    batch: pa.RecordBatch,
    words: Words,
    anchors: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    rows = np.searchsorted(words.text_words, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "anchor": anchors.view(np.int64),
            "name": hashes.view(np.int64),
            "start": (starts - words.text_words[rows]).astype(np.int32),
            "windows": counts.astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    n_words = len(words.starts)
    text_starts = words.text_words[pc.list_parent_indices(spans).to_numpy()]
    n_starts, n_ends = (
        np.bincount(text_starts + bound.to_numpy(), minlength=n_words + 1)
        for bound in spans.flatten().flatten()
    )
    is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0

    is_interior = np.zeros(n_words + 1, bool)
    is_interior[1:-1] = is_removed[1:] & is_removed[:-1]
    is_interior[words.text_words] = False
    starts = np.flatnonzero(is_removed & ~is_interior[:-1])
    ends = np.flatnonzero(is_removed & ~is_interior[1:]) + 1
    span_offsets = np.searchsorted(starts, words.text_words)
    rows = parent_indices(span_offsets)

    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends], words.text_bytes[rows + 1]
        )
        - byte_starts
    )
    data = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    deduplicated = (
        to_binary_array(
            data, words.text_bytes - lengths_to_offsets(byte_lengths)[span_offsets]
        )
        .cast(pa.binary())
        .view(pa.string())
    )
    text_starts = words.text_words[rows]
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), deduplicated, None),
        n_words=np.diff(words.text_words),
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        removed_spans=to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
            span_offsets,
        ),
    )
