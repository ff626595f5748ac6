"""Tests for vectorised word splitting and hashing, and the connected components helper for near-duplicate detection."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.llm import batches, components
from landfall.llm.words import WORD_PATTERN, Words, normalise_whitespace, word_count
from landfall.runtime import create_local_dataframe
from tests.compare import collect_tuples
from tests.llm import made_up


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab é\x00\n\x0b\x1c\xa0", max_size=40), max_size=6))
def test_word_splitting_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = Words.of(pa.array(["not in the slice", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert actual == sum(expected, []) and np.diff(words.text_words).tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(actual, words.names())))
        == len(set(actual))
        == len(set(words.names()))
    )


def test_column_expressions_match_regex(spark):
    texts = [None, *made_up.make_edge_case_texts(200)]
    df = create_local_dataframe(spark, enumerate(texts), made_up.DOCUMENTS_SCHEMA)
    actual = collect_tuples(
        df.select(
            "doc_id", word_count(F.col("text")), normalise_whitespace(F.col("text"))
        ),
        "doc_id",
    )
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert [row[1:] for row in actual] == [
        (len(words), " ".join(words)) for words in expected
    ]


def test_batch_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    texts = ["x" * size for size in (10, 5000, 0, 900, 900, 900, 3)] + [None] * 20
    slices = [
        batch["text"].to_pylist()
        for batch in batches.slice_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts and max(map(len, slices)) <= 8
    assert all(sum(len(text or "") for text in batch[:-1]) < 2000 for batch in slices)


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_connected_components_handles_paths_stars_and_cycles(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path = random.Random(0).sample(range(-10, 30), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (7000, 7000),
        (301, 300),
        (300, 301),
    ]
    roots_df = components.connected_components(
        create_local_dataframe(spark, edges, "a long, b long").repartition(4)
    )
    expected = (
        {node: -10 for node in range(-9, 30)}
        | {node: 100 for node in (199, *range(101, 150))}
        | {301: 300}
    )
    assert collect_tuples(roots_df, "node") == sorted(expected.items())
