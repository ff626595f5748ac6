"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from landfall.llm import queries, queries_sql, recompression
from landfall.llm.batches import mix64
from landfall.llm.recompression import NO_ANCHOR, window_anchors
from landfall.llm.substring_dedup import remove_duplicate_spans
from landfall.llm.words import WORD_PATTERN
from tests.compare import assert_tables_equal
from tests.llm import made_up


def expected_removed_positions(rows: list[tuple], window: int) -> list[set[int]]:
    tokenized = [
        (doc_id, re.findall(WORD_PATTERN, text or "") if doc_id is not None else [])
        for doc_id, text in rows
    ]
    windows = [
        (doc_id, [tuple(words[i : i + window]) for i in range(len(words) - window + 1)])
        for doc_id, words in tokenized
    ]
    min_doc_ids = {}
    for doc_id, ngrams in windows:
        for ngram in ngrams:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    return [
        {
            pos
            for start, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for pos in range(start, start + window)
        }
        for doc_id, ngrams in windows
    ]


def make_overlapping_documents(seed: int) -> list[tuple]:
    """Generate documents sharing passages of varying length, including runs, periodic patterns and tiny vocabularies."""
    rng = random.Random(seed)
    pool = [made_up.words(rng, 200, size) for size in (1, 2, 3, 50, 5000, 5000)] + [
        ["x", "y"] * 100,
        [*"aab"] * 70,
    ]
    texts = []
    for _ in range(60):
        sources = rng.choices(pool, k=rng.randrange(4))
        passages = [
            source[rng.randrange(100) :][: rng.randrange(1, 120)] for source in sources
        ]
        words = [
            word
            for passage in passages
            for word in passage + made_up.words(rng, rng.randrange(30))
        ]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return list(zip(rng.sample(range(-20, 80), len(texts)), texts))


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 10, 10_000])
@pytest.mark.parametrize("window", [1, 7, 20, 50])
def test_anchor_depends_only_on_its_window(vocabulary, window, monkeypatch):
    monkeypatch.setattr(recompression, "BLOCK_WINDOWS", 97)
    word_hashes = mix64(
        np.random.default_rng(vocabulary)
        .integers(1, vocabulary + 1, 300)
        .astype(np.uint64)
    )
    expected = [
        window_anchors(word_hashes[i : i + window], window)[0]
        for i in range(len(word_hashes) - window + 1)
    ]
    assert window_anchors(word_hashes, window).tolist() == expected


def test_anchors_are_sparse_and_cover_most_windows_in_zipf_text():
    anchors = window_anchors(
        mix64(np.random.default_rng(0).zipf(1.2, 20_000).astype(np.uint64)), 50
    )
    assert (anchors == NO_ANCHOR).mean() < 0.01 and (
        anchors[1:] != anchors[:-1]
    ).mean() < 1 / 12


@pytest.mark.parametrize("window", [8, 50])
def test_removed_words_match_brute_force(spark, window):
    long_text = " ".join(made_up.words(random.Random(1), 70_000))
    rows = make_overlapping_documents(window)
    rows += [(100 + i, rows[1][1]) for i in range(30)]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, rows[2][1]),
        rows[3],
        (rows[4][0], rows[5][1]),
    ]
    rows += [(300, long_text), (301, f"début {long_text[100_000:]} fin")]
    indexed_rows = [(*row, i) for i, row in enumerate(rows)]
    deduped_df = remove_duplicate_spans(
        made_up.documents(
            spark, indexed_rows, f"{made_up.DOCUMENTS_SCHEMA}, place int"
        ),
        window,
    )
    actual = sorted(deduped_df.collect(), key=lambda row: row.place)
    assert len(actual) == len(rows) and made_up.preserves_input_columns(
        deduped_df, actual
    )
    for (_, text), removed, row in zip(
        rows, expected_removed_positions(rows, window), actual
    ):
        words = re.findall(WORD_PATTERN, text or "")
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            pos for start, end in row.removed_spans for pos in range(start, end)
        ] == sorted(removed)
        assert re.findall(WORD_PATTERN, row.text or "") == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == text


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(made_up.documents(spark, [])).collect() == []


def test_filtering_result_does_not_evaluate_udf_twice(spark, capsys):
    remove_duplicate_spans(made_up.documents(spark, [(1, "a b")])).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_query_matches_reference_sql(spark, sample_folder):
    expected = made_up.run_sql(queries_sql.SUBSTRING_DEDUP, sample_folder)
    assert_tables_equal(queries.substring_dedup(spark, sample_folder), expected)
