"""Tests for ProbMinHash and near-duplicate clustering against a brute-force pairwise reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import near_dedup, probminhash
from landfall.llm.near_dedup import NearDuplicates
from landfall.llm.probminhash import (
    ShingleBags,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from tests.compare import collect_tuples
from tests.llm import made_up


def weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").split()
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    weight_pairs = np.array(
        [(x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()]
    )
    return sum(
        1 / (weight_pairs / (x[shingle], y[shingle])).max(axis=1).sum()
        for shingle in x.keys() & y.keys()
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), made_up.words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


@pytest.fixture(scope="module")
def repetitive() -> list[str]:
    """Return texts drawn from a two-word vocabulary, so shingles repeat and their weights matter."""
    rng = random.Random(0)
    return [
        " ".join(made_up.words(rng, length, 2))
        for length in (3, 3, 6, 12, 30, 60, 200, 900)
    ] + [""]


def test_similarity_matches_reference_and_respects_upper_bound(repetitive):
    bags = ShingleBags.of(pa.array(repetitive), 5)
    upper_bounds = similarity_upper_bounds(bags, bags)
    for i, j in combinations(range(len(repetitive)), 2):
        expected = probability_jaccard(weights(repetitive[i]), weights(repetitive[j]))
        assert similarity(bags.bag(i), bags.bag(j)) == pytest.approx(expected)
        assert expected <= upper_bounds[i, j] + 1e-12


def test_signature_match_rate_approximates_similarity(repetitive):
    bags = ShingleBags.of(pa.array(repetitive[:-1]), 5)
    signatures = compute_signatures(bags, 4000, seed=1)
    for i, j in combinations(range(len(signatures)), 2):
        expected = similarity(bags.bag(i), bags.bag(j))
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_are_invariant_to_early_stopping_and_batching(
    repetitive, monkeypatch
):
    batched = compute_signatures(ShingleBags.of(pa.array(repetitive), 5), 64, seed=0)
    for arrivals in (1, 2**20):
        monkeypatch.setattr(probminhash, "_ARRIVALS_PER_STEP", arrivals)
        assert np.array_equal(
            [
                compute_signatures(ShingleBags.of(pa.array([text]), 5), 64, 0)[0]
                for text in repetitive
            ],
            batched,
        )


@pytest.mark.parametrize("block_bytes", [20_000, near_dedup.BLOCK_BYTES])
def test_clusters_match_connected_components_of_similar_pairs(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    base = made_up.words(rng, 100)
    chain = [made_up.words(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # The variants share many LSH buckets but fall below the similarity threshold; each has its own near-duplicate.
    variants = [apply_random_edits(rng, base, 3) for _ in range(20)]
    on_threshold = made_up.words(rng, 14)
    texts = [
        *chain,
        *variants,
        *(apply_random_edits(rng, variant, 1) for variant in variants),
        on_threshold,
        on_threshold[:12],
    ]
    texts = (
        [" ".join(words) for words in texts]
        + [" ".join(chain[3])] * 30
        + ["a b", "a\nb ", "a b c", "", "", " ", None]
    )
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))

    expected = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, x), (right_id, y) in combinations(
        [(doc_id, weights(text)) for doc_id, text in rows], 2
    ):
        if (
            expected[left_id] != expected[right_id]
            and probability_jaccard(x, y) >= 0.8 - 1e-9
        ):
            min_root, max_root = sorted((expected[left_id], expected[right_id]))
            expected = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in expected.items()
            }
    clusters_df = NearDuplicates().classes(
        made_up.documents(spark, [*rows, rows[0], (None, rows[1][1])])
    )
    assert collect_tuples(clusters_df, "doc_id") == [
        (doc_id, root, doc_id == root) for doc_id, root in sorted(expected.items())
    ]


def test_finds_similar_pairs_when_first_bucket_member_has_no_match(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 4096)
    monkeypatch.setattr(
        NearDuplicates, "_buckets", lambda _, texts: pa.array([[0]] * len(texts))
    )
    rng = random.Random(2)
    originals = [made_up.words(rng, 100) for _ in range(5)]
    texts = [
        " ".join(words)
        for words in (
            *originals,
            *(apply_random_edits(rng, words, 1) for words in originals[1:]),
        )
    ]
    clusters_df = NearDuplicates().classes(made_up.documents(spark, enumerate(texts)))
    assert [row[1] for row in collect_tuples(clusters_df, "doc_id")] == [
        0,
        1,
        2,
        3,
        4,
        1,
        2,
        3,
        4,
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    long_text = made_up.words(rng, 200_000)
    rows = [
        (5, " ".join(long_text)),
        (2, " ".join(apply_random_edits(rng, long_text, 500))),
        (3, "x"),
        (3, "x"),
        (4, "x"),
    ]
    deduped_df = NearDuplicates().keep_one_per_class(
        made_up.documents(spark, [*rows, (6, None), (7, ""), (None, "x")])
    )
    actual = deduped_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter([2, 3, 6, 7, None])
    assert made_up.preserves_input_columns(deduped_df, actual)


def test_dropping_few_documents_with_unique_ids_does_not_shuffle_text(spark, capsys):
    deduped_df = NearDuplicates().keep_one_per_class(
        made_up.documents(spark, enumerate(["a b", "c d", "a b"]))
    )
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert (
        "LeftAnti" in plan and "hashpartitioning" not in plan and "Window" not in plan
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert (
        NearDuplicates().keep_one_per_class(made_up.documents(spark, [])).collect()
        == []
    )
