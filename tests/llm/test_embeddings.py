"""Tests for embedding deduplication and top-k search against brute-force pairwise scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import embedding_dedup, queries, queries_sql, top_k
from landfall.llm.binary_codes import Quantiser, normalise_rows
from landfall.llm.embedding_dedup import EmbeddingDuplicates
from tests.compare import assert_tables_equal, collect_tuples
from tests.llm import made_up

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
INVALID_EMBEDDINGS = [None, [1.0, None], [1.0, math.nan], [1.0, -math.inf]]


@pytest.mark.parametrize("width", [3, 64, 100])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(width):
    rng = np.random.default_rng(width)
    pair = normalise_rows(
        rng.standard_normal(width) + 0.4 * rng.standard_normal((2, width))
    )
    cosine, errors, bounds = pair[0] @ pair[1], [], []
    for quantiser in (Quantiser(width, seed) for seed in range(400)):
        codes, factors = quantiser.encode(pair[:1])
        errors.append(
            quantiser.estimate(codes, factors, quantiser.rotate(pair[1:])).item()
            - cosine
        )
        bounds.append(quantiser.error_bounds(factors, cosine, deviations=1).item())
    z_scores = np.divide(errors, bounds)
    assert (
        abs(z_scores.mean()) < 0.15
        and 0.85 < z_scores.std() < 1.15
        and z_scores.min() > -5
    )


@pytest.mark.parametrize("block_vectors", [12, 100, embedding_dedup.BLOCK_VECTORS])
def test_degrees_and_connected_components_match_brute_force(
    spark, monkeypatch, block_vectors
):
    """The smallest block size partitions the large label group into cells; the middle size splits it into tiles."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block_vectors)
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, 16))
    noisy_points = centroids[rng.integers(0, 30, 300)] + 0.3 * rng.standard_normal(
        (300, 16)
    )
    dense_cluster = centroids[0] + 0.05 * rng.standard_normal((40, 16))
    points = np.vstack(
        [
            noisy_points,
            dense_cluster,
            noisy_points[[7] * 150],
            1e30 * noisy_points[:3],
            1e-30 * noisy_points[3:6],
        ]
    ).astype(np.float32)
    labels = (rng.random(len(points)) < 0.15).astype(int)
    ids = rng.permutation(len(points))

    unit_vectors = normalise_rows(points)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = ids
    while not np.array_equal(
        component_ids,
        next_component_ids := np.where(adjacency, component_ids, len(ids)).min(axis=1),
    ):
        component_ids = next_component_ids
    singletons = (
        [(vector, 0) for vector in [*INVALID_EMBEDDINGS, [], [0.0, -0.0]] * 2]
        + [([1.0], None)] * 2
        + [([1.0, 0.0], 0)]
    )
    rows = [
        *zip(ids, points.tolist(), labels),
        *((1000 + i, *singleton) for i, singleton in enumerate(singletons)),
    ]
    expected = [
        *zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    ]
    expected += [(1000 + i, 0, 1000 + i, True) for i in range(len(singletons))]

    vectors_df = made_up.documents(
        spark, [*rows, rows[0], (None, *rows[1][1:])], VECTOR_SCHEMA
    )
    assert collect_tuples(
        EmbeddingDuplicates().components(vectors_df), "vec_id"
    ) == sorted(expected)


def test_empty_input_has_no_components(spark):
    assert (
        EmbeddingDuplicates()
        .components(made_up.documents(spark, [], VECTOR_SCHEMA))
        .collect()
        == []
    )


def brute_force_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        dot_products = (
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in dot_products
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("largest", "k"), [(2, 7), (2**29, 3), (2**40, 500)])
def test_top_k_is_exact_with_multiple_tiles_ties_and_score_overflow(
    spark, monkeypatch, largest, k
):
    for name, value in {"BLOCK_QUERIES": 5, "SHARD_VECTORS": 8, "FAN_IN": 3}.items():
        monkeypatch.setattr(top_k, name, value)
    rng = np.random.default_rng(k)
    ids = [-(2**63), 2**63 - 1, *range(98)]
    rows = [
        (vec_id, rng.integers(-largest, largest, rng.choice([0, 3, 4, 4, 4])).tolist())
        for vec_id in ids
    ]
    rows.append(rows[5])
    invalid_rows = [(None, [1]), (500, None), (501, [1, None])]
    queries_df, vectors_df = (
        made_up.documents(spark, valid_rows + invalid_rows, INTEGER_VECTOR_SCHEMA)
        for valid_rows in (rows[:12] + rows[:2], rows)
    )
    assert sorted(
        collect_tuples(top_k.top_k(queries_df, vectors_df, k))
    ) == brute_force_top_k(rows[:12], rows, k)


def test_top_k_without_candidates_returns_no_rows(spark):
    empty_df, single_row_df = (
        made_up.documents(spark, rows, INTEGER_VECTOR_SCHEMA)
        for rows in ([], [(1, [2])])
    )
    assert [
        collect_tuples(top_k.top_k(*input_dfs, k=2))
        for input_dfs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ] == [[], [], []]
    assert collect_tuples(
        top_k.top_k(single_row_df, single_row_df, k=2, skip_own_id=False)
    ) == [(1, 1, 1, 4)]


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors_df = made_up.documents(
        spark,
        [
            (i, vector, 0)
            for i, vector in enumerate([[0.5, -0.01], *INVALID_EMBEDDINGS])
        ],
        VECTOR_SCHEMA,
    )
    actual = collect_tuples(
        vectors_df.select("vec_id", top_k.quantise(F.col("embedding"), 64)), "vec_id"
    )
    assert [vector for _, vector in actual] == [[32, -1], None, None, None, None]
    with pytest.raises(TypeError, match="quantise"):
        top_k.top_k(vectors_df, vectors_df, k=1)


def test_nearest_embeddings_matches_reference_sql(spark, sample_folder):
    expected = made_up.run_sql(queries_sql.NEAREST_EMBEDDINGS, sample_folder)
    assert_tables_equal(queries.nearest_embeddings(spark, sample_folder), expected)
