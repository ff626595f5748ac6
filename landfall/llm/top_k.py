"""Exact top-k search by integer inner product, for any number of queries against any number of vectors.

Queries are hash-partitioned by id into blocks, and vectors into shards. Each tile (a block and shard pair) is scored
by matrix multiplication, keeping only the top k candidates per query. A tree aggregation then merges each query's
candidate lists. Neither side is broadcast or collected, and no task holds more than one tile at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import to_list_array, lengths_to_offsets, to_struct_array
from landfall.llm.frames import settle, shuffle_partitions
from landfall.llm.vectors import is_finite, to_matrix, max_dimension

BLOCK_QUERIES = 4096
SHARD_VECTORS = 8192
# Number of candidate lists per query merged at each node of the tree aggregation.
FAN_IN = 32
# Number of queries per matrix multiplication, small enough for their scores to stay in the CPU cache.
_PRODUCT_ROWS = 64

# Ids are stored bitwise-inverted so that a single descending sort orders by score descending, then id ascending.
_LISTS = "query_id long, best array<struct<score: long, flipped_id: long>>"


def quantise(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``, such as the output of ``quantise``. Ranks start at 1 and
    ties are broken by ascending id. ``skip_own_id`` excludes vectors with the same id as the query.

    Rows with a null id, vector or component are dropped, and the result is empty if either side is. Shorter vectors
    are zero-padded. Queries are deduplicated by id, keeping the smallest vector; duplicate rows in ``vectors`` are
    matched once per occurrence. Scores are clamped to the 64-bit integer range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = settle(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    vectors = settle(_filter_valid_vectors(vectors))
    n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    n_shards = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    # Tiles are small but compute-heavy, so the partition count must not be derived from the shuffle size.
    num_partitions = min(4 * n_blocks * n_shards, shuffle_partitions(vectors))

    def group_by_tile(
        rows: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = rows.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(
        tile_key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        matches = _search_tile(block, shard, k, skip_own_id)
        return matches.append_column("branch", pa.repeat(tile_key[1], matches.num_rows))

    cogrouped = group_by_tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(vectors, "shard", n_shards, "block", n_blocks)
    )
    candidates = cogrouped.applyInArrow(search, f"{_LISTS}, branch int")
    n_branches = n_shards
    while n_branches > 1:
        merged = F.slice(
            F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k
        )
        candidates = candidates.groupBy(
            "query_id", F.floor(F.col("branch") / FAN_IN).alias("branch")
        ).agg(merged.alias("best"))
        n_branches = math.ceil(n_branches / FAN_IN)
    return candidates.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.bitwise_not("col.flipped_id").alias("vec_id"),
        "col.score",
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    if dict(rows.select("embedding").dtypes)["embedding"] in (
        "array<float>",
        "array<double>",
    ):
        raise TypeError("embedding must hold integers; quantise it first")
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", F.isnotnull)
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by([("vec_id", "descending")])
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    dim = max_dimension(block["embedding"], shard["embedding"])
    n_vectors = len(vec_ids)
    queries, vectors = to_matrix(block["embedding"], dim), to_matrix(
        shard["embedding"], dim
    )

    # The sort key is score * n_vectors + column index, which also breaks ties. Doubles are exact up to 2 ** 53.
    score_bound = dim * math.prod(
        float(np.abs(matrix.astype(float)).max(initial=1))
        for matrix in (queries, vectors)
    )
    dtype = float if (score_bound + 1) * n_vectors < 2**53 else object
    vectors, column_indices, tile_k = (
        vectors.astype(dtype).T,
        np.arange(n_vectors).astype(dtype),
        min(k, n_vectors),
    )
    top_keys = np.empty((len(query_ids), tile_k), dtype)
    for start in range(0, len(query_ids) if n_vectors else 0, _PRODUCT_ROWS):
        rows = slice(start, start + _PRODUCT_ROWS)
        keys = queries[rows].astype(dtype) @ vectors
        if dtype is object:
            keys = keys.clip(-(2**63), 2**63 - 1)
        keys *= n_vectors
        keys += column_indices
        if skip_own_id:
            keys[query_ids[rows, None] == vec_ids] = -np.inf
        keys.partition(n_vectors - tile_k, axis=1)
        top_keys[rows] = np.sort(keys[:, n_vectors - tile_k :], axis=1)[:, ::-1]

    is_match = top_keys != -np.inf
    scores = (top_keys[is_match] // n_vectors).astype(np.int64)
    indices = (top_keys[is_match] % n_vectors).astype(np.int64)
    candidates = to_list_array(
        to_struct_array(score=scores, flipped_id=~vec_ids[indices]),
        lengths_to_offsets(is_match.sum(axis=1)),
    )
    return pa.table({"query_id": query_ids, "best": candidates})
