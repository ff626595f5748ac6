"""Near-duplicate detection for embeddings: node degrees and connected components of the similarity graph.

Identical vectors are deduplicated to one weighted representative. Each is stored with a binary code and a correction
factor, used to estimate cosine similarities within a tile (a pair of vector blocks). Only pairs whose confidence bound
reaches the threshold are recomputed exactly. A tile emits a degree and a local root per vector, never the pairs.

Comparing all codes in a label is quadratic, so large labels are bucketed with random-hyperplane LSH, using enough hash
tables that a similar pair almost certainly collides in one. Every bucket is compared exhaustively, in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    sliced_udf,
    to_struct_array,
)
from landfall.llm.binary_codes import Quantiser, normalise_rows
from landfall.llm.components import connected_components, find_local_roots
from landfall.llm.frames import settle, shuffle_partitions
from landfall.llm.vectors import is_finite, to_matrix, max_dimension

# Approximate number of vectors per block, i.e. on each side of a tile.
BLOCK_VECTORS = 2048
# Number of codes per chunk when estimating similarities within a tile.
_ESTIMATE_ROWS = 256
# Double-precision rounding tolerance, so that pairs exactly at the threshold still match.
_ROUNDING = 1e-15

_CELL = ["label", "width", "cut", "cell"]


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """Near-duplicate finder. ``miss_rate`` is the probability that a pair at the threshold shares no LSH bucket."""

    threshold: float = 0.93
    deviations: float = 6.0
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each ``vec_id``.

        Vectors match if they have the same ``label`` and dimension and their cosine similarity meets the threshold.
        Null labels never match, nor do vectors that are null, empty or zero or contain a null or non-finite element.
        Rows with a null id are dropped. Rows that share an id are deduplicated to the smallest valid vector.
        """
        embedding = F.col("embedding")
        is_valid = (
            F.col("label").isNotNull()
            & is_finite(embedding)
            & F.exists(embedding, lambda x: x != 0)
        )
        by_id = vectors.filter(F.col("vec_id").isNotNull()).groupBy(
            F.col("vec_id").cast("long").alias("vec_id")
        )
        deduped = by_id.agg(
            F.min(F.when(is_valid, F.struct("label", "embedding"))).alias("point")
        )
        hashed = settle(
            deduped.withColumn("digest", F.unhex(F.md5(F.to_json("point"))))
        )

        groups = hashed.filter(F.col("point").isNotNull()).groupBy("digest")
        nodes = groups.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("point").alias("point"),
        )
        nodes = settle(
            nodes.select("digest", "node", "copies", "point.*").withColumn(
                "width", F.size(embedding)
            )
        )
        matches = settle(self._compare(self._encode(nodes.drop("digest"))))
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        roots = connected_components(
            matches.filter(F.col("node") != F.col("root")).select("node", "root")
        )

        linked = nodes.join(degrees, "node", "left").join(roots, "node", "left")
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        linked = linked.select(
            "digest", n_links, F.coalesce("root", "node").alias("root")
        ).filter("n_links > 0")
        component_id = F.coalesce("root", "vec_id")
        return hashed.join(settle(linked), "digest", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )

    def _encode(self, nodes: DataFrame) -> DataFrame:
        """Materialise each vector with its ``code``, ``factor`` and ``cells`` (one LSH bucket per hash table)."""
        n_blocks = F.count("*") / BLOCK_VECTORS
        n_planes = F.greatest(F.ceil(F.log2(2 * n_blocks)), F.lit(1))
        collision_prob = F.pow(F.lit(1 - math.acos(self.threshold) / math.pi), n_planes)
        n_tables = F.ceil(math.log(self.miss_rate) / F.log1p(-collision_prob))
        # A vector is replicated once per hash table with LSH, or once per block without it. Pick the cheaper option.
        lsh_params = nodes.groupBy("label", "width").agg(
            F.when(n_tables < n_blocks, n_planes).otherwise(0).alias("planes"),
            F.when(n_tables < n_blocks, n_tables).otherwise(1).alias("cuts"),
        )
        schema = "code binary, factor float, cells array<long>"
        encoded = sliced_udf(
            self._encoder, schema, F.col("embedding"), F.col("planes"), F.col("cuts")
        )
        with_params = nodes.join(settle(lsh_params), ["label", "width"])
        return settle(
            with_params.withColumn("coded", encoded).select(*nodes.columns, "coded.*")
        )

    def _quantisers(self) -> Callable[[int], Quantiser]:
        cache: dict[int, Quantiser] = {}
        return lambda dim: cache.get(dim) or cache.setdefault(
            dim, Quantiser(dim, self.seed)
        )

    def _encoder(self) -> Callable[..., pa.Array]:
        get_quantiser = self._quantisers()

        def encode(
            embeddings: pa.Array, plane_counts: pa.Array, table_counts: pa.Array
        ) -> pa.Array:
            shapes = np.column_stack(
                [pc.list_value_length(embeddings), plane_counts, table_counts]
            )
            unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
            chunks = []
            for shape_id, (dim, n_planes, n_tables) in enumerate(
                unique_shapes.tolist()
            ):
                unit_vectors = normalise_rows(
                    to_matrix(embeddings.filter(shape_ids == shape_id), dim)
                )
                codes, factors = get_quantiser(dim).encode(unit_vectors)
                normals = np.random.default_rng([self.seed, dim, 1]).standard_normal(
                    (n_tables, dim, n_planes)
                )
                buckets = np.column_stack(
                    [
                        (unit_vectors @ proj > 0) @ (1 << np.arange(n_planes))
                        for proj in normals
                    ]
                )
                idx = np.arange(len(unit_vectors) + 1)
                code = to_binary_array(codes.ravel(), idx * codes.shape[1]).cast(
                    pa.binary()
                )
                chunks.append(
                    to_struct_array(
                        code=code,
                        factor=factors,
                        cells=to_list_array(buckets.ravel(), idx * n_tables),
                    )
                )
            return pa.concat_arrays(chunks).take(
                np.argsort(np.argsort(shape_ids, kind="stable"))
            )

        return encode

    def _compare(self, encoded: DataFrame) -> DataFrame:
        """Return each matched ``node``'s degree (including exact duplicates) and local ``root``, per tile."""
        entries = encoded.select("*", F.posexplode("cells").alias("cut", "cell"))
        block_counts = entries.groupBy(*_CELL).agg(
            F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")
        )
        n_blocks = F.coalesce("blocks", F.lit(1))
        assignments = entries.join(
            settle(block_counts.filter("blocks > 1")), _CELL, "left"
        )
        assignments = assignments.withColumn(
            "block", F.pmod(F.xxhash64("node"), n_blocks)
        )
        assignments = assignments.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        tile = F.struct(
            *_CELL,
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
        tiles = assignments.select(
            tile.alias("tile"),
            F.signum(F.col("block") - F.col("partner")).alias("side"),
            F.slice("cells", 1, F.col("cut")).alias("earlier_cells"),
            *("node", "copies", "embedding", "code", "factor"),
        )
        get_quantiser = self._quantisers()
        groups = tiles.repartition(shuffle_partitions(tiles), "tile").groupBy("tile")
        return groups.applyInArrow(
            lambda rows: self._tile_links(rows, get_quantiser),
            "node long, root long, links long",
        )

    def _tile_links(
        self, tile: pa.Table, get_quantiser: Callable[[int], Quantiser]
    ) -> pa.Table:
        tile = tile.sort_by("node")
        sides, nodes, copies, factors = (
            tile[name].to_numpy() for name in ("side", "node", "copies", "factor")
        )
        unit_vectors = normalise_rows(
            to_matrix(tile["embedding"], max_dimension(tile["embedding"]))
        )
        earlier_buckets = to_matrix(
            tile["earlier_cells"], max_dimension(tile["earlier_cells"])
        )
        codes = to_byte_buffer(tile["code"].combine_chunks())[0].reshape(len(nodes), -1)
        quantiser = get_quantiser(unit_vectors.shape[1])
        min_estimates = self.threshold - quantiser.error_bounds(
            factors, self.threshold, self.deviations
        )

        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        rotated = quantiser.rotate(unit_vectors[right])
        indices = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        roots = indices
        for start in range(0, len(left), _ESTIMATE_ROWS):
            rows = left[start : start + _ESTIMATE_ROWS]
            is_candidate = (
                quantiser.estimate(codes[rows], factors[rows], rotated)
                >= min_estimates[rows, None]
            )
            if not sides.any():
                is_candidate &= rows[:, None] < right
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = right[column_mask]
            is_match = is_candidate[row_mask][:, column_mask]
            is_match &= (
                unit_vectors[rows] @ unit_vectors[columns].T
                >= self.threshold - _ROUNDING
            )
            # Count each pair only in the first hash table where it collides.
            for buckets in earlier_buckets.T:
                is_match &= buckets[rows, None] != buckets[columns]
            degrees[rows] += is_match @ copies[columns]
            degrees[columns] += copies[rows] @ is_match
            src, dst = np.nonzero(is_match & (roots[rows, None] != roots[columns]))
            _, roots = find_local_roots(
                np.concatenate([indices, rows[src]]),
                np.concatenate([roots, columns[dst]]),
            )
        return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
            degrees > 0
        )
