"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Two texts are connected by an edge if they share a signature band and their exact similarity meets the threshold. The
clusters are the connected components of this graph, computed without enumerating all pairs in a bucket:

1. Exact duplicates are collapsed to the document with the smallest id.
2. Every bucket member is verified against the bucket's representative, its smallest id (``first``). This takes linear
   time and merges groups of near duplicates of any size.
3. Buckets with the same representative are grouped, so texts that share many bands are compared only once. If a group
   still spans several clusters, the largest is its *core*. Non-core members are compared with each other and the core
   in tiles of bounded size, which emit only edges between clusters. Pairs within the core are never generated.
4. In a group with many tiles, each non-core block is first compared with one core block. This takes linear time and
   merges most of a dense set of near duplicates. Only the members left over are then compared with the whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import (
    GOLDEN,
    to_list_array,
    lengths_to_offsets,
    mix64,
    sliced_udf,
)
from landfall.llm.components import LINKS, connected_components
from landfall.llm.frames import settle, shuffle_partitions, unique_column_name
from landfall.llm.probminhash import (
    ShingleBags,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)

# Approximate bytes of text per side of a tile. Each text counts for a minimum size, which also bounds the row count.
BLOCK_BYTES = 2**20
_LEAST_TEXT_BYTES = 2**11
# Floating-point tolerance, so that rounding error does not reject a pair exactly at the threshold.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate detector.

    A pair with similarity s shares no band with probability (1 - s ** band_size) ** bands: 6e-5 at 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the sizes at least 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id``, with ``class_id`` (its cluster's smallest id) and ``kept`` (true for that id).

        A text shorter than one shingle matches only texts with the same words. Null, empty and blank texts never match.
        Rows with a null id are dropped. Rows that share an id form one document, matched through any of their texts.
        """
        texts = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")
        )
        buckets = sliced_udf(lambda: self._buckets, "array<long>", F.col("text"))
        hashed = settle(
            texts.select(
                "node", F.unhex(F.md5("text")).alias("digest"), buckets.alias("buckets")
            )
        )

        non_blank = hashed.filter(F.size("buckets") > 0)
        with_first = non_blank.join(
            _min_node_per_shared_key(non_blank, "digest"), "digest", "left"
        )
        is_duplicate = F.coalesce(F.col("node") != F.col("first"), F.lit(False))
        entries = with_first.filter(~is_duplicate).select(
            "node", F.explode("buckets").alias("bucket")
        )
        members = settle(
            entries.join(_min_node_per_shared_key(entries, "bucket"), "bucket")
            .select("node", "first")
            .distinct()
        )
        member_texts = settle(texts.join(members, "node", "semi").distinct())

        candidates = members.filter(F.col("node") != F.col("first"))
        roots = connected_components(self._links_to_firsts(candidates, member_texts))
        mixed_groups = _block_mixed_groups(candidates, roots, member_texts)
        edges = self._links_across_classes(mixed_groups, member_texts, all_blocks=False)
        unresolved = mixed_groups.filter(
            F.col("core_blocks") + F.col("rest_blocks") > 2
        ).select("node", "first")
        if not unresolved.isEmpty():
            roots = connected_components(roots.union(edges))
            edges = self._links_across_classes(
                _block_mixed_groups(unresolved, roots, member_texts),
                member_texts,
                all_blocks=True,
            )
        roots = connected_components(
            roots.union(edges).union(
                with_first.filter(is_duplicate).select("node", "first")
            )
        )
        labelled = hashed.select("node").distinct().join(roots, "node", "left")
        return labelled.select(
            F.col("node").alias("doc_id"),
            F.coalesce("root", "node").alias("class_id"),
            F.isnull("root").alias("kept"),
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the document with the smallest id in each cluster, preserving all columns.

        Rows with the same id and text are deduplicated. Rows with a null id are not compared and are all kept.
        """
        docs_with_id = docs.filter(F.col("doc_id").isNotNull())
        dropped_ids = settle(self.classes(docs).filter(~F.col("kept")).select("doc_id"))
        deduped = _filter_by_doc_id(docs_with_id, dropped_ids, "anti")
        # Only rows with a repeated id need sorting, and most corpora have none.
        repeated_ids = settle(
            docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
        )
        if not repeated_ids.isEmpty():
            deduped = _filter_by_doc_id(deduped, repeated_ids, "anti").union(
                _deduplicate_by_id_and_text(
                    _filter_by_doc_id(deduped, repeated_ids, "semi")
                )
            )
        return deduped.union(docs.filter(F.col("doc_id").isNull()))

    def _buckets(self, texts: pa.Array) -> pa.Array:
        bags = ShingleBags.of(texts, self.shingle_words)
        has_words = np.diff(bags.offsets) > 0
        registers = self.bands * self.band_size
        salted = (
            compute_signatures(bags, registers, self.seed)[has_words]
            + np.arange(registers, dtype=np.uint64) * GOLDEN
        )
        band_keys = mix64(salted).reshape(-1, self.band_size).sum(axis=1)
        return to_list_array(
            band_keys.view(np.int64), lengths_to_offsets(has_words * self.bands)
        )

    def _links_to_firsts(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        pairs = candidates.join(texts, "node").join(
            texts.toDF("first", "first_text"), "first"
        )
        is_similar = sliced_udf(
            lambda: self._are_similar, "boolean", F.col("text"), F.col("first_text")
        )
        return pairs.filter(is_similar).select("node", "first")

    def _are_similar(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        left = ShingleBags.of(texts, self.shingle_words)
        right = ShingleBags.of(other_texts, self.shingle_words)
        scores = np.array(
            [similarity(left.bag(row), right.bag(row)) for row in range(len(texts))]
        )
        return pa.array(scores >= self.threshold - _ROUNDING)

    def _links_across_classes(
        self, mixed_groups: DataFrame, texts: DataFrame, all_blocks: bool
    ) -> DataFrame:
        block = F.col("block")
        core_blocks = F.col("core_blocks")
        rest_blocks = F.col("rest_blocks")
        if all_blocks:
            rest_partners = F.sequence(F.lit(0), rest_blocks + core_blocks - 1)
            core_partners = F.sequence(F.lit(0), rest_blocks - 1)
        else:
            rest_partners = F.array(block, rest_blocks + block % core_blocks)
            core_partners = F.when(
                block < 2 * rest_blocks,
                F.sequence(block - rest_blocks, rest_blocks - 1, core_blocks),
            )
        partner = F.explode(
            F.when(block < rest_blocks, rest_partners).otherwise(core_partners)
        )
        replicated = mixed_groups.join(texts, "node").withColumn("partner", partner)
        low = F.least("block", "partner").alias("low")
        high = F.greatest("block", "partner").alias("high")
        tile = F.struct("first", low, high)
        side = F.signum(block - F.col("partner"))
        tiles = replicated.select(
            tile.alias("tile"), side.alias("side"), "root", "text"
        )
        repartitioned = tiles.repartition(shuffle_partitions(tiles), "tile")
        return repartitioned.groupBy("tile").applyInArrow(
            lambda rows: self._tile_links(rows), LINKS
        )

    def _tile_links(self, tile: pa.Table) -> pa.Table:
        sides = tile["side"].to_numpy()
        roots = tile["root"].to_numpy()
        rows = np.flatnonzero(sides <= 0)
        columns = np.flatnonzero(sides >= 0)
        left = ShingleBags.of(
            tile["text"].take(rows).combine_chunks(), self.shingle_words
        )
        right = (
            ShingleBags.of(
                tile["text"].take(columns).combine_chunks(), self.shingle_words
            )
            if sides.any()
            else left
        )
        min_similarity = self.threshold - _ROUNDING
        is_candidate = (similarity_upper_bounds(left, right) >= min_similarity) & (
            roots[rows, None] != roots[columns]
        )
        new_roots = roots.copy()
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            pending = np.flatnonzero(is_candidate[row])
            while len(
                pending := pending[new_roots[columns[pending]] != new_roots[rows[row]]]
            ):
                column, pending = pending[0], pending[1:]
                if similarity(left.bag(row), right.bag(column)) >= min_similarity:
                    min_root, max_root = sorted(
                        (new_roots[rows[row]], new_roots[columns[column]])
                    )
                    new_roots[new_roots == max_root] = min_root
        _, indices = np.unique(roots, return_index=True)
        return pa.table({"node": roots[indices], "root": new_roots[indices]}).filter(
            roots[indices] != new_roots[indices]
        )


def _filter_by_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``, preserving the column order of ``docs``."""
    join_key = unique_column_name(docs, "other")
    return docs.join(ids.toDF(join_key), F.col("doc_id") == F.col(join_key), how)


def _deduplicate_by_id_and_text(docs: DataFrame) -> DataFrame:
    """Keep the first row for each id and text, ordered by the remaining columns."""
    rank_col = unique_column_name(docs, "place")
    tiebreaker = F.to_json(F.struct(F.lit(0).alias(rank_col), "*").dropFields("text"))
    window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(tiebreaker)
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _block_mixed_groups(
    candidates: DataFrame, roots: DataFrame, texts: DataFrame
) -> DataFrame:
    """Group candidates by ``first``, keep the groups that span several clusters and assign each member a ``block``.

    The largest cluster's ``core_blocks`` are numbered after the ``rest_blocks`` that hold all other clusters.
    """
    text_size = F.greatest(F.octet_length("text"), F.lit(_LEAST_TEXT_BYTES))
    node_sizes = (
        texts.groupBy("node")
        .agg(F.sum(text_size).alias("load"))
        .join(roots, "node", "left")
    )
    members = settle(
        candidates.join(node_sizes, "node").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    cluster_sizes = members.groupBy("first", "root").agg(F.sum("load").alias("load"))
    groups = cluster_sizes.groupBy("first").agg(
        F.max(F.struct("load", "root"))["root"].alias("core"),
        F.ceil(F.max("load") / BLOCK_BYTES).alias("core_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_BYTES).alias("rest_blocks"),
    )
    node_hash = F.xxhash64("node")
    rest_blocks = F.col("rest_blocks")
    core_block = F.when(
        F.col("root") == F.col("core"), rest_blocks + F.pmod(node_hash, "core_blocks")
    )
    mixed_groups = members.join(settle(groups.filter(rest_blocks > 0)), "first")
    return mixed_groups.withColumn(
        "block", F.coalesce(core_block, F.pmod(node_hash, rest_blocks))
    )


def _min_node_per_shared_key(rows: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` value shared by multiple nodes, with the smallest of those nodes as ``first``."""
    node_ranges = rows.groupBy(key).agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    return settle(node_ranges.filter(F.col("first") < F.col("last")).drop("last"))
