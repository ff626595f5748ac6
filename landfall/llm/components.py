"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import settle

# Number of edges a task contracts at a time, which uses tens of megabytes of memory.
LINKS_PER_TASK = 500_000

LINKS = "node long, root long"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest id in its component, given edges as two non-null id columns.

    Root nodes are omitted. Each task first contracts its own edges into star graphs, which is sufficient if all edges
    fit in one task. Otherwise the stars are merged with joins until convergence. Each iteration shortens paths by a
    constant factor, and no step collects a node's adjacency list.
    """
    edges = settle(links.toDF("node", "root"))
    if edges.count() <= LINKS_PER_TASK:
        return settle(edges.coalesce(1).mapInArrow(_contract_edges, LINKS))
    edges = settle(edges.mapInArrow(_contract_edges, LINKS))
    while True:
        parents = settle(edges.groupBy("node").agg(F.min("root").alias("parent")))
        cross_edges = edges.join(parents, "node").filter(
            F.col("root") != F.col("parent")
        )
        compressed_edges = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).select(
            "node",
            F.coalesce("grandparent", "parent").alias("root"),
            F.col("grandparent").isNotNull().alias("moved"),
        )
        edges = settle(
            compressed_edges.union(
                cross_edges.select("root", "parent", F.lit(True)).distinct()
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in the given edges and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges > LINKS_PER_TASK:
            yield _build_star_edges(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, roots = find_local_roots(
        *(ids.to_numpy() for ids in pa.Table.from_batches(batches).columns)
    )
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
