"""Euclidean k-means clustering of a DataFrame's rows or columns."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import typed_literal
from landfall.runtime import create_local_dataframe

_CENTRES_TYPE = "array<array<double>>"


def squared_distance(point: Column, other: Column) -> Column:
    diffs = F.zip_with(point, other, lambda a, b: a - b)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centre(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and index (``place``). Ties go to the first."""

    def build_candidate(centre: Column, index: Column) -> Column:
        return F.struct(
            squared_distance(point, centre).alias("distance"), index.alias("place")
        )

    return F.array_min(
        F.transform(typed_literal(centres, _CENTRES_TYPE), build_candidate)
    )


def _cluster_means(
    points_df: DataFrame, centres: list[list[float]]
) -> dict[int, list[float]]:
    """Assign points to their nearest centre and return the mean of each non-empty cluster."""
    assigned_df = points_df.select(
        _nearest_centre(F.col("point"), centres)["place"].alias("cluster"), "point"
    )
    means_df = (
        assigned_df.select("cluster", F.posexplode_outer("point"))
        .groupBy("cluster", "pos")
        .avg("col")
    )
    by_cluster = itertools.groupby(
        sorted(means_df.collect()), key=lambda row: row.cluster
    )
    return {cluster: [mean for _, _, mean in rows] for cluster, rows in by_cluster}


@dataclass(frozen=True)
class RowClusters:
    """K-means model that assigns points to the nearest of ``centres``. ``means`` holds each cluster's training mean."""

    centres: list[list[float]]
    means: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        point: Column,
        k: int = 3,
        max_iter: int = 100,
        seed: int = 0,
    ) -> RowClusters:
        """Cluster equal-length arrays with Spark ML. With at least ``k`` distinct points, no cluster is empty."""
        points_df = df.select(point.cast("array<double>").alias("point"))
        if points_df.isEmpty():
            return cls([], [])
        features_df = points_df.select(array_to_vector("point").alias("features"))
        model = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed).fit(features_df)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        means = _cluster_means(points_df, centres)
        if len(means) < k:
            centres, means = cls._refill(
                points_df, means, points_df.distinct().limit(k).count(), max_iter
            )
        return cls([centres[cluster] for cluster in means], list(means.values()))

    @staticmethod
    def _refill(df: DataFrame, means: Mapping[int, list[float]], k: int, max_iter: int):
        """Reseed each cluster Spark ML left empty at the point farthest from its centre, and iterate to convergence."""
        for _ in range(max_iter + k):
            centres = list(means.values())
            if len(centres) < k:
                centres.append(
                    df.agg(
                        F.max_by(
                            "point",
                            _nearest_centre(F.col("point"), centres)["distance"],
                        )
                    ).first()[0]
                )
            means = _cluster_means(df, centres)
            if len(means) >= k and np.allclose(
                list(means.values()), centres, rtol=1e-12, atol=0
            ):
                break
        return centres, means

    def assign(self, df: DataFrame, point: Column) -> DataFrame:
        """Add the 1-based ``cluster`` ID and the ``squared_distance`` to that cluster's mean."""
        points_df = df.withColumn("_point", point.cast("array<double>"))
        assigned_df = points_df.withColumn(
            "cluster", _nearest_centre(F.col("_point"), self.centres)["place"] + 1
        )
        mean = F.element_at(typed_literal(self.means, _CENTRES_TYPE), F.col("cluster"))
        return assigned_df.withColumn(
            "squared_distance", squared_distance(F.col("_point"), mean)
        ).drop("_point")


def _cluster_by_distances(distances: np.ndarray, k: int, max_iter: int) -> np.ndarray:
    """Run k-means on a matrix of pairwise squared distances, using farthest-first initialisation."""
    seeds = [int(distances.sum(axis=1).argmax())]
    while len(seeds) < k and (seed_dists := distances[seeds].min(axis=0)).max() > 0:
        seeds.append(int(seed_dists.argmax()))
    labels = distances[seeds].argmin(axis=0)
    for _ in range(max_iter):
        masks = [labels == cluster for cluster in range(len(seeds))]
        centre_dists = np.array(
            [
                distances[mask].mean(axis=0) - distances[mask][:, mask].mean() / 2
                for mask in masks
            ]
        )
        new_labels = centre_dists.argmin(axis=0)
        min_dists = centre_dists.min(axis=0)
        for empty_cluster in set(range(len(seeds))) - set(new_labels):
            can_reassign = np.bincount(new_labels)[new_labels] > 1
            new_labels[np.where(can_reassign, min_dists, -np.inf).argmax()] = (
                empty_cluster
            )
        if (new_labels == labels).all():
            break
        labels = new_labels
    return labels


def column_clusters(
    df: DataFrame, columns: Mapping[str, Column], k: int = 3, max_iter: int = 100
) -> DataFrame:
    """Cluster named numeric columns and return ``column_name``, ``norm`` and ``cluster`` for each.

    Each column is a vector with one dimension per row, so the vectors are never materialised. One aggregation computes
    their pairwise distances, which is all that k-means needs. Clusters are numbered from 1 by first appearance.
    """
    values_df = df.select(
        *(
            value.cast("double").alias(f"c{i}")
            for i, value in enumerate(columns.values())
        )
    )
    row_idx, col_idx = np.triu_indices(len(columns))
    terms = [f"c{a}" if a == b else f"(c{a} - c{b})" for a, b in zip(row_idx, col_idx)]
    num_rows, *sums = values_df.selectExpr(
        "count(*)", *(f"sum({term} * {term})" for term in terms)
    ).first()
    result = []
    if num_rows:
        distances = np.zeros((len(columns), len(columns)))
        distances[row_idx, col_idx] = distances[col_idx, row_idx] = sums
        norms = np.sqrt(distances.diagonal()).tolist()
        np.fill_diagonal(distances, 0)
        labels = _cluster_by_distances(distances, k, max_iter).tolist()
        cluster_ids = {
            label: cluster_id
            for cluster_id, label in enumerate(dict.fromkeys(labels), start=1)
        }
        result = [
            (name, norm, cluster_ids[label])
            for name, norm, label in zip(columns, norms, labels)
        ]
    return create_local_dataframe(
        df.sparkSession, result, "column_name string, norm double, cluster int"
    )
