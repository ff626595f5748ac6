"""K-means clustering and heatmap data for training users with complete records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.models.kmeans import RowClusters, column_clusters
from landfall.operators.cleaning import (
    dates_to_epoch,
    drop_incomplete_rows,
    drop_marked_rows,
)
from landfall.operators.encoding import Standardizer
from landfall.operators.ordering import number_rows
from landfall.operators.profiling import profile_before_and_after
from landfall.operators.vocabulary import first_seen_vocabulary
from landfall.runtime import checkpoint, new_scratch_path, run_concurrently, write_table
from landfall.schemas import LABEL, ROW_NO, USER_FIELDS, USER_STRING_COLUMNS
from landfall.sources import files
from landfall.sources.inputs import Inputs

CLUSTERS = 3
HEATMAP_BANDS = 100
MATRIX_COLUMNS = tuple(name for name in USER_FIELDS if name != "id")
CLUSTER_FEATURES = tuple(name for name in MATRIX_COLUMNS if name != LABEL)


def build_user_matrix(users: DataFrame) -> DataFrame:
    """Encode complete user records: dates as epoch seconds, strings as per-column codes in first-seen order."""
    complete_users = drop_marked_rows(drop_incomplete_rows(users))
    string_cols = [*USER_STRING_COLUMNS, LABEL]
    return first_seen_vocabulary(complete_users, string_cols, [ROW_NO]).encode(
        dates_to_epoch(complete_users), string_cols
    )


def with_user_clusters(
    matrix: DataFrame, k: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add ``cluster`` and ``squared_distance``, excluding the label and scaling features so dates do not dominate."""
    feature_vector = Standardizer.fit(matrix, CLUSTER_FEATURES).point()
    return RowClusters.fit(matrix, feature_vector, k, seed=seed).assign(
        matrix, feature_vector
    )


def heatmap(
    matrix: DataFrame, features: Sequence[str], num_bands: int = HEATMAP_BANDS
) -> DataFrame:
    """Downsample a matrix to a fixed-size grid of feature means per ``cluster`` and band of consecutive rows."""
    numbered, row_count = number_rows(
        matrix.select(ROW_NO, "cluster", *features), [ROW_NO]
    )
    band = F.expr(f"int(row_index * {num_bands} div {max(row_count, 1)})").alias("band")
    return (
        numbered.groupBy("cluster", band)
        .agg(
            F.count("*").alias("users"), *(F.avg(name).alias(name) for name in features)
        )
        .unpivot(["cluster", "band", "users"], list(features), "feature", "mean_value")
        .select("cluster", "band", "feature", "users", "mean_value")
    )


def run_cluster_users(
    inputs: Inputs, output: str, *, k: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster training users with complete records and write ``assignments``, ``heatmap`` and ``profile``."""
    users = inputs.read("train_users")
    matrix = checkpoint(build_user_matrix(users))

    def write_profile() -> None:
        profile = profile_before_and_after(
            inputs.spark, users.select(*USER_FIELDS), matrix.select(*MATRIX_COLUMNS)
        )
        write_table(profile, files.join(output, "profile"))

    def write_clusters() -> DataFrame:
        clustered = with_user_clusters(matrix, k, seed)
        write_table(heatmap(clustered, MATRIX_COLUMNS), files.join(output, "heatmap"))
        return write_table(
            clustered.select("id", "cluster", "squared_distance"),
            files.join(output, "assignments"),
        )

    return run_concurrently(inputs.spark, write_clusters, write_profile)[0]


def run_cluster_columns(
    inputs: Inputs, output: str, *, k: int = CLUSTERS, scaled: bool = False
) -> DataFrame:
    """Cluster the columns of the user matrix and write the result to ``column_clusters``.

    Unscaled columns cluster by magnitude; ``scaled`` columns cluster by correlation.
    """
    matrix = build_user_matrix(inputs.read("train_users"))
    column_expr = Standardizer.fit(matrix, MATRIX_COLUMNS).scaled if scaled else F.col
    clusters = column_clusters(
        matrix, {name: column_expr(name) for name in MATRIX_COLUMNS}, k
    )
    return write_table(clusters, files.join(output, "column_clusters"))


def run_cluster_destination_mix(
    inputs: Inputs, output: str, *, k: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster the users, excluding the label, and write the ``assignments`` and each cluster's ``destination_mix``."""
    users = inputs.read("train_users").withColumn("country", F.col(LABEL))
    clustered = with_user_clusters(checkpoint(build_user_matrix(users)), k, seed)
    assignments = clustered.select("id", "cluster", "squared_distance", "country")
    cluster_counts = F.array(
        *(F.count_if(F.col("cluster") == cluster + 1) for cluster in range(k))
    )
    share = F.try_divide("users", F.sum("users").over(Window.partitionBy("place")))
    destination_mix = (
        write_table(assignments, files.join(output, "assignments"))
        .groupBy("country")
        .agg(cluster_counts.alias("per_cluster"), F.count("*").alias("country_users"))
        .select(
            "country",
            "country_users",
            F.posexplode("per_cluster").alias("place", "users"),
        )
        .select(
            (F.col("place") + 1).alias("cluster"),
            "country",
            "users",
            "country_users",
            share.alias("share"),
        )
    )
    return write_table(destination_mix, files.join(output, "destination_mix"))


def filter_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows whose ``vector_col`` is non-empty, all finite and of the most frequent length (shortest on ties)."""
    length = F.size(vector_col)
    finite_df = df.filter(
        (length > 0)
        & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    mode_row = (
        finite_df.groupBy(length.alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    return finite_df.filter(length == (mode_row.length if mode_row else 0))


def cluster_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cluster and squared distance to its centroid for each training user with a complete record."""
    return run_cluster_users(
        Inputs(spark, folder), new_scratch_path(spark, "cluster_users")
    )


def cluster_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Group the columns of the unscaled user matrix into three clusters and report their norms."""
    return run_cluster_columns(
        Inputs(spark, folder), new_scratch_path(spark, "cluster_columns")
    )


def cluster_scaled_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Group the columns of the standardized user matrix into three clusters of correlated columns."""
    return run_cluster_columns(
        Inputs(spark, folder),
        new_scratch_path(spark, "cluster_scaled_columns"),
        scaled=True,
    )


def cluster_destination_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of destinations within each user cluster."""
    return run_cluster_destination_mix(
        Inputs(spark, folder), new_scratch_path(spark, "cluster_destination_mix")
    )


def cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each user cluster by its size, sum of squared distances and unscaled feature means."""
    clustered = with_user_clusters(
        checkpoint(build_user_matrix(Inputs(spark, folder).read("train_users")))
    )
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("users"),
        F.sum("squared_distance").alias("squared_distance"),
        *(F.avg(name).alias(name) for name in CLUSTER_FEATURES),
    )


def cluster_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric matrix of complete training records used as input to the clustering jobs."""
    return build_user_matrix(Inputs(spark, folder).read("train_users")).drop(ROW_NO)


def heatmap_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return heatmap data for the user matrix, grouped by sign-up method: first seen, second seen and all others."""
    matrix = build_user_matrix(Inputs(spark, folder).read("train_users"))
    return heatmap(
        matrix.withColumn("cluster", F.least("signup_method", F.lit(CLUSTERS))),
        MATRIX_COLUMNS,
    )


def kmeans_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cluster and squared distance to its centroid for each valid embedding."""
    vectors = filter_valid_vectors(
        Inputs(spark, folder).read("embeddings", ["vec_id", "embedding"]), "embedding"
    )
    embedding = F.col("embedding")
    return (
        RowClusters.fit(vectors, embedding, CLUSTERS)
        .assign(vectors, embedding)
        .drop("embedding")
    )
