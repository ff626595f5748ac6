"""Helpers for small files and directory listings on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Enables the _SUCCESS marker that ``is_write_complete`` checks for. Some clusters disable it.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Data file prefix that distinguishes this library's tables from those written by other Spark jobs.
PART_PREFIX = "part-landfall"
# Files that a completed or interrupted write by this library can leave. Markers and sidecar files start with "_".
_MANAGED_FILE_PATTERNS = (f"{PART_PREFIX}-*", "_*", ".*.crc", ".spark-staging-*")


def join(folder: str, *parts: str) -> str:
    """Join parts of a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether ``table_path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(table_path, "_SUCCESS"))


def _is_landfall_table(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> bool:
    """Return whether ``path`` is a directory with only ``create_overwrite_writer`` output, including its partitions."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def list_matching(*patterns: str):
        return fs.listStatus(
            hadoop_path,
            spark._jvm.org.apache.hadoop.fs.GlobFilter("{" + ",".join(patterns) + "}"),
        )

    partitions = list_matching(f"{partition_by}=*") if partition_by else []
    if fs.isFile(hadoop_path) or len(list_matching(*_MANAGED_FILE_PATTERNS)) + len(
        partitions
    ) < len(fs.listStatus(hadoop_path)):
        return False
    return all(
        _is_landfall_table(spark, join(path, partition.getPath().getName()))
        for partition in partitions
    )


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Create a writer that overwrites any table this library previously wrote to ``path``.

    Raises ``FileExistsError`` if ``path`` holds anything else, such as another application's table, and leaves it as is.
    """
    spark = df.sparkSession
    if exists(spark, path) and not _is_landfall_table(spark, path, partition_by):
        raise FileExistsError(
            f"{path} holds files that are not part of a written table of ours; choose another output"
        )
    options = {SUCCESS_MARKER_KEY: True, "mapreduce.output.basename": PART_PREFIX}
    writer = df.write.mode("overwrite").options(**options)
    return (
        writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
        if partition_by
        else writer
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Raises ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_json_atomic(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a new JSON file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
