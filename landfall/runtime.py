"""Spark session setup, shared scratch storage, and safe conversion between DataFrames and Python values."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from landfall.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model training runs hundreds of short Python passes. Reduce the per-pass overhead of connecting to the worker
    # and of reallocating memory that the worker released to the OS after the previous pass.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.executorEnv.MALLOC_TOP_PAD_": str(64 * 2**20),
    # A task's partial sums take a few megabytes, which by default would be stored as a block and fetched separately.
    "spark.task.maxDirectResultSize": "16m",
    # Per-user streaming state never expires, so it must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Config key for the maximum bytes that one model component (e.g. its classes or bins) may use in a single process.
MEMORY_BUDGET_KEY = "spark.landfall.memoryBudget"
_DEFAULT_MEMORY_BUDGET = 2**30


class MemoryBudgetExceededError(RuntimeError):
    """Raised when data that must fit in a single process exceeds the memory budget."""


class Measured(NamedTuple):
    frame: DataFrame
    rows: int
    bytes: int


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("landfall").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = files.join(
            tempfile.gettempdir(), f"landfall-{uuid.uuid4().hex}"
        )
        files.make_temporary_folder(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory that is deleted when the application exits."""
    scratch_dir = files.join(get_checkpoint_dir(spark), f"landfall-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, scratch_dir)
    return files.join(scratch_dir, name)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, preserving its partitions and their order."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any previous table at ``path``, and return the written table."""
    files.create_overwrite_writer(frame, path, partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table so that downstream reads benefit from column pruning."""
    return write_table(frame, new_scratch_path(frame.sparkSession, "stage"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _estimate_value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        # An 8-byte number takes at least two characters in JSON, hence the factor of 4.
        return 8 + 4 * F.zeroifnull(F.octet_length(F.to_json(field.name))).cast("long")
    return F.lit(8)


def measure(frame: DataFrame) -> Measured:
    """Checkpoint ``frame`` unless it is local, then compute its row count and estimated size on the executors."""
    materialized_df = frame if frame.isLocal() else checkpoint(frame)
    renamed_df = materialized_df.toDF(
        *(f"column_{index}" for index in range(len(frame.columns)))
    )
    row_bytes = sum(
        map(_estimate_value_bytes, renamed_df.schema), F.lit(0).cast("long")
    )
    return Measured(
        materialized_df,
        *renamed_df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).collect()[0],
    )


def check_memory_budget(
    spark: SparkSession, required_bytes: int, description: str
) -> None:
    """Raise ``MemoryBudgetExceededError`` if ``required_bytes`` exceeds the session's ``MEMORY_BUDGET_KEY`` setting."""
    budget = int(spark.conf.get(MEMORY_BUDGET_KEY, str(_DEFAULT_MEMORY_BUDGET)))
    if required_bytes > budget:
        raise MemoryBudgetExceededError(
            f"The {description} take {required_bytes:,} bytes; raise {MEMORY_BUDGET_KEY}, which is {budget:,}"
        )


def collect_bounded(frame: DataFrame, description: str) -> list[Row]:
    """Collect all rows to the driver after checking that they fit the memory budget. Results are never truncated."""
    measured = measure(frame)
    check_memory_budget(frame.sparkSession, measured.bytes, description)
    return measured.frame.collect()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence] | pa.Table, schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
    return spark.createDataFrame(
        rows if rows.num_rows else to_arrow_schema(schema).empty_table(), schema
    )


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that short, independent jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently and return their results in order."""
    return parallel_map(spark, lambda func: func(), funcs, len(funcs))
