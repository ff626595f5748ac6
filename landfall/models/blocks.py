"""Iterative aggregation over training data cached on the executors as NumPy blocks.

Boosting and the kernel SVM need hundreds of passes, each of which aggregates over all rows. Caching the blocks in an
RDD makes each pass a single stage with no query planning or data conversion, which roughly halves its fixed
overhead. Lost blocks are recomputed from their lineage like any other partition.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

Sum = TypeVar("Sum")

# Below this many rows, a task's startup overhead exceeds its compute time in a pass.
MIN_ROWS_PER_TASK = 4000
MAX_ROWS_PER_TASK = 500_000
# Approximate number of partial aggregates merged by a single task or by the driver.
FAN_IN = 16
_MAX_TRACKED_OBJECTS = 20_000


def task_count(
    spark: SparkSession, rows: int, least_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Choose a task count that caps the rows per task and uses every core, unless tasks would be too small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / least_rows)
    )
    return max(1, parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each list and a flat array of all their elements."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.value_lengths().fill_null(0).to_numpy(), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return flatten_lists(lists)[1].reshape(len(lists), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def reserialize_unbatched(blocks: RDD) -> RDD:
    """Pickle each block individually. Otherwise ``RDD.zip`` would reserialise both sides on every pass."""
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def keep(blocks: RDD) -> RDD:
    """Persist the blocks unbatched, so they can be zipped without reserialisation."""
    return reserialize_unbatched(blocks).persist(StorageLevel.MEMORY_AND_DISK)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``."""
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(batch.nbytes for batch in buffer) < min_bytes
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


@contextmanager
def cached_blocks(
    frame: DataFrame,
    rows: int,
    key: str,
    pack: Callable[[pa.RecordBatch], Any],
    least_rows: int = MIN_ROWS_PER_TASK,
    batch_bytes: int = 0,
) -> Iterator[RDD]:
    """Repartition ``frame`` by ``key``, convert each batch with ``pack`` and cache the blocks until the context exits.

    ``least_rows`` is the target minimum row count per task. A task's batches are coalesced to reach ``batch_bytes``.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(iter(batches), batch_bytes):
            yield pa.record_batch({"block": [pickle.dumps(pack(batch))]})

    num_partitions = task_count(frame.sparkSession, rows, least_rows)
    packed_df = frame.repartition(num_partitions, key).mapInArrow(
        pack_batches, "block binary"
    )
    blocks = keep(packed_df.rdd.map(lambda row: pickle.loads(row.block)))
    try:
        yield blocks
    finally:
        blocks.unpersist()


class _PickleByValue:
    """Uses cloudpickle to include a value's functions and classes, which a broadcast would pickle by reference."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def shipped(context: SparkContext, *functions: Callable) -> Iterator[list[Callable]]:
    """Broadcast ``functions`` and yield proxies, so their code and bound arguments are not resent on every pass."""
    broadcast = context.broadcast(_PickleByValue(functions))

    def call(index: int, *args: Any, **kwargs: Any) -> Any:
        return broadcast.value[index](*args, **kwargs)

    try:
        yield [partial(call, index) for index in range(len(functions))]
    finally:
        broadcast.destroy()


def freeze_imports() -> None:
    """Exclude existing objects from garbage collection once too many are tracked.

    A Python worker runs GC after every task, and traversing its imported modules takes longer than a short pass.
    """
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.freeze()


def aggregate_blocks(
    blocks: RDD, map_fn: Callable[[Any], Sum], merge_fn: Callable[[list[Sum]], Sum]
) -> Sum:
    """Apply ``map_fn`` to every block and combine with ``merge_fn``, first per partition, then by tree aggregation."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    # Sparse aggregates merge faster in bulk, but any left unmerged must be shuffled to the next tree level.
    max_buffered = FAN_IN if depth == 1 else 2

    def merge_partials(partials: list[Sum]) -> list[Sum]:
        return [merge_fn(partials)] if len(partials) > 1 else partials

    def accumulate(acc: list[Sum], partials: list[Sum]) -> list[Sum]:
        return (
            acc + partials
            if len(acc + partials) <= max_buffered
            else merge_partials(acc + partials)
        )

    def aggregate_partition(partition: Iterable[Any]) -> Iterator[list[Sum]]:
        freeze_imports()
        yield merge_partials(
            reduce(accumulate, ([map_fn(block)] for block in partition), [])
        )

    return merge_partials(
        blocks.mapPartitions(aggregate_partition).treeAggregate(
            [], accumulate, accumulate, depth
        )
    )[0]
