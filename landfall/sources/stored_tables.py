"""Incremental Parquet tables with idempotent writes, safe to retry after a failure.

Each numbered batch (a "step") is written to its own directory and is committed once Spark writes its ``_SUCCESS``
marker, so readers never see a partial batch. A replayed batch is skipped, and an interrupted one is rewritten. Each
table supports a single writer. Old data is never deleted here: ``superseded`` lists directories that are safe to remove.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.runtime import write_table
from landfall.sources import files


def _step_name(batch_id: int) -> str:
    return f"step-{batch_id:010d}"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with tiered compaction.

    Every ``fan_in`` batches are compacted into one directory, every ``fan_in`` of those into a larger one, and so on.
    Both the directories opened per read and the rewrites per row grow logarithmically with the number of batches.
    """

    spark: SparkSession
    path: str
    fan_in: int = 16

    def _live_steps(self) -> dict[int, str]:
        """Return the committed directories not superseded by compaction, keyed by the last batch ID in each."""
        active_batches, min_covered_id = {}, math.inf
        for name in reversed(files.list_names(self.spark, self.path)):
            match = re.fullmatch(r"step-(\d+)(?:-from-(\d+))?", name)
            batch_dir = files.join(self.path, name)
            if (
                match
                and int(match[1]) < min_covered_id
                and files.is_write_complete(self.spark, batch_dir)
            ):
                active_batches[int(match[1])], min_covered_id = batch_dir, int(
                    match[2] or match[1]
                )
        return active_batches

    def append(self, df: DataFrame, batch_id: int) -> None:
        active_batches, span = self._live_steps(), 1
        if batch_id <= max(active_batches, default=-1):
            return
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        name = _step_name(batch_id)
        dirs_to_compact = [
            batch_dir
            for last_id, batch_dir in active_batches.items()
            if last_id > batch_id - span
        ]
        if dirs_to_compact:
            name = f"{name}-from-{batch_id + 1 - span}"
            df = df.unionByName(self.spark.read.parquet(*dirs_to_compact))
        write_table(df, files.join(self.path, name))

    def read(self) -> DataFrame | None:
        """Return all committed rows, or None if no batch has been committed."""
        active_batches = self._live_steps()
        return (
            self.spark.read.parquet(*active_batches.values())
            if active_batches
            else None
        )

    def superseded(self) -> list[str]:
        """List directories superseded by compaction. Only readers that started before it may still need them."""
        active_dirs = set(self._live_steps().values())
        batch_dirs = (
            files.join(self.path, name)
            for name in files.list_names(self.spark, self.path)
            if name > "step-"
        )
        return [
            batch_dir
            for batch_dir in batch_dirs
            if batch_dir not in active_dirs and batch_dir < max(active_dirs, default="")
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key, in which each batch upserts rows.

    A batch writes only its changed rows, so its cost is independent of the table size. Once a read would have to
    merge ``snapshot_every`` directories, the changes are compacted into one. A full snapshot is written instead only
    if the changes have reached half the size of the previous snapshot.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def _live_steps(self) -> list[tuple[int, str]]:
        """Return the latest committed snapshot and later committed batches not yet superseded, oldest first."""
        active_batches = []
        suffix_pattern = "snapshot|folded|changes"
        for name in reversed(files.list_names(self.spark, self.path)):
            match = re.fullmatch(rf"step-(\d+)-({suffix_pattern})", name)
            batch_dir = files.join(self.path, name)
            if match and files.is_write_complete(self.spark, batch_dir):
                active_batches.insert(0, (int(match[1]), batch_dir))
                if match[2] == "snapshot":
                    break
                if match[2] == "folded":
                    suffix_pattern = "snapshot"
        return active_batches

    def next_step(self) -> int:
        active_batches = self._live_steps()
        return active_batches[-1][0] + 1 if active_batches else 0

    def read(self) -> DataFrame | None:
        """Return the latest row for each key, or None if no batch has been committed."""
        batch_dirs = [batch_dir for _, batch_dir in self._live_steps()]
        if not batch_dirs:
            return None
        snapshot_df = self.spark.read.parquet(batch_dirs[0])
        if len(batch_dirs) == 1:
            return snapshot_df
        return self._overlay(
            snapshot_df,
            self._newest(self.spark.read.parquet(*batch_dirs[1:])).drop("_step"),
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key, unless ``batch_id`` is already committed."""
        active_batches = self._live_steps()
        if active_batches and batch_id <= active_batches[-1][0]:
            return
        batch_dirs = [batch_dir for _, batch_dir in active_batches]
        changes_df = df.withColumn("_step", F.lit(batch_id).cast("long"))
        get_size = partial(files.size, self.spark)
        if active_batches and len(active_batches) < self.snapshot_every:
            suffix, output_df = "changes", changes_df
        elif batch_dirs[1:] and 2 * sum(map(get_size, batch_dirs[1:])) < get_size(
            batch_dirs[0]
        ):
            suffix = "folded"
            output_df = self._newest(
                changes_df.unionByName(self.spark.read.parquet(*batch_dirs[1:]))
            )
        else:
            suffix = "snapshot"
            output_df = self._overlay(self.read(), df) if active_batches else df
        write_table(
            output_df, files.join(self.path, f"{_step_name(batch_id)}-{suffix}")
        )

    def accumulate(
        self,
        partials_df: DataFrame,
        batch_id: int,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge partial aggregates into the stored rows by key, using an aggregate such as ``sum`` for each column."""
        current_df = self.read()
        if current_df is not None:
            partials_df = partials_df.unionByName(
                current_df.join(
                    partials_df.select(*self.keys).distinct(), list(self.keys), "semi"
                )
            )
        self.upsert(
            partials_df.groupBy(*self.keys).agg(
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
            ),
            batch_id,
        )

    def superseded(self) -> list[str]:
        """List directories older than the latest snapshot. Only readers that started before it may still need them."""
        active_batches = self._live_steps()
        names = files.list_names(self.spark, self.path) if active_batches else []
        return [
            files.join(self.path, name)
            for name in names
            if "step-" < name < _step_name(active_batches[0][0])
        ]

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in changes_df.columns if name not in self.keys)
        )
        return (
            changes_df.groupBy(*self.keys)
            .agg(F.max_by(values, "_step").alias("row"))
            .select(*self.keys, "row.*")
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df.select(*self.keys), list(self.keys), "anti")
            .unionByName(updates_df)
            .select(*base_df.columns)
        )
