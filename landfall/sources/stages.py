"""Resumable job stages. Completed stages are skipped on restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from landfall.sources import files


@dataclass(frozen=True)
class StageRunner:
    """Runs stages that write under ``output``, tracking their completion by input ``fingerprint``."""

    spark: SparkSession
    output: str
    fingerprint: str

    def once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` to overwrite stage ``name`` unless it is complete for these inputs, and return its path.

        The completion marker is stored in the stage's directory, so starting an overwrite also removes the marker.
        """
        path = files.join(self.output, name)
        marker_path = files.join(path, f"_FINISHED-{self.fingerprint}")
        if not (
            files.exists(self.spark, marker_path)
            and files.is_write_complete(self.spark, path)
        ):
            write_fn(path)
            files.write_json_atomic(self.spark, marker_path, {"stage": name})
        return path
