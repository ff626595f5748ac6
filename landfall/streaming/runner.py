"""Read input tables as streams and process their micro-batches with foreachBatch."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from landfall.operators.cleaning import nans_to_null
from landfall.operators.columns import require_columns
from landfall.runtime import cached
from landfall.schemas import TABLE_SCHEMAS
from landfall.sources import files
from landfall.sources.inputs import Inputs

# Per-type sentinel values that never occur in the data. Spark substitutes them for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent column 5f0c1e7a9b3d4c68'",
    "bigint": "-9223372036854770001L",
    "int": "-2147480001",
    "double": "-1.7976931348620001E308D",
    "date": "DATE '9999-07-13'",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. If ``poll_seconds`` is 0, the stream stops once caught up; otherwise it polls for new files."""

    files_per_batch: int = 1000
    poll_seconds: int = 0


def _with_sentinel_default(field: StructField) -> StructField:
    return StructField(
        field.name,
        field.dataType,
        metadata={
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        },
    )


def _require_column(field: StructField) -> Column:
    value = F.col(field.name)
    error = F.concat("_metadata.file_path", F.lit(f" lacks the column {field.name}"))
    is_missing = value == F.expr(
        _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    )
    return F.when(is_missing, F.raise_error(error)).otherwise(value).alias(field.name)


def read_stream(
    inputs: Inputs, table: str, columns: Sequence[str], trigger_config: Pace
) -> DataFrame:
    """Stream the Parquet files of ``table`` using its declared schema, converting NaN to null.

    Spark normally reads missing columns as null. Instead, the first file is validated up front, and a later file with a
    missing column fails its micro-batch before anything is written. The stream can resume once that file is fixed.
    """
    if inputs.format != "parquet":
        raise ValueError("Streams read Parquet inputs only")
    path = inputs.path(table)
    while (
        is_empty := inputs.spark.read.load(path, "binaryFile").isEmpty()
    ) and trigger_config.poll_seconds:
        time.sleep(trigger_config.poll_seconds)
    if not is_empty:
        require_columns(inputs.spark.read.parquet(path), columns, path)
    if files.is_file(inputs.spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob matching only that file.
        path = re.sub(r"[^/]+$", lambda match: "{" + match[0] + "}", path)
    schema = StructType(
        [_with_sentinel_default(TABLE_SCHEMAS[table][name]) for name in columns]
    )
    reader = inputs.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # With the default maxFileAge, Spark skips files modified more than a week before the newest file.
    return nans_to_null(
        reader.option("maxFileAge", "36500d")
        .parquet(path)
        .select(*map(_require_column, schema))
    )


def run_stream(
    stream_df: DataFrame,
    output: str,
    trigger_config: Pace,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its batch ID, resuming from the checkpoint under ``output``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only updates its state when the batch is computed, so materialize it even if it was already written.
        with cached(batch_df):
            batch_df.count()
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    checkpoint_path = files.join(output, "checkpoint")
    query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(
        stream_df.sparkSession, files.join(checkpoint_path, "commits")
    ):
        raise FileNotFoundError(
            f"No input file has arrived yet, so there is no table under {output}"
        )
