"""Small synthetic test corpora. The words are meaningless, and the insults do not target anyone."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "row",
        "node",
        "root",
        "version",
        "bucket",
        "draw",
        "toxic",
        "first",
        "count",
        "digest",
        "anchor",
    ),
    *(
        "spans",
        "tape",
        "weight",
        "offset",
        "block",
        "bytes",
        "place",
        "map",
        "statistics",
        "trusted",
    ),
    *("_found", "_fields", "_place", "_other", "_statistics", "a.b"),
)
# Text fragments that commonly expose tokenizer bugs.
EDGE_CASE_FRAGMENTS = (
    *(
        "'",
        "s",
        "re",
        "ll",
        "l",
        "v",
        "e",
        "t",
        "the",
        "a",
        "A",
        "1",
        "23",
        "!",
        "-",
        ".",
    ),
    *(" ", " ", "  ", "\n", "\r", "\t", "\x00", "\x1c", "\x85", "\xa0", "　", "​"),
    *(
        "é",
        "é",
        "語",
        "😀",
        "𐐀",
        "Ⅳ",
        "ﬁ",
        "ｶﾞ",
        "▁",
        "�",
        "<|endoftext|>",
        "<|",
        "<s>",
        "<0x41>",
    ),
)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_edge_case_texts(
    count: int, max_fragments: int = 60, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return create_local_dataframe(spark, rows, schema).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )


def preserves_input_columns(df: DataFrame, rows: Sequence) -> bool:
    return set(CONFLICTING_COLUMNS) <= set(df.columns) and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS
    )


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
