"""From raw documents to a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Run it as ``python corpus_pipeline.py --input FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import settle, load_or_compute
from landfall.llm.mixing import Mix, cyclic_weights
from landfall.llm.near_dedup import NearDuplicates
from landfall.llm.pieces import PieceModel
from landfall.llm.queries import (
    MIX_SHARE,
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    toxicity_model,
)
from landfall.llm.substring_dedup import remove_duplicate_spans
from landfall.llm.words import word_count
from landfall.runtime import build_session
from landfall.sources import files
from landfall.sources.inputs import Inputs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return docs.filter(toxicity_model(spark, sf_dir).score() < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Rows with no words or no id are kept."""
    return NearDuplicates().keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and update ``n_chars``.

    Documents with all their words removed are dropped. Those with nothing removed are unchanged, even if empty.
    """
    deduped_df = remove_duplicate_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    retained_df = deduped_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source weights. Texts with no words are excluded."""
    return Mix.plan(
        docs, word_count(F.col("text")), cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE
    ).rows()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, adding token ``ids``, their byte spans, and whether the round trip is lossless.

    Null text is treated as empty.
    """
    encoded_df = PieceModel.load(spark, PIECE_MODEL).encode(docs, round_trip=True)
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(metrics).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = settle(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``output`` so that a restart skips completed stages.

    The checkpoint directory is keyed by a fingerprint of the input files. If they change, all stages rerun in a new one.
    """
    docs = read_table(spark, sf_dir, "documents")
    run_dir = files.join(
        output, f"inputs-{Inputs(spark, sf_dir).fingerprint('documents', 'labels')}"
    )
    for index, (name, stage_fn) in enumerate(STAGES, 1):
        docs = load_or_compute(
            spark,
            files.join(run_dir, f"{index}-{name}"),
            partial(stage_fn, spark, docs, sf_dir),
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder under which the stages write"
    )
    arguments = parser.parse_args()
    run_with_checkpoints(build_session(), arguments.input, arguments.output).show()
