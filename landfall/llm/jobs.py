"""One job per operator. Each reads a directory of Parquet tables and writes its full result to a new directory."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.embedding_dedup import EmbeddingDuplicates
from landfall.llm.frames import settle
from landfall.llm.mixing import Mix, cyclic_weights, named_weights
from landfall.llm.near_dedup import NearDuplicates
from landfall.llm.pieces import PieceModel
from landfall.llm.quality import (
    QualityModel,
    QualitySettings,
    compute_document_statistics,
)
from landfall.llm.queries import (
    BYTE_TOKENIZER,
    QUALITY_THRESHOLD,
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
)
from landfall.llm.substring_dedup import WINDOW_WORDS, remove_duplicate_spans
from landfall.llm.token_counts import TokenCounter
from landfall.llm.token_shards import write_token_shards
from landfall.llm.top_k import quantise, top_k
from landfall.llm.toxicity import ToxicityModel, ToxicitySettings
from landfall.llm.training import in_fold, threshold_report
from landfall.llm.words import word_count
from landfall.operators.columns import MissingColumnsError, require_columns
from landfall.options import add_jobs, job_options
from landfall.runtime import build_session
from landfall.sources import files
from landfall.sources.inputs import Inputs


def _read_table(inputs: Inputs, table: str, *columns: str) -> DataFrame:
    df = inputs.spark.read.parquet(inputs.path(table))
    require_columns(df, columns, table)
    return df


def _read_documents(inputs: Inputs, *columns: str) -> DataFrame:
    return _read_table(inputs, "documents", "doc_id", "text", *columns)


def _read_labels(inputs: Inputs, label_col: str) -> DataFrame:
    return _read_table(inputs, "labels", "doc_id", label_col)


def _fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> QualityModel:
    return QualityModel.fit(
        compute_document_statistics(docs),
        labels.filter(F.col("quality") == 1),
        settings,
    )


def _save_model_and_report(
    model: ToxicityModel | QualityModel,
    docs: DataFrame,
    holdout_labels: DataFrame,
    label_col: str,
    output: str,
) -> DataFrame:
    """Save the model, evaluate it on ``holdout_labels`` and write the metrics to the ``report`` subdirectory."""
    model.save(docs.sparkSession, output)
    scored = model.transform(docs.join(holdout_labels, "doc_id", "semi"))
    return settle(
        threshold_report(scored, holdout_labels, label_col),
        files.join(output, "report"),
    ).orderBy("threshold")


def run_fit_toxicity(
    inputs: Inputs,
    output: str,
    *,
    folds: int = 5,
    rows_per_class: int = ToxicitySettings.rows_per_class,
) -> DataFrame:
    """Train and save a toxicity model, holding out one of ``folds`` to report precision and recall per threshold."""
    docs = _read_documents(inputs)
    labels = _read_labels(inputs, "toxic")
    is_holdout = in_fold(0, folds)
    model = ToxicityModel.fit(
        docs, labels.filter(~is_holdout), ToxicitySettings(rows_per_class)
    )
    return _save_model_and_report(
        model, docs.filter(is_holdout), labels.filter(is_holdout), "toxic", output
    )


def run_fit_quality(
    inputs: Inputs,
    output: str,
    *,
    folds: int = 5,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Train and save a quality model, holding out one of ``folds`` to report precision and recall per threshold."""
    docs = _read_documents(inputs)
    labels = _read_labels(inputs, "quality")
    is_holdout = in_fold(0, folds)
    model = _fit_quality(docs.filter(~is_holdout), labels, settings)
    return _save_model_and_report(
        model, docs.filter(is_holdout), labels.filter(is_holdout), "quality", output
    )


def run_score_toxicity(
    inputs: Inputs,
    output: str,
    *,
    model: str = "",
    threshold: float = TOXICITY_THRESHOLD,
    rows_per_class: int = ToxicitySettings.rows_per_class,
) -> DataFrame:
    """Write the documents with their toxicity ``score`` and a ``kept`` flag.

    ``model`` is a directory written by fit-toxicity. If omitted, a model is trained on ``labels``.
    """
    docs = _read_documents(inputs)
    if model:
        classifier = ToxicityModel.load(inputs.spark, model)
    else:
        classifier = ToxicityModel.fit(
            docs, _read_labels(inputs, "toxic"), ToxicitySettings(rows_per_class)
        )
    return settle(
        classifier.transform(docs).withColumn("kept", F.col("score") < threshold),
        output,
    )


def run_score_quality(
    inputs: Inputs,
    output: str,
    *,
    model: str = "",
    threshold: float = QUALITY_THRESHOLD,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Write the documents with their quality ``score`` and a ``kept`` flag.

    ``model`` is a directory written by fit-quality. If omitted, a model is trained on the positives in ``labels``.
    """
    docs = _read_documents(inputs)
    if model:
        classifier = QualityModel.load(inputs.spark, model)
    else:
        classifier = _fit_quality(docs, _read_labels(inputs, "quality"), settings)
    return settle(
        classifier.transform(docs).withColumn("kept", F.col("score") >= threshold),
        output,
    )


def run_drop_near_duplicates(
    inputs: Inputs, output: str, *, finder: NearDuplicates = NearDuplicates()
) -> DataFrame:
    """Write the document with the smallest id in each near-duplicate cluster."""
    return settle(finder.keep_one_per_class(_read_documents(inputs)), output)


def run_cut_repeats(
    inputs: Inputs, output: str, *, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove passages that occur in an earlier document, and write the documents along with the removed spans."""
    return settle(remove_duplicate_spans(_read_documents(inputs), window), output)


def run_mix_sources(
    inputs: Inputs,
    output: str,
    *,
    weights: str = "",
    share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources by word count and write each document as many times as it is sampled.

    ``weights`` has the form ``books=3,web=1``; unlisted sources are excluded. If omitted, sources are weighted equally.
    """
    by_source = {
        name: float(weight)
        for name, _, weight in (
            part.rpartition("=") for part in weights.split(",") if part
        )
    }
    weight_fn = named_weights(by_source) if by_source else cyclic_weights([1])
    mix = Mix.plan(
        _read_documents(inputs, "source"),
        word_count(F.col("text")),
        weight_fn,
        share,
        max_epochs,
        seed=seed,
    )
    return settle(mix.rows(), output)


def run_encode_pieces(
    inputs: Inputs, output: str, *, model: str = PIECE_MODEL, tokenizers: str = ""
) -> DataFrame:
    """Write the documents with their piece ``ids`` and each piece's byte span."""
    return settle(
        PieceModel.load(inputs.spark, model, tokenizers).encode(
            _read_documents(inputs)
        ),
        output,
    )


def run_count_tokens(
    inputs: Inputs, output: str, *, model: str = BYTE_TOKENIZER, tokenizers: str = ""
) -> DataFrame:
    """Write each document's byte count and byte-level BPE token count."""
    return settle(
        TokenCounter.load(inputs.spark, model, tokenizers).count(
            _read_documents(inputs)
        ),
        output,
    )


def run_write_shards(
    inputs: Inputs,
    output: str,
    *,
    model: str = PIECE_MODEL,
    tokenizers: str = "",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
) -> DataFrame:
    """Write the documents as shuffled binary token shards. An interrupted run resumes where it left off."""
    tokenizer = PieceModel.load(inputs.spark, model, tokenizers)
    return write_token_shards(
        _read_documents(inputs),
        tokenizer,
        output,
        sequence_length,
        shard_sequences,
        key,
    )


def run_group_embeddings(
    inputs: Inputs, output: str, *, finder: EmbeddingDuplicates = EmbeddingDuplicates()
) -> DataFrame:
    """Write each embedding's near-duplicate count within its label, and its connected component."""
    return settle(
        finder.components(
            _read_table(inputs, "embeddings", "vec_id", "embedding", "label")
        ),
        output,
    )


def run_search_embeddings(
    inputs: Inputs,
    output: str,
    *,
    queries: str = "embeddings",
    k: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Write the top ``k`` embeddings by inner product for each row of the ``queries`` table.

    Components are rounded down to multiples of 1 / ``scale``. Self-matches are excluded when the embeddings table is
    also the query table.
    """
    query_vectors, vectors = (
        _read_table(inputs, table, "vec_id", "embedding").withColumn(
            "embedding", quantise(F.col("embedding"), scale)
        )
        for table in (queries, "embeddings")
    )
    return settle(
        top_k(query_vectors, vectors, k, skip_own_id=queries == "embeddings"), output
    )


JOBS: tuple[Callable[..., DataFrame], ...] = (
    run_fit_toxicity,
    run_fit_quality,
    run_score_toxicity,
    run_score_quality,
    run_drop_near_duplicates,
    run_cut_repeats,
    run_mix_sources,
    run_encode_pieces,
    run_count_tokens,
    run_write_shards,
    run_group_embeddings,
    run_search_embeddings,
)


def main(argv: Sequence[str] | None = None) -> int:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder with the tables as <table>.parquet"
    )
    common_parser.add_argument(
        "--output", required=True, help="new folder for the result"
    )
    parser = argparse.ArgumentParser(
        prog="landfall.llm", description="Corpus preparation jobs on Spark."
    )
    add_jobs(parser, JOBS, common_parser)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        # Fail fast: Spark also rejects an existing output directory, but only after most of the work is done.
        if args.job is not run_write_shards and files.exists(spark, args.output):
            raise FileExistsError(f"{args.output} exists; choose another output")
        args.job(Inputs(spark, args.input), args.output, **job_options(args)).show()
    except (MissingColumnsError, FileNotFoundError, FileExistsError) as error:
        print(f"landfall.llm: {error}", file=sys.stderr)
        return 1
    return 0
