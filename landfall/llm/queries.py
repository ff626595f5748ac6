"""Queries that run each operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.embedding_dedup import EmbeddingDuplicates
from landfall.llm.frames import settle
from landfall.llm.mixing import Mix, cyclic_weights
from landfall.llm.near_dedup import NearDuplicates
from landfall.llm.pieces import PieceModel
from landfall.llm.quality import QualityModel, compute_document_statistics
from landfall.llm.substring_dedup import remove_duplicate_spans
from landfall.llm.token_counts import TokenCounter
from landfall.llm.token_shards import write_token_shards
from landfall.llm.top_k import quantise, top_k
from landfall.llm.toxicity import ToxicityModel
from landfall.llm.training import in_fold
from landfall.llm.words import normalise_whitespace, word_count
from landfall.runtime import new_scratch_path
from landfall.sources import files

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(files.join(sf_dir, f"{table_name}.parquet"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word spans found in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_spans(read_table(spark, sf_dir, "documents"))
    digest = F.sha2(normalise_whitespace(F.col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component within its label (cosine threshold 0.93)."""
    return EmbeddingDuplicates(threshold=0.93).components(
        read_table(spark, sf_dir, "embeddings")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, using each document at most twice."""
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = settle(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mix = Mix.plan(doc_sizes, F.col("size"), cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE)
    return mix.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with components quantised to 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantise(F.col("embedding"), 64)
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using weighted five-word shingles and a similarity threshold of 0.8."""
    return NearDuplicates().classes(read_table(spark, sf_dir, "documents"))


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to shared storage as shards of shuffled 2,048-token sequences and return the shard index."""
    docs = read_table(spark, sf_dir, "documents")
    return write_token_shards(
        docs, PieceModel.load(spark, PIECE_MODEL), new_scratch_path(spark, "shards")
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, hashes of its token ids and decoded text, and the number of bytes spanned."""
    encoded = PieceModel.load(spark, PIECE_MODEL).encode(
        read_table(spark, sf_dir, "documents"), round_trip=True
    )
    spanned_bytes = F.try_element_at("ends", F.lit(-1)) - F.try_element_at(
        "starts", F.lit(1)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(spanned_bytes, F.lit(0)).cast("long").alias("spanned_bytes"),
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out one third of the labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    return ToxicityModel.fit(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for one third of the documents are held out from training."""
    scored = toxicity_model(spark, sf_dir).transform(
        read_table(spark, sf_dir, "documents")
    )
    return _apply_threshold(scored, in_fold(1, 3), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality using positive labels only. One fifth of the documents are held out."""
    stats = compute_document_statistics(read_table(spark, sf_dir, "documents"))
    held_out = in_fold(0, 5)
    positive_labels = read_table(spark, sf_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    model = QualityModel.fit(stats.filter(~held_out), positive_labels)
    return _apply_threshold(
        stats.withColumn("score", model.score(F.col("statistics"))),
        held_out,
        QUALITY_THRESHOLD,
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents that exceed the 512-token context."""
    counts = TokenCounter.load(spark, BYTE_TOKENIZER).count(
        read_table(spark, sf_dir, "documents")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _apply_threshold(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
