"""Jobs over the document tables: each takes a session and the folder that holds them as Parquet.

Documents have ``doc_id``, ``text``, ``lang`` and ``source``; labels have
``doc_id`` and ``quality``. Tokenizer files are read from ``tokenizers``, a
folder that all executors see, by default the one that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import (
    chunk_recipes,
    frequency_filter,
    near_duplicates,
    packing,
    pairwise_ranking,
    repeated_lines,
    robust_outliers,
    segmentation,
    toxic_spans,
    vector_clusters,
)

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold from 0 to ``folds`` - 1, from a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether base rules and its group's outlier bound keep it."""
    return robust_outliers.quality_verdicts(read(spark, folder, "documents"))


def segmentation_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The three best segmentations of every document: log-probability, number and checksum of the ids."""
    found = segmentation.n_best_segmentations(read(spark, folder, "documents"), tokenizer_file(PIECE_MODEL, tokenizers))
    return found.select(
        "doc_id", "rank", "log_probability", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packing_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file(PACKING_TOKENIZER, tokenizers))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles; the smallest id of a group is kept."""
    found = near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), words=2, percent=80)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts up to white space; the smallest id of a group is kept."""
    return chunk_recipes.duplicate_recipes(read(spark, folder, "documents"))


def language_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    return frequency_filter.language_scores(read(spark, folder, "documents"), fold(F.col("doc_id")) != 1)


def quality_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels of four fifths of them."""
    docs = read(spark, folder, "documents")
    model = pairwise_ranking.fit(docs, read(spark, folder, "labels").where(fold(F.col("doc_id")) != 0))
    return pairwise_ranking.score_documents(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= pairwise_ranking.CUT).cast("int").alias("predicted"),
    )


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them go because many documents share them, and a digest of the rest."""
    kept = repeated_lines.drop_shared_lines(read(spark, folder, "documents").select("doc_id", "text"))
    lines = F.size(repeated_lines.text_lines(F.col("text"))).cast("bigint")
    return kept.select(
        "doc_id",
        lines.alias("n_lines"),
        (lines - F.col("kept_text_lines")).alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    return segmentation.token_counts(read(spark, folder, "documents"), tokenizer_file(PIECE_MODEL, tokenizers))


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with its cluster's inertia and a digest of the centroid."""
    found, model = vector_clusters.cluster_vectors(read(spark, folder, "embeddings"))
    inertia = model.inertia if model else []
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in model.centroids] if model else []
    of_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster(inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of three quarters of them, and its number of toxic spans."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxic_spans.fit(docs, read(spark, folder, "labels").where(~held_out))
    return toxic_spans.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxic_spans.CUT).cast("int").alias("predicted"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )
