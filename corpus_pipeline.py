"""The corpus pipeline: raw documents to packed training sequences in five stages.

Every stage takes the documents that the one before it kept. ``run`` stores
each stage's result in the session's shared work folder and reads it again, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import jobs, near_duplicates, packing, pairwise_ranking, repeated_lines, robust_outliers
from settlekit.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the base rules or lie far from the bulk of their language and source."""
    return robust_outliers.keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents below the quality threshold learned from the labelled raw documents."""
    model = pairwise_ranking.fit(jobs.read(spark, folder, "documents"), jobs.read(spark, folder, "labels"))
    return pairwise_ranking.keep_good_documents(docs, model)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that many documents share; ``n_chars`` follows the new text."""
    kept = repeated_lines.drop_shared_lines(docs, into="remaining_text")
    new = {"text": F.col("remaining_text"), "n_chars": F.length("remaining_text").cast("bigint")}
    return kept.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each_group(docs, words=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    out = work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
