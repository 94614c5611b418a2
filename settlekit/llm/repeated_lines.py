"""Removal of lines that many documents share.

A line's key is the line without white space at its ends, A-Z in lower case.
Long keys found in many documents lose all their lines except in the document
with the largest id; the other lines stay, in order. Only hashes of long keys
are shuffled, never lines. Equal keys are found by two independent 64-bit
hashes. The keys of each document are stored once in the shared work folder.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.text_statistics import free_names
from settlekit.session import work_dir

MIN_KEY_LENGTH = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line stripped of white space at both ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _hashed(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def text_lines(text: Column) -> Column:
    """The text split at line feeds; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document that loses lines: ``doc_id`` and ``dropped``, the hashes of the keys it loses."""
    spark = docs.sparkSession
    folder = work_dir(spark, "line-keys")
    keys = F.transform(F.filter(F.transform(text_lines(F.col("text")), line_key), lambda k: F.length(k) >= min_length), _hashed)
    docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(F.array_distinct(keys)).alias("key")).select(
        "doc_id", "key.*"
    ).write.parquet(f"{folder}/keys")
    held = spark.read.parquet(f"{folder}/keys").distinct()
    held.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last")).where(
        F.col("documents") >= min_documents
    ).select("h1", "h2", "last").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    lost = spark.read.parquet(f"{folder}/keys").join(shared, ["h1", "h2"]).where(F.col("doc_id") < F.col("last"))
    return lost.groupBy("doc_id").agg(F.collect_set(F.struct("h1", "h2")).alias("dropped"))


def drop_shared_lines(
    docs: DataFrame, into: str = "kept_text", min_length: int = MIN_KEY_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with the remaining text in the column ``into``; every row comes back.

    Rows with one ``doc_id`` count as one document. Rows without a ``doc_id``
    neither count nor lose lines. A document may lose all its lines and is then
    an empty text. An empty table gives an empty result.
    """
    _, dropped, lost_id = free_names(docs.columns, into, "dropped", "lost_id")
    lost = shared_lines(docs, min_length, min_documents).select(F.col("doc_id").alias(lost_id), F.col("dropped").alias(dropped))
    key = lambda line: line_key(line)
    stays = lambda line: (F.length(key(line)) < min_length) | ~F.array_contains(F.col(dropped), _hashed(key(line)))
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = F.when(F.col(dropped).isNull(), text).otherwise(
        F.array_join(F.filter(text_lines(F.col("text")), stays), "\n")
    )
    n_kept = F.when(F.col(dropped).isNull(), F.size(text_lines(F.col("text")))).otherwise(
        F.size(F.filter(text_lines(F.col("text")), stays))
    )
    return docs.join(lost, docs["doc_id"] == lost[lost_id], "left").select(
        *(docs[c] for c in docs.columns), kept.alias(into), n_kept.cast("bigint").alias(f"{into}_lines")
    )
