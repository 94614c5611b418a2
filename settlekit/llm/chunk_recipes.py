"""Exact duplicates found by comparing recipes of content-defined chunks.

A text, with every run of ASCII white space replaced by one space, is cut where
its own content says so: after the first sentence end that follows
``MIN_CHUNK`` characters, or after ``MAX_CHUNK`` characters. Equal texts are
cut alike, and documents that share passages share chunks. A chunk's identifier
is a 64-bit hash. It is verified against the contents: distinct chunks are
grouped by identifier, and an identifier with more than one content is
replaced by a longer digest. A document's recipe is the ordered list of its
identifiers, and documents are equal when their recipes are. Whole texts are
never shuffled; each distinct chunk is moved once for the check.

All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.session import work_dir

MIN_CHUNK = 512
MAX_CHUNK = 4096


def normalised(text: Column) -> Column:
    """Each run of white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order; together they are the text. An empty text has none."""
    pattern = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?] |.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def duplicate_recipes(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among equal texts. Of repeated rows with that
    id one is kept. Rows without a ``doc_id`` are kept only where no equal text
    has one. Null and empty texts are equal. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "chunk-recipes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    recipes = stored(
        texts.select(
            "doc_id",
            F.transform(chunks(F.col("text")), lambda c: F.xxhash64(c)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "recipes",
    )
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    contents = distinct.groupBy(F.xxhash64("chunk").alias("id")).agg(F.count(F.lit(1)).alias("contents"))
    ambiguous = stored(contents.where("contents > 1").select("id"), "ambiguous")
    longer = F.lit(None).cast("string")
    if not ambiguous.isEmpty():
        doubtful = recipes.select("row", F.explode("recipe").alias("id")).join(ambiguous, "id").select("row").distinct()
        recipes = recipes.join(doubtful.withColumn("doubtful", F.lit(True)), "row", "left")
        longer = F.when(F.col("doubtful"), F.col("text_sha256"))
    recipes = recipes.withColumn("longer", F.coalesce(longer, F.lit("")))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row"))
    groups = recipes.groupBy("recipe", "longer").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    repeated = stored(groups.where("group_size > 1"), "groups")
    return recipes.join(repeated, ["recipe", "longer"], "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
