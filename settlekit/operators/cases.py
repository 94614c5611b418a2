"""Exceptions grouped into cases that one person settles with the carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.components import connected_components
from settlekit.functions.money import money_sum0
from settlekit.session import work_dir


def linked_exception_cases(exceptions: DataFrame) -> DataFrame:
    """Each exception with its case, the case's number of exceptions and its total impact.

    Exceptions of one order belong together, and so do those with the same
    billing pattern: status, carrier, seller and month of ``first_billed``. Ids
    are compared without case and outer spaces; NULL links nothing. A case holds
    all that such links connect. Its id names its first exception.

    The graph has one node per pattern, not per exception: an order links the
    patterns that occur in it. A pattern of very many exceptions costs no more
    than one of a few.
    """
    spark = exceptions.sparkSession
    folder = work_dir(spark, "exception-cases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    parts = [F.col("recon_status"), F.col("carrier_id"), F.lower(F.trim("seller_id")), F.trunc("first_billed", "month")]
    complete = F.forall(F.array(*(part.isNotNull() for part in parts)), lambda known: known)
    pattern = F.when(complete, F.struct(*(part.alias(f"p{n}") for n, part in enumerate(parts))))
    rows = stored(
        exceptions.select(
            "order_id", "seller_id", "recon_status", "impact_amount",
            F.lower(F.trim("order_id")).alias("order"), pattern.alias("pattern"),
        ),
        "exceptions",
    )
    patterns = rows.where("pattern IS NOT NULL").select("pattern").distinct()
    numbered = rows.join(stored(patterns.withColumn("own", F.monotonically_increasing_id()), "patterns"), "pattern", "left")
    first = numbered.groupBy("order").agg(F.min("own").alias("first")).where("order IS NOT NULL")
    placed = stored(numbered.drop("pattern").join(first, "order", "left"), "placed")
    groups = connected_components(placed.where("own <> first").select(F.col("first").alias("a"), F.col("own").alias("b")))

    # Without any pattern an order is a case of its own, and without an order too, so is the exception.
    alone = F.struct("order", F.when(F.col("order").isNull(), F.col("seller_id")).alias("seller"))
    member = placed.withColumn("node", F.coalesce("own", "first")).join(groups, "node", "left").select(
        "order_id", "seller_id", "recon_status", "impact_amount",
        F.struct(F.coalesce("component", "node").alias("group"), F.when(F.col("node").isNull(), alone).alias("alone")).alias("case"),
    )
    totals = member.groupBy("case").agg(
        F.to_json(F.min(F.struct("order_id", "seller_id"))).alias("case_id"),
        F.count(F.lit(1)).alias("n_exceptions"),
        money_sum0("impact_amount").alias("case_impact"),
    )
    return member.join(totals, "case").select(
        "order_id", "seller_id", "recon_status", "impact_amount", "case_id", "n_exceptions", "case_impact"
    )
