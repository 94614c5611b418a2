"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``: bigint ids).

    Every round hooks each node to its smallest neighbour (or itself) in an order
    that changes with the round, then replaces links by links between those
    hooks. Stars collapse in a round or two and long chains shrink by a constant
    share, so the number of rounds grows with the logarithm of the longest
    chain. A node of very many links costs no task more than others: minima are
    taken before the shuffle. Each round is written to the shared work folder,
    so a lost executor repeats little. The component id is one of its nodes.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links-0")
    labels, turn = None, 0
    while labels is None or not edges.isEmpty():
        turn += 1
        order = F.lit((0x9E3779B97F4A7C15 * turn) & 0x7FFFFFFFFFFFFFFF)
        both = edges.select("a", "b").union(edges.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.col("b").bitwiseXOR(order)).alias("other"))
        hook = F.least("other", F.col("node").bitwiseXOR(order)).bitwiseXOR(order)
        hooks = stored(nearest.select("node", hook.alias("hook")), f"hooks-{turn}")
        if labels is None:
            labels = hooks.withColumnRenamed("hook", "component")
        else:
            moved = hooks.select(F.col("node").alias("component"), "hook")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("hook", "component").alias("component")
            )
        labels = stored(labels, f"labels-{turn}")
        a_hooks, b_hooks = (hooks.select(F.col("node").alias(c), F.col("hook").alias(f"{c}_hook")) for c in "ab")
        moved = edges.join(a_hooks, "a").join(b_hooks, "b").where("a_hook <> b_hook")
        edges = stored(
            moved.select(F.least("a_hook", "b_hook").alias("a"), F.greatest("a_hook", "b_hook").alias("b")).distinct(),
            f"links-{turn}",
        )
    return labels
