"""Global positions and exact quantiles without a single-task window.

A window with no ``partitionBy`` moves every row into one task. These helpers
instead range-partition the rows, materialise them once with ``checkpoint()``
so the partition assignment is fixed, and add per-partition offsets that come
from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.session import checkpoint_root


def _ranged(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True)


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be a total order."""
    ranged = _ranged(df, order)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: the running total of earlier partitions.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    joined = ranged.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    return joined.withColumn(out, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).drop(
        "_pid", "_mid", "_first", "_offset"
    )


def with_weighted_start(
    df: DataFrame, order: Sequence[Column], weight: str, out: str = "start"
) -> DataFrame:
    """Add the total ``weight`` of all rows before each row in ``order`` (0-based start)."""
    ranged = _ranged(df, order)
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_w").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    within = Window.partitionBy("_pid").orderBy(F.col("_mid")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    started = ranged.withColumn("_before", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    joined = started.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return joined.withColumn(out, F.col("_offset") + F.col("_before")).drop(
        "_pid", "_mid", "_before", "_offset"
    )


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], weight: str | None = None) -> DataFrame:
    """One row with columns ``q0, q1, ...``: exact, linearly interpolated quantiles.

    ``weight`` repeats a value that many times, so a seller-level table with a
    row count per seller gives the quantile over invoice rows. Values are
    compared as doubles; NULL values are skipped.
    """
    w = weight or "_one"
    base = df.where(F.col(value).isNotNull()).select(
        F.col(value).cast("double").alias("_v"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias(w),
    )
    placed = with_weighted_start(base, [F.col("_v")], w, out="_start")
    total = placed.agg(F.sum(w).alias("_total"))
    with_total = placed.crossJoin(F.broadcast(total))
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)

        def covering(rank: Column) -> Column:
            inside = (F.col("_start") <= rank) & (rank < F.col("_start") + F.col(w))
            return F.max(F.when(inside, F.col("_v")))

        aggs += [
            covering(lo).alias(f"_lo{i}"),
            covering(hi).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_fr{i}"),
        ]
    raw = with_total.agg(*aggs)
    return raw.select(
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"q{i}")
            for i in range(len(probs))
        ]
    )
