"""Shipments billed again under another line id and a changed order or seller id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.operators.recon import tolerance

MIN_EDITED = 8
MAX_DAYS = 31


def _blocks(order: Column, length: Column, period: Column) -> Column:
    """Keys that ``order`` shares with each id of ``length`` characters at most one edit away, if dated in ``period``.

    One edit leaves the first or the last half of an id as it was.
    """
    half = F.floor((length - 1) / 2).cast("int")
    halves = [F.xxhash64(F.lit(side), length, part(order, half), period) for side, part in (("first", F.left), ("last", F.right))]
    return F.when(length >= MIN_EDITED, F.array(*halves)).otherwise(F.array(F.xxhash64(F.lit("whole"), order, period)))


def _period(bill_date: Column, days: int = 0) -> Column:
    return F.floor((F.unix_date(bill_date) + days) / (MAX_DAYS + 1))


def near_duplicate_bill_lines(carrier_bill: DataFrame, order_items: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Bill lines that look like one received before, with the first of those.

    Two lines look alike if their keys differ and are not both in
    ``order_items``, their order ids are equal or one edit apart (in ids of
    ``MIN_EDITED`` or more characters, without case and outer spaces), their
    amounts differ by the freight tolerance at most, and their bill dates by
    ``MAX_DAYS``. Copies of a line count once; NULL order ids and amounts never
    match. Only lines that share half an order id and a period are compared,
    and one of them must have a key that is not in ``order_items``: such lines
    look in all blocks where a partner may be, so each line lies in two at most.
    """
    known = order_items.select("order_id", "seller_id").distinct().withColumn("in_items", F.lit(True))
    lines = (
        carrier_bill.where(F.col("order_id").isNotNull() & F.col("billed_freight").isNotNull() & F.col("bill_date").isNotNull())
        .join(known, ["order_id", "seller_id"], "left")
        # Copies share their key, so they are in one place already.
        .dropDuplicates(["order_id", "seller_id", "bill_line_id"])
        .select(
            F.struct(
                "received_at", "bill_line_id", "billed_freight", "order_id", "seller_id", "bill_date",
                F.lower(F.trim("order_id")).alias("order"),
                F.lower(F.trim("service_desc")).alias("description"),
                F.coalesce("in_items", F.lit(False)).alias("in_items"),
            ).alias("line")
        )
    )
    order, date = F.col("line.order"), F.col("line.bill_date")
    near = lambda period: F.concat(*(_blocks(order, F.length(order) + more, period) for more in (-1, 0, 1)))
    periods = F.sequence(_period(date, -MAX_DAYS), _period(date, MAX_DAYS))
    everywhere = lines.select(F.explode(_blocks(order, F.length(order), _period(date))).alias("block"), F.col("line").alias("one"))
    unknown = lines.where(~F.col("line.in_items")).select(
        F.explode(F.flatten(F.transform(periods, near))).alias("block"), F.col("line").alias("other")
    )
    x, y = F.col("one"), F.col("other")
    edited = (F.length(x["order"]) >= MIN_EDITED) & (F.length(y["order"]) >= MIN_EDITED) & (F.levenshtein(x["order"], y["order"]) == 1)
    larger = F.greatest(F.abs(x["billed_freight"]), F.abs(y["billed_freight"]))
    alike = (
        (x["bill_line_id"] != y["bill_line_id"])
        & ~(x["order_id"].eqNullSafe(y["order_id"]) & x["seller_id"].eqNullSafe(y["seller_id"]))
        & (F.abs(F.datediff(x["bill_date"], y["bill_date"])) <= MAX_DAYS)
        & (F.abs(x["billed_freight"] - y["billed_freight"]) <= larger * F.col("tol"))
        & ((x["order"] == y["order"]) | edited)
    )
    pairs = (
        everywhere.join(unknown, "block")
        .crossJoin(F.broadcast(tolerance(rate_card)))
        .where(alike)
        # Structs compare by their first fields: time of receipt, then line id.
        .select(F.least("one", "other").alias("earlier"), F.greatest("one", "other").alias("later"))
    )
    later, earlier = F.col("later"), F.col("earlier")
    first = pairs.groupBy(later["bill_line_id"].alias("bill_line_id")).agg(F.min("earlier").alias("earlier"), F.first("later").alias("later"))
    return first.select(
        "bill_line_id",
        later["order_id"].alias("order_id"),
        later["seller_id"].alias("seller_id"),
        later["billed_freight"].alias("billed_freight"),
        earlier["bill_line_id"].alias("original_line_id"),
        earlier["billed_freight"].alias("original_freight"),
        (later["description"] == earlier["description"]).alias("same_description"),
    )
