"""Carrier bill lines: duplicates, phantom shipments, sketches and audit samples.

Per-key work is done with aggregates and joins rather than per-key windows.
Identical rows are grouped first, dealt out by the whole row, a key billed very
many times collapses in map-side partial aggregation, and the join of its rows
with the key's one-row summary comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.hashing import unit_draw
from settlekit.functions.money import money_sum
from settlekit.schemas import MONEY, TABLES

KEY = ["order_id", "seller_id"]
BILL_COLUMNS = [f.name for f in TABLES["carrier_bill"].fields]


def duplicate_bill_lines(carrier_bill: DataFrame) -> DataFrame:
    """Lines to reject: every line of a key billed more than once, except one largest line.

    Keys with a NULL id are left out. Exact repeated rows are separate lines,
    so identical rows are grouped with a count, and the kept row's group
    emits one copy fewer. The kept row is the largest amount (NULLs lowest),
    then the smallest row content, which makes the choice repeatable.
    """
    cols = [c for c in BILL_COLUMNS if c in carrier_bill.columns]
    keyed = carrier_bill.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
    groups = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    row = F.struct(*[F.col(c) for c in cols])
    largest_first = F.struct(F.col("billed_freight").isNull(), -F.col("billed_freight"), row.alias("row"))
    keeper = groups.groupBy(*KEY).agg(F.sum("_copies").alias("_n"), F.min(largest_first).alias("_first"))
    multi = keeper.where(F.col("_n") > 1).select(*KEY, F.col("_first.row").alias("_keep"))
    marked = groups.join(multi, KEY).withColumn(
        "_emit", F.col("_copies") - F.when(row.eqNullSafe(F.col("_keep")), F.lit(1)).otherwise(F.lit(0))
    )
    return marked.where(F.col("_emit") > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_emit").cast("int")))
    ).select(*cols)


def phantom_bill_lines(carrier_bill: DataFrame, order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Bill lines whose key has no accrued freight, flagged when the order exists elsewhere."""
    item_keys = order_items.select(*KEY).where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()).distinct()
    phantom = carrier_bill.join(item_keys, KEY, "left_anti")
    known = (
        order_items.select("order_id")
        .unionByName(order_headers.select("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
        .withColumn("order_known", F.lit(True))
    )
    return phantom.join(known, "order_id", "left").select(
        "bill_line_id",
        "order_id",
        "seller_id",
        "billed_freight",
        "carrier_id",
        "bill_date",
        F.coalesce(F.col("order_known"), F.lit(False)).alias("order_known"),
    )


def phantom_line_rematch(carrier_bill: DataFrame, order_items: DataFrame) -> DataFrame:
    """For each distinct bill line without an accrued key, the key it probably meant.

    ``match_kind`` is ``ID_FORM`` when both ids agree but for outer blanks and
    case, ``OTHER_SELLER`` when only the order does, else ``NONE``. Keys that
    no line bills come first, then the nearest freight, then the smallest ids.
    """
    plain = lambda c: F.lower(F.trim(F.col(c)))
    lines = carrier_bill.select("bill_line_id", *KEY, "billed_freight").distinct()
    accrued = (
        order_items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy(*KEY)
        .agg(money_sum("freight_value").alias("proposed_freight"))
    )
    unmatched = lines.join(accrued, KEY, "left_anti")
    billed = carrier_bill.select(*KEY).distinct().withColumn("_billed", F.lit(True))
    candidates = accrued.join(billed, KEY, "left").select(
        plain("order_id").alias("_order"),
        F.col("order_id").alias("proposed_order_id"),
        F.col("seller_id").alias("proposed_seller_id"),
        "proposed_freight",
        F.coalesce("_billed", F.lit(False)).alias("already_billed"),
    )
    gap = F.abs(F.col("billed_freight") - F.col("proposed_freight"))
    choice = F.struct(
        F.coalesce(plain("seller_id") != plain("proposed_seller_id"), F.lit(True)).alias("other_seller"),
        "already_billed",
        gap.isNull().alias("no_gap"),
        gap.alias("gap"),
        "proposed_order_id",
        "proposed_seller_id",
        "proposed_freight",
    )
    best = (
        unmatched.withColumn("_order", plain("order_id"))
        .join(candidates, "_order")
        .groupBy("bill_line_id")
        .agg(F.min(choice).alias("_best"))
    )
    kind = (
        F.when(F.col("_best").isNull(), F.lit("NONE"))
        .when(F.col("_best.other_seller"), F.lit("OTHER_SELLER"))
        .otherwise(F.lit("ID_FORM"))
    )
    return unmatched.join(best, "bill_line_id", "left").select(
        "bill_line_id",
        *KEY,
        "billed_freight",
        kind.alias("match_kind"),
        "_best.proposed_order_id",
        "_best.proposed_seller_id",
        "_best.proposed_freight",
        "_best.already_billed",
    )


def carrier_bill_cycle_times(carrier_bill: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Days from customer delivery to bill and from bill to receipt, per carrier and billing month.

    Medians and 90th percentiles are exact. They are taken over whole days, so
    an aggregate holds one count per distinct day, however many lines there are.
    """
    lines = carrier_bill.select("bill_line_id", "order_id", "carrier_id", "bill_date", "received_at").distinct()
    deliveries = order_headers.select("order_id", "order_delivered_customer_date")
    delays = lines.join(deliveries, "order_id", "left").select(
        "carrier_id",
        F.trunc("bill_date", "month").alias("bill_month"),
        F.datediff("bill_date", F.to_date("order_delivered_customer_date")).alias("billing"),
        F.datediff(F.to_date("received_at"), "bill_date").alias("receipt"),
    )
    return delays.groupBy("carrier_id", "bill_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("billing").alias("n_delivered"),
        F.percentile("billing", 0.5).alias("median_delivery_to_bill"),
        F.percentile("billing", 0.9).alias("p90_delivery_to_bill"),
        F.percentile("receipt", 0.5).alias("median_bill_to_receipt"),
        F.percentile("receipt", 0.9).alias("p90_bill_to_receipt"),
    )


def approx_keys_per_carrier(carrier_bill: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Lines and approximately distinct keys per carrier, in one scan.

    A theta sketch of ``2**lg_entries`` entries keeps every key's hash while
    there is room, so smaller counts are exact; larger ones are off by about 0.8%.
    """
    has_key = F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()
    key = F.when(has_key, F.concat_ws("|", *KEY))
    return carrier_bill.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_entries)), F.lit(0))
        .cast("bigint")
        .alias("approx_keys"),
    )


def approx_freight_percentiles(carrier_bill: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of billed freight per carrier, from mergeable sketches."""
    grouped = carrier_bill.groupBy("carrier_id").agg(
        F.count("billed_freight").alias("n_values"),
        F.percentile_approx("billed_freight", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return grouped.where(F.col("n_values") > 0).select(
        "carrier_id",
        "n_values",
        F.col("_p")[0].cast(MONEY).alias("p50"),
        F.col("_p")[1].cast(MONEY).alias("p90"),
        F.col("_p")[2].cast(MONEY).alias("p99"),
    )


def bill_audit_sample(carrier_bill: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each distinct bill line chosen independently with probability ``fraction``.

    The choice is a seeded hash of ``bill_line_id``, so it is the same for any
    partitioning and needs no shuffle before the (small) sample is deduplicated.
    """
    cols = [c for c in BILL_COLUMNS if c in carrier_bill.columns]
    chosen = carrier_bill.where(unit_draw(seed, "audit", F.col("bill_line_id")) < F.lit(float(fraction)))
    return chosen.select(*cols).dropDuplicates(["bill_line_id"])


def bill_intake_dedup(carrier_bill: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse resent bill lines; set aside line ids seen with differing content.

    Returns ``(lines, conflicts)``: one row per line id whose copies are all
    identical, and one row per conflicting line id with its number of
    distinct versions. Identical copies collapse in map-side aggregation.
    """
    cols = [c for c in BILL_COLUMNS if c in carrier_bill.columns]
    versions = carrier_bill.select(*cols).distinct()
    per_id = versions.groupBy("bill_line_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"),
    )
    lines = per_id.where(F.col("n_versions") == 1).select(*[F.col("_row")[c].alias(c) for c in cols])
    conflicts = per_id.where(F.col("n_versions") > 1).select("bill_line_id", "n_versions")
    return lines, conflicts
