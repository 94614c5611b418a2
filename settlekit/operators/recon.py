"""Three-way freight reconciliation.

The three sides are the freight the platform accrued per order line
(``order_items``), the proof of delivery on the order header
(``order_headers``) and the lines on the carriers' bills (``carrier_bill``).
Both money sides are aggregated to one row per key ``(order_id, seller_id)``
before they meet, so the full outer join pairs at most one row with one row:
a key billed a million times still costs one row in the join, and map-side
partial aggregation absorbs hot keys before the shuffle.

Keys are compared exactly as stored: case, blanks and Unicode form all count.
A NULL id never pairs; such rows stay unpaired and keep their own group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.money import (
    money,
    money_sum,
    money_sum0,
    pct_half_up,
    rate_lit,
    zero_if_null,
)
from settlekit.schemas import MONEY, RATE

KEY = ["order_id", "seller_id"]

MATCH = "MATCH"
OVERBILLED = "OVERBILLED"
UNDERBILLED = "UNDERBILLED"
DUPLICATE = "DUPLICATE"
MISSING_ORDER = "MISSING_ORDER"
NOT_DELIVERED = "NOT_DELIVERED"
NOT_BILLED = "NOT_BILLED"
NO_ACTIVITY = "NO_ACTIVITY"

# Work order of the statuses: 1 is handled first, 0 needs no action.
PRIORITY_RANK = {
    MISSING_ORDER: 1,
    NOT_DELIVERED: 2,
    DUPLICATE: 3,
    OVERBILLED: 4,
    UNDERBILLED: 4,
    NOT_BILLED: 5,
}
BENIGN = [MATCH, NO_ACTIVITY]

MATCH_COLUMNS = [
    "order_id",
    "seller_id",
    "carrier_id",
    "sor_freight",
    "billed_unit",
    "billed_total",
    "bill_line_count",
    "order_status",
    "is_delivered",
    "variance_amount",
    "recon_status",
    "priority",
    "priority_rank",
]

EXCEPTION_COLUMNS = [c for c in MATCH_COLUMNS if c not in ("is_delivered", "variance_amount")] + [
    "impact_amount"
]

TOLERANCE_RULE = "freight_tolerance_pct"


def freight_accrual_detail(order_items: DataFrame, order_headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`freight_accrual` plus ``n_items`` and ``has_header`` for the review.

    Freight is summed first and the header joined afterwards, on ``order_id``
    alone, so repeated item rows count each time and no header can multiply
    freight.
    """
    accrued = order_items.groupBy(*KEY).agg(
        money_sum("freight_value").alias("sor_freight"),
        F.count(F.lit(1)).alias("n_items"),
    )
    headers = order_headers.select(
        "order_id", "order_status", "order_delivered_customer_date", F.lit(True).alias("has_header"), *keep
    )
    joined = accrued.join(headers, "order_id", "left")
    delivered = (F.col("order_status") == F.lit("delivered")) & F.col(
        "order_delivered_customer_date"
    ).isNotNull()
    return joined.select(
        "order_id",
        "seller_id",
        "sor_freight",
        "order_status",
        F.coalesce(delivered, F.lit(False)).alias("is_delivered"),
        "n_items",
        F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
        *keep,
    )


def freight_accrual(order_items: DataFrame, order_headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accrued freight per key with the order's status and confirmed delivery.

    ``is_delivered`` needs the status to read exactly ``delivered`` and a
    customer delivery time; anything else, including no header, is false.
    ``keep`` names further header columns to carry to the output.
    """
    return freight_accrual_detail(order_items, order_headers, keep).select(
        "order_id", "seller_id", "sor_freight", "order_status", "is_delivered", *keep
    )


def bill_rollup(carrier_bill: DataFrame, *more: Column) -> DataFrame:
    """Bill lines per key: line count, total, largest line and the smallest carrier id.

    Every row is a line, so an exact resent copy counts again. The largest
    line is the amount treated as valid when a key is billed more than once.
    ``more`` names further aggregates of a key's lines.
    """
    return carrier_bill.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("bill_line_count"),
        money_sum("billed_freight").alias("billed_total"),
        F.max("billed_freight").cast(MONEY).alias("billed_unit"),
        F.min("carrier_id").alias("carrier_id"),
        *more,
    )


def tolerance(rate_card: DataFrame) -> DataFrame:
    """One row, ``tol``: the largest ``freight_tolerance_pct`` value, NULL if none."""
    return rate_card.where(F.col("rule") == F.lit(TOLERANCE_RULE)).agg(
        F.max("value").cast(RATE).alias("tol")
    )


def status_expr(
    accrual_present: Column,
    bill_present: Column,
    is_delivered: Column,
    bill_line_count: Column,
    billed_unit: Column,
    sor_freight: Column,
    tol: Column,
) -> Column:
    """The eight-way status; the first rule that holds wins.

    A NULL amount or a missing tolerance makes the tolerance test NULL, which
    falls through to MATCH. That keeps bad input quiet, so the data quality
    profile counts NULL amounts separately.
    """
    beyond = F.abs(billed_unit - sor_freight) > sor_freight * tol
    return (
        F.when(~accrual_present, F.lit(MISSING_ORDER))
        .when(~bill_present & (is_delivered == F.lit(True)), F.lit(NOT_BILLED))
        .when(~bill_present, F.lit(NO_ACTIVITY))
        .when(bill_line_count > 1, F.lit(DUPLICATE))
        .when(~F.coalesce(is_delivered, F.lit(False)), F.lit(NOT_DELIVERED))
        .when(beyond, F.when(billed_unit > sor_freight, F.lit(OVERBILLED)).otherwise(F.lit(UNDERBILLED)))
        .otherwise(F.lit(MATCH))
    )


def priority_rank_expr(status: Column) -> Column:
    expr = None
    for name, rank in PRIORITY_RANK.items():
        expr = (F.when(status == F.lit(name), F.lit(rank)) if expr is None
                else expr.when(status == F.lit(name), F.lit(rank)))
    return expr.otherwise(F.lit(0)).cast("int")


def priority_expr(rank: Column) -> Column:
    return (
        F.when(rank.between(1, 3), F.lit("P1"))
        .when(rank == 4, F.lit("P2"))
        .when(rank == 5, F.lit("P3"))
        .otherwise(F.lit("P0"))
    )


def _paired(
    accrual: DataFrame, rollup: DataFrame, keep: Sequence[str] = (), bill_keep: Sequence[str] = ()
) -> DataFrame:
    a = accrual.select(
        F.col("order_id").alias("a_order_id"),
        F.col("seller_id").alias("a_seller_id"),
        "sor_freight",
        "order_status",
        "is_delivered",
        *keep,
    )
    b = rollup.select(
        F.col("order_id").alias("b_order_id"),
        F.col("seller_id").alias("b_seller_id"),
        "bill_line_count",
        "billed_total",
        "billed_unit",
        "carrier_id",
        *bill_keep,
    )
    cond = (F.col("b_order_id") == F.col("a_order_id")) & (F.col("b_seller_id") == F.col("a_seller_id"))
    return b.join(a, cond, "full")


def three_way_match(
    accrual: DataFrame,
    rollup: DataFrame,
    rate_card: DataFrame | None = None,
    tol: float | Decimal | None = None,
    keep: Sequence[str] = (),
    bill_keep: Sequence[str] = (),
) -> DataFrame:
    """Pair accrual and bill per key; derive variance, status and priority.

    ``tol`` overrides the rate card. Otherwise the tolerance is the largest
    ``freight_tolerance_pct`` value of ``rate_card``, attached as a one-row
    broadcast so it is never collected to the driver. ``keep`` and
    ``bill_keep`` name extra accrual and bill-side columns to carry to the
    output.
    """
    paired = _paired(accrual, rollup, keep, bill_keep)
    if tol is not None:
        with_tol = paired.withColumn("tol", rate_lit(tol))
    elif rate_card is not None:
        with_tol = paired.crossJoin(F.broadcast(tolerance(rate_card)))
    else:
        raise ValueError("three_way_match needs a rate card or a tolerance")
    return _classify(with_tol, (*keep, *bill_keep))


def _classify(with_tol: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    status = status_expr(
        F.col("a_order_id").isNotNull(),
        F.col("b_order_id").isNotNull(),
        F.col("is_delivered"),
        F.col("bill_line_count"),
        F.col("billed_unit"),
        F.col("sor_freight"),
        F.col("tol"),
    )
    staged = with_tol.select(
        F.coalesce("b_order_id", "a_order_id").alias("order_id"),
        F.coalesce("b_seller_id", "a_seller_id").alias("seller_id"),
        "carrier_id",
        "sor_freight",
        "billed_unit",
        "billed_total",
        "bill_line_count",
        "order_status",
        "is_delivered",
        money(zero_if_null("billed_unit") - zero_if_null("sor_freight")).alias("variance_amount"),
        status.alias("recon_status"),
        *keep,
    )
    ranked = staged.withColumn("priority_rank", priority_rank_expr(F.col("recon_status")))
    return ranked.withColumn("priority", priority_expr(F.col("priority_rank"))).select(*MATCH_COLUMNS, *keep)


def impact_expr() -> Column:
    """Signed money at stake of an exception, by status."""
    s = F.col("recon_status")
    return money(
        F.when(s.isin(MISSING_ORDER, NOT_DELIVERED), F.col("billed_total"))
        .when(s == DUPLICATE, F.col("billed_total") - F.col("billed_unit"))
        .when(s.isin(OVERBILLED, UNDERBILLED), F.col("variance_amount"))
        .when(s == NOT_BILLED, -F.col("sor_freight"))
        .otherwise(F.lit(Decimal("0.00")))
    )


def exception_rows(recon: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Actionable rows of the match with ``impact_amount``, unordered."""
    flagged = recon.where(~F.col("recon_status").isin(*BENIGN))
    return flagged.withColumn("impact_amount", impact_expr()).select(*EXCEPTION_COLUMNS, *keep)


def recon_exceptions(recon: DataFrame) -> DataFrame:
    """The exceptions in work order: priority rank, then largest absolute impact.

    The key ends the sort so that equal impacts keep a repeatable order.
    """
    return exception_rows(recon).orderBy(
        F.col("priority_rank").asc(),
        F.abs(F.col("impact_amount")).desc(),
        F.col("order_id").asc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
    )


def recon_summary(recon: DataFrame) -> DataFrame:
    """Keys, share of keys and money per status, largest count first.

    The grand total comes from a window over the at most eight status rows.
    """
    per_status = recon.groupBy("recon_status").agg(
        F.count(F.lit(1)).alias("n_records"),
        money_sum0(zero_if_null("sor_freight")).alias("total_sor"),
        money_sum0(zero_if_null("billed_total")).alias("total_billed"),
        money_sum0("variance_amount").alias("total_variance"),
    )
    total = F.sum("n_records").over(Window.partitionBy(F.lit(1)))
    return per_status.select(
        "recon_status",
        "n_records",
        pct_half_up(F.col("n_records"), total, 2, T.DecimalType(5, 2)).alias("pct_records"),
        "total_sor",
        "total_billed",
        "total_variance",
    ).orderBy(F.col("n_records").desc(), F.col("recon_status"))


def reconcile(
    order_items: DataFrame,
    order_headers: DataFrame,
    carrier_bill: DataFrame,
    rate_card: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The full match from the base tables, shuffling the accrued freight once.

    Items and bill lines are aggregated per key (map-side first) and paired
    while both are still hash-partitioned by the key; the order header is
    joined afterwards on the accrual side's ``order_id``. Composing
    :func:`freight_accrual` with :func:`three_way_match` gives the same rows but
    moves the accrual twice (by order for the header, then by key for the
    pairing). ``keep`` may name ``n_items`` and ``has_header``.
    """
    items = order_items.groupBy(*KEY).agg(
        money_sum("freight_value").alias("sor_freight"),
        F.count(F.lit(1)).alias("n_items"),
    )
    a = items.select(
        F.col("order_id").alias("a_order_id"), F.col("seller_id").alias("a_seller_id"), "sor_freight", "n_items"
    )
    b = bill_rollup(carrier_bill.select(*KEY, "billed_freight", "carrier_id")).select(
        F.col("order_id").alias("b_order_id"),
        F.col("seller_id").alias("b_seller_id"),
        "bill_line_count",
        "billed_total",
        "billed_unit",
        "carrier_id",
    )
    cond = (F.col("b_order_id") == F.col("a_order_id")) & (F.col("b_seller_id") == F.col("a_seller_id"))
    paired = b.join(a, cond, "full")
    headers = order_headers.select(
        F.col("order_id").alias("h_order_id"),
        F.col("order_status").alias("h_status"),
        F.col("order_delivered_customer_date").alias("h_delivered"),
    )
    # Bill keys without an accrual take no header, but are dealt out by their own order id, not all by NULL.
    has_accrual = F.col("a_order_id").isNotNull()
    same_order = F.coalesce("a_order_id", "b_order_id") == F.col("h_order_id")
    dressed = paired.join(headers, same_order & has_accrual, "left")
    delivered = (F.col("h_status") == F.lit("delivered")) & F.col("h_delivered").isNotNull()
    staged = dressed.select(
        "a_order_id",
        "a_seller_id",
        "b_order_id",
        "b_seller_id",
        "bill_line_count",
        "billed_total",
        "billed_unit",
        "carrier_id",
        "sor_freight",
        "n_items",
        F.col("h_status").alias("order_status"),
        F.when(has_accrual, F.coalesce(delivered, F.lit(False))).alias("is_delivered"),
        F.when(has_accrual, F.col("h_order_id").isNotNull()).alias("has_header"),
    )
    return _classify(staged.crossJoin(F.broadcast(tolerance(rate_card))), keep)


def recon_as_of(
    order_items: DataFrame, order_headers: DataFrame, carrier_bill: DataFrame, rate_card: DataFrame, day: dt.date
) -> DataFrame:
    """The match as it stood when ``day`` ended, for month-end closes and audits.

    Bill lines received later, items of orders purchased later and later
    deliveries are left out. Order status and rate card are the current ones,
    as no earlier state of them is kept.
    """
    midnight = F.lit(str(day + dt.timedelta(days=1))).cast("timestamp_ntz")
    later = order_headers.where(F.col("order_purchase_timestamp") >= midnight).select("order_id")
    delivered = F.col("order_delivered_customer_date")
    return reconcile(
        order_items.join(later, "order_id", "left_anti"),
        order_headers.withColumn("order_delivered_customer_date", F.when(delivered < midnight, delivered)),
        carrier_bill.where(F.col("received_at") < midnight),
        rate_card,
    )


def tolerance_sensitivity(
    accrual: DataFrame,
    rollup: DataFrame,
    tolerances: Sequence[float | str | Decimal] = ("0", "0.01", "0.02", "0.05", "0.10"),
) -> DataFrame:
    """Keys and exception impact per status for each candidate tolerance.

    The join runs once; each paired row is then evaluated under every
    tolerance of the (short, fixed) list.
    """
    paired = _paired(accrual, rollup)
    tol_array = F.array(*[rate_lit(t) for t in tolerances])
    exploded = paired.withColumn("tol", F.explode(tol_array))
    status = status_expr(
        F.col("a_order_id").isNotNull(),
        F.col("b_order_id").isNotNull(),
        F.col("is_delivered"),
        F.col("bill_line_count"),
        F.col("billed_unit"),
        F.col("sor_freight"),
        F.col("tol"),
    )
    staged = exploded.select(
        F.col("tol").alias("tolerance"),
        status.alias("recon_status"),
        "billed_total",
        "billed_unit",
        "sor_freight",
        money(zero_if_null("billed_unit") - zero_if_null("sor_freight")).alias("variance_amount"),
    )
    return (
        staged.withColumn("impact_amount", impact_expr())
        .groupBy("tolerance", "recon_status")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            money_sum0("impact_amount").alias("total_impact"),
        )
        .select(F.col("tolerance").cast(RATE), "recon_status", "n_records", "total_impact")
    )
