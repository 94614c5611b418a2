"""What to pay, reject or hold of every billed freight line.

The match says what is wrong with a key; the payment decision turns that into
an amount per bill line, so the proposal can be handed to the payment system
and its totals to the carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.money import money_sum0, zero_if_null
from settlekit.operators import recon
from settlekit.schemas import MONEY


def carrier_payment_lines(
    order_items: DataFrame, order_headers: DataFrame, carrier_bill: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """One row per distinct bill line, its amount split into paid, rejected and held.

    Matching lines are paid in full and overbilled ones up to the accrued
    freight; underbilled lines are held for review. Of a key billed several
    times the largest line is paid (then the smallest line id). Lines without
    an order or a confirmed delivery are rejected. A NULL amount counts as 0.
    Resent copies of a line collapse before the match.
    """
    lines = carrier_bill.select("bill_line_id", "carrier_id", *recon.KEY, "billed_freight").distinct()
    matched = recon.reconcile(order_items, order_headers, lines, rate_card)
    keys = matched.where("bill_line_count IS NOT NULL AND order_id IS NOT NULL AND seller_id IS NOT NULL")
    largest_first = F.struct(F.col("billed_freight").isNull(), -F.col("billed_freight"), F.col("bill_line_id").alias("id"))
    valid = lines.groupBy(*recon.KEY).agg(F.min(largest_first)["id"].alias("valid_line"))
    decided = lines.join(keys.join(valid, recon.KEY).select(*recon.KEY, "recon_status", "sor_freight", "valid_line"), recon.KEY, "left")

    status = F.coalesce("recon_status", F.lit(recon.MISSING_ORDER))
    billed = zero_if_null("billed_freight")
    pay = (
        F.when((status == recon.MATCH) | ((status == recon.DUPLICATE) & (F.col("bill_line_id") == F.col("valid_line"))), billed)
        .when(status == recon.OVERBILLED, F.col("sor_freight"))
        .otherwise(F.lit(0))
    )
    hold = F.when(status == recon.UNDERBILLED, billed).otherwise(F.lit(0))
    return decided.select(
        "bill_line_id",
        "carrier_id",
        *recon.KEY,
        "billed_freight",
        status.alias("recon_status"),
        pay.cast(MONEY).alias("pay_amount"),
        (billed - pay - hold).cast(MONEY).alias("reject_amount"),
        hold.cast(MONEY).alias("hold_amount"),
    )


def carrier_payment_totals(payment_lines: DataFrame) -> DataFrame:
    """Lines and amounts paid, rejected and held per carrier."""
    return payment_lines.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *(money_sum0(c).alias(c) for c in ("pay_amount", "reject_amount", "hold_amount")),
    )
