"""Counts of the kinds of dirty input that change settlement results.

Each table is read once with conditional counts; only the two repeat checks
need a distinct count. A NULL never fails a comparison, so a NULL id is not
counted as an inexact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKS = [
    "items_without_order",
    "delivered_without_proof",
    "status_not_lowercase_trimmed",
    "repeated_item_rows",
    "repeated_bill_lines",
    "bill_amount_null",
    "bill_key_not_exact",
    "invoice_due_null",
    "invoice_paid_before_invoice",
    "seller_state_null",
]


def _not_normal(c: str):
    return F.col(c) != F.lower(F.trim(F.col(c)))


def data_quality_profile(
    order_items: DataFrame,
    order_headers: DataFrame,
    sellers: DataFrame,
    carrier_bill: DataFrame,
    ar_invoices: DataFrame,
) -> DataFrame:
    """One row per check with the number of failing rows (zero rows still listed)."""
    orphan_items = (
        order_items.select("order_id")
        .where(F.col("order_id").isNotNull())
        .join(order_headers.select("order_id"), "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("items_without_order"))
    )
    headers = order_headers.agg(
        F.count_if(
            (F.col("order_status") == F.lit("delivered")) & F.col("order_delivered_customer_date").isNull()
        ).alias("delivered_without_proof"),
        F.count_if(_not_normal("order_status")).alias("status_not_lowercase_trimmed"),
    )
    item_cols = order_items.columns
    items = order_items.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in item_cols]))).alias("repeated_item_rows")
    )
    bills = carrier_bill.agg(
        (F.count(F.lit(1)) - F.count_distinct("bill_line_id")).alias("repeated_bill_lines"),
        F.count_if(F.col("billed_freight").isNull()).alias("bill_amount_null"),
        F.count_if(_not_normal("order_id") | _not_normal("seller_id")).alias("bill_key_not_exact"),
    )
    invoices = ar_invoices.agg(
        F.count_if(F.col("due_date").isNull()).alias("invoice_due_null"),
        F.count_if(F.col("paid_date") < F.col("invoice_date")).alias("invoice_paid_before_invoice"),
    )
    seller_rows = sellers.agg(F.count_if(F.col("seller_state").isNull()).alias("seller_state_null"))
    wide = orphan_items.crossJoin(headers).crossJoin(items).crossJoin(bills).crossJoin(invoices).crossJoin(seller_rows)
    pairs = ", ".join(f"'{c}', cast({c} as bigint)" for c in CHECKS)
    return wide.selectExpr(f"stack({len(CHECKS)}, {pairs}) as (check_name, n_rows)")
