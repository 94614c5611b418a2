"""Monthly seller invoicing with tiered credit terms.

Each seller is invoiced monthly for the freight of its delivered orders plus
the platform's commission on the goods value. Credit terms grow with the
seller's all-time invoiced total, measured against quantiles taken over
invoice rows, so a seller weighs as many times as it has invoices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.money import money, money_sum0
from settlekit.functions.ranking import exact_quantiles, with_position
from settlekit.schemas import MONEY, RATE

KEY = ["order_id", "seller_id"]
COMMISSION_RULE = "commission_rate"

INVOICE_COLUMNS = [
    "seller_id",
    "seller_state",
    "ym",
    "freight",
    "gmv",
    "n_orders",
    "invoice_amount",
    "invoice_date",
]
TERMED_COLUMNS = INVOICE_COLUMNS + ["credit_terms_days", "due_date"]
LEDGER_COLUMNS = [
    "invoice_id",
    "client_id",
    "client_state",
    "invoice_date",
    "credit_terms_days",
    "due_date",
    "invoice_amount",
    "paid_date",
    "writeoff_date",
]


def order_facts(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Freight, goods value and item count per key, with the order's status and times.

    Items are aggregated per key before the header lookup, so repeated item rows
    count each time and the lookup joins one row per key. Rows with a NULL order
    or seller id have no key and are dropped.
    """
    keyed = order_items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
    facts = keyed.groupBy(*KEY).agg(
        money_sum0("freight_value").alias("sor_freight"),
        money_sum0("price").alias("gmv"),
        F.count("order_item_id").alias("n_items"),
    )
    headers = order_headers.select(
        "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return facts.join(headers, "order_id", "left")


def order_seller_facts(order_items: DataFrame, order_headers: DataFrame, sellers: DataFrame) -> DataFrame:
    """:func:`order_facts` with the seller's state."""
    states = sellers.select("seller_id", "seller_state")
    return (
        order_facts(order_items, order_headers)
        .join(states, "seller_id", "left")
        .select(
            "order_id",
            "seller_id",
            "sor_freight",
            "gmv",
            "n_items",
            "order_status",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "seller_state",
        )
    )


def commission(rate_card: DataFrame) -> DataFrame:
    """One row, ``commission``: the ``commission_rate`` of the rate card."""
    return rate_card.where(F.col("rule") == F.lit(COMMISSION_RULE)).agg(
        F.max("value").cast(RATE).alias("commission")
    )


def monthly_invoices(facts: DataFrame, rate_card: DataFrame, sellers: DataFrame) -> DataFrame:
    """One invoice per seller, state and purchase month, dated the first of the next month.

    Only keys whose status reads exactly ``delivered`` are invoiced; a missing
    delivery time does not matter, a missing purchase time or seller state
    does. Amount = freight + goods value x commission, rounded half-up.

    Keys are summed per seller and month before the state is looked up, so a
    seller with very many orders is summed map-side. A seller listed more than
    once with one state counts as often.
    """
    billable = facts.where(
        (F.col("order_status") == F.lit("delivered")) & F.col("order_purchase_timestamp").isNotNull()
    ).withColumn("ym", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
    monthly = billable.groupBy("seller_id", "ym").agg(
        money_sum0("sor_freight").alias("freight"),
        money_sum0("gmv").alias("gmv"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    states = sellers.where(F.col("seller_state").isNotNull()).groupBy("seller_id", "seller_state")
    grouped = monthly.join(states.agg(F.count(F.lit(1)).alias("_times")), "seller_id").withColumns(
        {
            "freight": (F.col("freight") * F.col("_times")).cast(MONEY),
            "gmv": (F.col("gmv") * F.col("_times")).cast(MONEY),
            "n_orders": F.col("n_orders") * F.col("_times"),
        }
    )
    with_rate = grouped.crossJoin(F.broadcast(commission(rate_card)))
    return with_rate.select(
        "seller_id",
        "seller_state",
        "ym",
        "freight",
        "gmv",
        "n_orders",
        money(F.col("freight") + F.col("gmv") * F.col("commission")).alias("invoice_amount"),
        F.add_months("ym", 1).alias("invoice_date"),
    )


def _seller_totals(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("seller_id").agg(
        F.sum("invoice_amount").cast(MONEY).alias("seller_total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _apply_terms(invoices: DataFrame, totals: DataFrame, cuts: DataFrame, days: Sequence[int]) -> DataFrame:
    short, middle, long = days
    termed = invoices.join(totals.select("seller_id", "seller_total"), "seller_id").crossJoin(
        F.broadcast(cuts)
    )
    total = F.col("seller_total").cast("double")
    terms = (
        F.when(total >= F.col("p_high"), F.lit(long))
        .when(total >= F.col("p_low"), F.lit(middle))
        .otherwise(F.lit(short))
        .cast("int")
    )
    return termed.withColumn("credit_terms_days", terms).withColumn(
        "due_date", F.date_add("invoice_date", F.col("credit_terms_days"))
    ).select(*TERMED_COLUMNS)


def credit_terms(
    invoices: DataFrame,
    cuts: Sequence[float] = (0.5, 0.9),
    days: Sequence[int] = (20, 35, 50),
) -> DataFrame:
    """Credit terms from the seller's all-time total against exact quantiles over invoice rows.

    The quantiles are exact and linearly interpolated. They are computed from
    a seller-level table weighted by invoice count, with a range-partitioned
    running count instead of a single-task sort, so memory stays bounded.
    """
    totals = _seller_totals(invoices)
    q = exact_quantiles(totals, "seller_total", cuts, weight="n_rows")
    cut_row = q.select(F.col("q0").alias("p_low"), F.col("q1").alias("p_high"))
    return _apply_terms(invoices, totals, cut_row, days)


def approx_credit_terms(
    invoices: DataFrame,
    cuts: Sequence[float] = (0.5, 0.9),
    days: Sequence[int] = (20, 35, 50),
    accuracy: int = 10000,
) -> DataFrame:
    """As :func:`credit_terms`, with ``percentile_approx`` cuts (rank error about 1/accuracy).

    The sketch merges partial summaries, so memory does not grow with the
    number of sellers. Each cut is a seller total of some invoice row.
    """
    totals = _seller_totals(invoices)
    rows = invoices.select("seller_id").join(totals, "seller_id")
    cut_row = rows.agg(
        F.percentile_approx(F.col("seller_total").cast("double"), list(cuts), accuracy).alias("_q")
    ).select(F.col("_q")[0].alias("p_low"), F.col("_q")[1].alias("p_high"))
    return _apply_terms(invoices, totals, cut_row, days)


def invoice_ledger(termed: DataFrame, settlements: DataFrame) -> DataFrame:
    """Numbered receivables ledger with paid and write-off dates.

    ``settlements`` has ``seller_id, invoice_date, paid_date, writeoff_date``.
    Invoice ids count from ``INV000001`` in seller, state and month order; the
    numbering runs on range partitions with per-partition offsets, never in a
    single task. Rows are ordered by invoice date.
    """
    numbered = with_position(
        termed, [F.col("seller_id"), F.col("seller_state"), F.col("ym")], out="_n"
    )
    dated = numbered.join(
        settlements.select("seller_id", "invoice_date", "paid_date", "writeoff_date"),
        ["seller_id", "invoice_date"],
        "left",
    )
    return dated.select(
        F.format_string("INV%06d", F.col("_n")).alias("invoice_id"),
        F.col("seller_id").alias("client_id"),
        F.col("seller_state").alias("client_state"),
        "invoice_date",
        "credit_terms_days",
        "due_date",
        "invoice_amount",
        "paid_date",
        "writeoff_date",
    ).orderBy("invoice_date", "invoice_id")


def ledger_vs_facts_check(ledger: DataFrame, termed: DataFrame) -> DataFrame:
    """Ledger rows against invoices recomputed from the orders; agreeing pairs drop out.

    Pairs on client = seller and equal invoice date. Every ledger row is judged
    on its own, even when several pair with one recomputed invoice.
    """
    facts = termed.select(
        F.col("seller_id").alias("f_client"),
        F.col("invoice_date").alias("f_date"),
        F.col("invoice_amount").alias("facts_amount"),
        F.col("credit_terms_days").alias("facts_terms"),
    )
    led = ledger.select(
        F.col("client_id").alias("l_client"),
        F.col("invoice_date").alias("l_date"),
        "invoice_id",
        F.col("invoice_amount").alias("ledger_amount"),
        F.col("credit_terms_days").alias("ledger_terms"),
        F.lit(True).alias("_ledger"),
    )
    facts = facts.withColumn("_facts", F.lit(True))
    cond = (F.col("l_client") == F.col("f_client")) & (F.col("l_date") == F.col("f_date"))
    j = led.join(facts, cond, "full")
    status = (
        F.when(F.col("_facts").isNull(), F.lit("LEDGER_ONLY"))
        .when(F.col("_ledger").isNull(), F.lit("FACTS_ONLY"))
        .when(~F.col("ledger_amount").eqNullSafe(F.col("facts_amount")), F.lit("AMOUNT_DIFF"))
        .when(~F.col("ledger_terms").eqNullSafe(F.col("facts_terms")), F.lit("TERMS_DIFF"))
    )
    return (
        j.withColumn("check_status", status)
        .where(F.col("check_status").isNotNull())
        .select(
            F.coalesce("l_client", "f_client").alias("client_id"),
            F.coalesce("l_date", "f_date").alias("invoice_date"),
            "invoice_id",
            "ledger_amount",
            "facts_amount",
            "ledger_terms",
            "facts_terms",
            "check_status",
        )
    )
