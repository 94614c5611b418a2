"""Breakdowns of the match and the ledger for the teams that act on them.

Each view aggregates one of the match outputs by a business dimension
(carrier, seller, state, month). Dimensions are joined after aggregation
where possible, so a join carries one row per group instead of one per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.money import money_sum0, pct_half_up, ratio_half_up, zero_if_null
from settlekit.operators.recon import BENIGN, NOT_BILLED
from settlekit.operators.review import RECOVERY_ACTIONS
from settlekit.schemas import MONEY


def exceptions_by_carrier(exceptions: DataFrame, recon: DataFrame) -> DataFrame:
    """Exception keys and impact per carrier and status, with impact as a share of billed.

    The denominator is the billed total of all billed keys of that carrier in
    the match; it is NULL for the NULL carrier (unbilled keys) or a zero total.
    """
    grouped = exceptions.groupBy("carrier_id", "recon_status").agg(
        F.count(F.lit(1)).alias("n_keys"),
        money_sum0("billed_total").alias("billed_total"),
        money_sum0("impact_amount").alias("impact"),
    )
    billed = (
        recon.where(F.col("carrier_id").isNotNull())
        .groupBy("carrier_id")
        .agg(money_sum0("billed_total").alias("_carrier_billed"))
    )
    joined = grouped.join(billed, "carrier_id", "left")
    return joined.select(
        "carrier_id",
        "recon_status",
        "n_keys",
        "billed_total",
        "impact",
        pct_half_up(F.col("impact"), F.col("_carrier_billed"), 2, T.DecimalType(9, 2)).alias("share_of_billed_pct"),
    )


def exceptions_by_seller_state(exceptions: DataFrame, sellers: DataFrame) -> DataFrame:
    """Exception keys and impact per seller state (as stored) and status."""
    states = sellers.select("seller_id", "seller_state")
    return (
        exceptions.join(states, "seller_id", "left")
        .groupBy("seller_state", "recon_status")
        .agg(F.count(F.lit(1)).alias("n_keys"), money_sum0("impact_amount").alias("impact"))
    )


def unbilled_by_seller(recon: DataFrame, order_headers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered freight with no carrier bill, per seller; largest first."""
    unbilled = recon.where(F.col("recon_status") == F.lit(NOT_BILLED)).select("order_id", "seller_id", "sor_freight")
    delivered = order_headers.select("order_id", "order_delivered_customer_date")
    grouped = (
        unbilled.join(delivered, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            money_sum0("sor_freight").alias("unbilled_freight"),
            F.min("order_delivered_customer_date").alias("oldest_delivery"),
        )
    )
    states = sellers.select("seller_id", "seller_state")
    return (
        grouped.join(states, "seller_id", "left")
        .select("seller_id", "seller_state", "n_keys", "unbilled_freight", "oldest_delivery")
        .orderBy(F.col("unbilled_freight").desc(), F.col("seller_id").asc_nulls_last())
    )


def monthly_freight_variance(recon: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Accrued, billed and variance per order purchase month (NULL month when no header)."""
    months = order_headers.select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    )
    joined = recon.join(months, "order_id", "left")
    return (
        joined.groupBy("purchase_month")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(~F.col("recon_status").isin(*BENIGN)).alias("n_exceptions"),
            money_sum0(zero_if_null("sor_freight")).alias("total_sor"),
            money_sum0(zero_if_null("billed_total")).alias("total_billed"),
            money_sum0(zero_if_null("variance_amount")).alias("total_variance"),
        )
        .orderBy(F.col("purchase_month").asc_nulls_last())
    )


def seller_settlement_scorecard(
    sellers: DataFrame, exceptions: DataFrame, review: DataFrame, aging: DataFrame
) -> DataFrame:
    """One row per seller: freight exceptions, recoverable amount and receivables risk.

    The three sources are stacked into one narrow frame and aggregated in a
    single shuffle by seller, then attached to the sellers table.
    """
    zero = F.lit(0).cast(MONEY)
    exc = exceptions.select(
        "seller_id",
        F.lit(1).alias("n_exceptions"),
        F.col("impact_amount").alias("exception_impact"),
        zero.alias("recoverable"),
        zero.alias("open_ar"),
        zero.alias("ar_90plus"),
    )
    rec = review.where(F.col("recommended_action").isin(*RECOVERY_ACTIONS)).select(
        "seller_id",
        F.lit(0).alias("n_exceptions"),
        zero.alias("exception_impact"),
        F.abs(F.col("impact_amount")).alias("recoverable"),
        zero.alias("open_ar"),
        zero.alias("ar_90plus"),
    )
    ar = aging.select(
        F.col("client_id").alias("seller_id"),
        F.lit(0).alias("n_exceptions"),
        zero.alias("exception_impact"),
        zero.alias("recoverable"),
        F.col("invoice_amount").alias("open_ar"),
        F.when(F.col("aging_bucket") == "90+", F.col("invoice_amount")).otherwise(zero).alias("ar_90plus"),
    )
    per_seller = (
        exc.unionByName(rec)
        .unionByName(ar)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("n_exceptions").cast("bigint").alias("n_exceptions"),
            money_sum0("exception_impact").alias("exception_impact"),
            money_sum0("recoverable").alias("recoverable"),
            money_sum0("open_ar").alias("open_ar"),
            money_sum0("ar_90plus").alias("ar_90plus"),
        )
    )
    joined = sellers.select("seller_id", "seller_state").join(per_seller, "seller_id", "left")
    return joined.select(
        "seller_id",
        "seller_state",
        F.coalesce("n_exceptions", F.lit(0)).cast("bigint").alias("n_exceptions"),
        F.coalesce("exception_impact", zero).alias("exception_impact"),
        F.coalesce("recoverable", zero).alias("recoverable"),
        F.coalesce("open_ar", zero).alias("open_ar"),
        F.coalesce("ar_90plus", zero).alias("ar_90plus"),
    )


def late_lines_by_carrier(carrier_bill: DataFrame, days: int = 30) -> DataFrame:
    """Per carrier: distinct bill lines, lines received late, their share and lateness in days.

    A line is late when it reaches us at or after midnight starting
    ``bill_date + days + 1``; a NULL bill date is never late. Resent copies of
    a line count once (they collapse in map-side aggregation).
    """
    limit = F.date_add(F.col("bill_date"), days + 1).cast("timestamp_ntz")
    lines = carrier_bill.select("bill_line_id", "carrier_id", "bill_date", "received_at").dropDuplicates(
        ["bill_line_id"]
    )
    late = F.coalesce(F.col("received_at") >= limit, F.lit(False))
    days_late = F.when(late, F.datediff(F.to_date("received_at"), F.col("bill_date")))
    grouped = lines.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late).alias("n_late"),
        F.sum(days_late).alias("_days"),
        F.max(days_late).cast("int").alias("max_days_late"),
    )
    return grouped.select(
        "carrier_id",
        "n_lines",
        "n_late",
        pct_half_up(F.col("n_late"), F.col("n_lines"), 1, T.DecimalType(5, 1)).alias("pct_late"),
        ratio_half_up(F.col("_days"), F.col("n_late"), 1, T.DecimalType(9, 1), scale=1).alias("avg_days_late"),
        "max_days_late",
    ).orderBy(F.col("n_late").desc(), F.col("carrier_id").asc_nulls_last())


UNBILLED_BUCKETS = ["0-30", "31-60", "61-90", "90+"]


def unbilled_accrual_aging(recon: DataFrame, order_headers: DataFrame, carrier_bill: DataFrame) -> DataFrame:
    """Delivered freight with no carrier bill, aged by days from customer delivery to the billing cut-off.

    The cut-off is the latest ``bill_date`` on the carrier bill, attached as a
    one-row broadcast. Old unbilled freight is cost the platform still owes
    and must accrue at month end.
    """
    cutoff = carrier_bill.agg(F.max("bill_date").alias("_cutoff"))
    unbilled = recon.where(F.col("recon_status") == F.lit(NOT_BILLED)).select("order_id", "sor_freight")
    delivered = order_headers.select("order_id", "order_delivered_customer_date")
    dated = unbilled.join(delivered, "order_id", "left").crossJoin(F.broadcast(cutoff))
    age = F.datediff(F.col("_cutoff"), F.to_date("order_delivered_customer_date"))
    bucket = (
        F.when(age <= 30, F.lit("0-30"))
        .when(age <= 60, F.lit("31-60"))
        .when(age <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )
    rank = F.array_position(F.array(*[F.lit(b) for b in UNBILLED_BUCKETS]), F.col("age_bucket"))
    return (
        dated.withColumn("age_bucket", bucket)
        .groupBy("age_bucket")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            money_sum0("sor_freight").alias("unbilled_freight"),
            F.min("order_delivered_customer_date").alias("oldest_delivery"),
        )
        .orderBy(rank)
    )


def carrier_performance_scorecard(carrier_bill: DataFrame, recon: DataFrame, review_rows: DataFrame) -> DataFrame:
    """One row per carrier: what it billed, how much of it needs action, and what can be claimed back.

    ``recon`` is the match and ``review_rows`` the review with carrier (see
    :func:`settlekit.operators.review.review_rows`). Every source is reduced to
    one row per carrier before the joins, so the joins are tiny.
    """
    zero = F.lit(0).cast(MONEY)
    lines = carrier_bill.select("bill_line_id", "carrier_id", "billed_freight").dropDuplicates(["bill_line_id"])
    billed = lines.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum0("billed_freight").alias("billed_total"),
    )
    keys = (
        recon.where(F.col("carrier_id").isNotNull())
        .groupBy("carrier_id")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(~F.col("recon_status").isin(*BENIGN)).alias("n_exception_keys"),
        )
    )
    claims = (
        review_rows.where(F.col("recommended_action").isin(*RECOVERY_ACTIONS) & F.col("carrier_id").isNotNull())
        .groupBy("carrier_id")
        .agg(money_sum0(F.abs(F.col("impact_amount"))).alias("recoverable"))
    )
    late = late_lines_by_carrier(carrier_bill).select("carrier_id", "pct_late")
    joined = billed.join(keys, "carrier_id", "left").join(claims, "carrier_id", "left").join(late, "carrier_id", "left")
    return joined.select(
        "carrier_id",
        "n_lines",
        "billed_total",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce("n_exception_keys", F.lit(0)).cast("bigint").alias("n_exception_keys"),
        pct_half_up(F.col("n_exception_keys"), F.col("n_keys"), 1, T.DecimalType(5, 1)).alias("exception_rate_pct"),
        F.coalesce("recoverable", zero).alias("recoverable"),
        "pct_late",
    ).orderBy(F.col("recoverable").desc(), F.col("carrier_id").asc_nulls_last())


PRICED = ["MATCH", "OVERBILLED", "UNDERBILLED"]


def carrier_rate_drift(recon: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Billed against accrued freight per carrier and order purchase month, on comparably priced keys.

    Only keys billed once for a delivered order with non-zero accrual count
    (statuses MATCH, OVERBILLED, UNDERBILLED), so duplicates and phantoms do
    not distort the ratio. A ratio creeping away from 1 shows a rate change
    before it crosses the tolerance.
    """
    months = order_headers.select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    )
    priced = recon.where(F.col("recon_status").isin(*PRICED) & (F.col("sor_freight") > 0) & F.col("billed_unit").isNotNull())
    grouped = (
        priced.join(months, "order_id", "left")
        .groupBy("carrier_id", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            money_sum0("sor_freight").alias("accrued"),
            money_sum0("billed_unit").alias("billed"),
        )
    )
    return grouped.select(
        "carrier_id",
        "purchase_month",
        "n_keys",
        "accrued",
        "billed",
        ratio_half_up(F.col("billed"), F.col("accrued"), 4, T.DecimalType(9, 4), scale=1).alias("billed_to_accrued"),
    ).orderBy(F.col("carrier_id").asc_nulls_last(), F.col("purchase_month").asc_nulls_last())
