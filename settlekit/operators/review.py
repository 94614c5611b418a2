"""Evidence and review for the match's exceptions.

For every exception the item lines, the order header and the bill lines are
gathered in one set-based job: the base tables are semi-joined to the
exception keys and aggregated per key, never looked up row by row. Totals are
plain aggregates (partial aggregation absorbs hot keys); the nested evidence
arrays are only built where a caller asks for them, and Catalyst prunes them
from plans that use the totals alone.

Rules then give each exception a verdict, a recommended action, a confidence
and a one-sentence rationale, as column expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.money import money_sum0, percent_text, plain_text
from settlekit.operators.recon import (
    DUPLICATE,
    MISSING_ORDER,
    NOT_BILLED,
    NOT_DELIVERED,
    OVERBILLED,
    UNDERBILLED,
    tolerance,
)
from settlekit.schemas import MONEY
from settlekit.session import checkpoint_root

KEY = ["order_id", "seller_id"]
RECOVERY_ACTIONS = ["REJECT_FULL", "REJECT_DUPLICATE", "RECOVER_DIFFERENCE"]

# Verdict, recommended action and confidence per exception status.
RULES = {
    MISSING_ORDER: ("CONFIRMED", "REJECT_FULL", "HIGH"),
    NOT_DELIVERED: ("CONFIRMED", "REJECT_FULL", "HIGH"),
    DUPLICATE: ("CONFIRMED", "REJECT_DUPLICATE", "HIGH"),
    OVERBILLED: ("CONFIRMED", "RECOVER_DIFFERENCE", "MEDIUM"),
    UNDERBILLED: ("SUSPECT", "MANUAL_REVIEW", "MEDIUM"),
    NOT_BILLED: ("SUSPECT", "REQUEST_INVOICE", "MEDIUM"),
}
DEFAULT_RULE = ("PASS", "NO_ACTION", "HIGH")

REVIEW_COLUMNS = [
    "priority",
    "recon_status",
    "order_id",
    "seller_id",
    "sor_freight",
    "billed_total",
    "impact_amount",
    "verdict",
    "recommended_action",
    "confidence",
    "rationale",
]

ITEM_FIELDS = ["order_item_id", "product_id", "price", "freight_value", "shipping_limit_date"]
BILL_FIELDS = ["bill_line_id", "billed_freight", "carrier_id", "bill_date"]
ORDER_FIELDS = [
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
]
MISSING = "n/a"


def _keys(exceptions: DataFrame) -> DataFrame:
    return exceptions.select(*KEY).where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()).distinct()


def _order_ids(exceptions: DataFrame) -> DataFrame:
    return exceptions.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def evidence_totals(
    exceptions: DataFrame, order_items: DataFrame, order_headers: DataFrame, carrier_bill: DataFrame
) -> DataFrame:
    """Exception rows with totals recomputed from their documents (0 for a missing side).

    Adds ``sor_freight``, ``n_items``, ``billed_total``, ``billed_unit``,
    ``n_bill_lines`` and the header fields; the rows of ``exceptions`` are kept
    one for one.
    """
    keys = _keys(exceptions)
    items = order_items.join(keys, KEY, "left_semi").groupBy(*KEY).agg(
        money_sum0("freight_value").alias("ev_sor_freight"),
        F.count(F.lit(1)).alias("ev_n_items"),
    )
    bills = carrier_bill.join(keys, KEY, "left_semi").groupBy(*KEY).agg(
        money_sum0("billed_freight").alias("ev_billed_total"),
        F.coalesce(F.max("billed_freight"), F.lit(Decimal("0.00"))).cast(MONEY).alias("ev_billed_unit"),
        F.count(F.lit(1)).alias("ev_n_bill_lines"),
    )
    headers = order_headers.join(_order_ids(exceptions), "order_id", "left_semi").select(
        "order_id", *[F.col(c).alias(f"ev_{c}") for c in ORDER_FIELDS], F.lit(True).alias("ev_has_order")
    )
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    return (
        exceptions.join(items, KEY, "left")
        .join(bills, KEY, "left")
        .join(headers, "order_id", "left")
        .withColumn("ev_sor_freight", F.coalesce("ev_sor_freight", zero))
        .withColumn("ev_billed_total", F.coalesce("ev_billed_total", zero))
        .withColumn("ev_billed_unit", F.coalesce("ev_billed_unit", zero))
        .withColumn("ev_n_items", F.coalesce("ev_n_items", F.lit(0)).cast("int"))
        .withColumn("ev_n_bill_lines", F.coalesce("ev_n_bill_lines", F.lit(0)).cast("int"))
        .withColumn("ev_has_order", F.coalesce("ev_has_order", F.lit(False)))
    )


MATCH_DETAIL = ["n_items", "has_header"]


def evidence_from_match(exceptions: DataFrame) -> DataFrame:
    """Evidence totals taken from the match itself, without reading the documents again.

    ``exceptions`` must carry ``n_items`` and ``has_header`` (see ``keep`` in
    :func:`settlekit.operators.recon.reconcile`). For keys with
    both ids the match's sums are the document totals with NULL as 0; a key
    with a NULL id finds no documents, so its totals are 0. Same columns as
    :func:`evidence_totals`.
    """
    full_key = F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()
    zero = F.lit(Decimal("0.00")).cast(MONEY)

    def total(c: str) -> Column:
        return F.when(full_key, F.coalesce(F.col(c), zero)).otherwise(zero).cast(MONEY)

    def count(c: str) -> Column:
        return F.when(full_key, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("int")

    return exceptions.select(
        "*",
        total("sor_freight").alias("ev_sor_freight"),
        count("n_items").alias("ev_n_items"),
        total("billed_total").alias("ev_billed_total"),
        total("billed_unit").alias("ev_billed_unit"),
        count("bill_line_count").alias("ev_n_bill_lines"),
        F.coalesce(F.col("has_header"), F.lit(False)).alias("ev_has_order"),
        F.col("order_status").alias("ev_order_status"),
        *[F.lit(None).cast("timestamp_ntz").alias(f"ev_{c}") for c in ORDER_FIELDS[1:]],
    )


def evidence_trace(
    exceptions: DataFrame, order_items: DataFrame, order_headers: DataFrame, carrier_bill: DataFrame
) -> DataFrame:
    """For every exception: item lines, order header and bill lines, with recomputed totals.

    The arrays hold the documents of one key each, sorted by their fields;
    lookups match equal non-NULL ids only. Repeated item rows are kept.
    """
    keys = _keys(exceptions)
    items = order_items.join(keys, KEY, "left_semi").groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items"),
        money_sum0("freight_value").alias("sor_freight"),
    )
    bills = carrier_bill.join(keys, KEY, "left_semi").groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct(*BILL_FIELDS))).alias("bills"),
        money_sum0("billed_freight").alias("billed_total"),
        F.coalesce(F.max("billed_freight"), F.lit(Decimal("0.00"))).cast(MONEY).alias("billed_unit"),
    )
    headers = order_headers.join(_order_ids(exceptions), "order_id", "left_semi").select(
        "order_id", F.struct(*ORDER_FIELDS).alias("order")
    )
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    item_type = "array<struct<order_item_id:int,product_id:string,price:decimal(18,2),freight_value:decimal(18,2),shipping_limit_date:timestamp_ntz>>"
    bill_type = "array<struct<bill_line_id:string,billed_freight:decimal(18,2),carrier_id:string,bill_date:date>>"
    joined = (
        exceptions.select(*KEY)
        .join(items, KEY, "left")
        .join(bills, KEY, "left")
        .join(headers, "order_id", "left")
    )
    items_col = F.coalesce(F.col("items"), F.array().cast(item_type))
    bills_col = F.coalesce(F.col("bills"), F.array().cast(bill_type))
    return joined.select(
        "order_id",
        "seller_id",
        F.coalesce("sor_freight", zero).alias("sor_freight"),
        F.size(items_col).cast("int").alias("n_items"),
        F.coalesce("billed_total", zero).alias("billed_total"),
        F.coalesce("billed_unit", zero).alias("billed_unit"),
        F.size(bills_col).cast("int").alias("n_bill_lines"),
        items_col.alias("items"),
        F.col("order"),
        bills_col.alias("bills"),
    )


def _rule_column(index: int) -> Column:
    s = F.col("recon_status")
    expr = None
    for status, rule in RULES.items():
        expr = F.when(s == status, F.lit(rule[index])) if expr is None else expr.when(s == status, F.lit(rule[index]))
    return expr.otherwise(F.lit(DEFAULT_RULE[index]))


def _rationale(tol: Column) -> Column:
    sor = plain_text("ev_sor_freight")
    total = plain_text("ev_billed_total")
    unit = plain_text("ev_billed_unit")
    status_text = F.when(
        F.col("ev_has_order"),
        F.concat(F.lit("the order status is '"), F.coalesce(F.col("ev_order_status"), F.lit(MISSING)), F.lit("'")),
    ).otherwise(F.lit("no order record exists"))
    s = F.col("recon_status")
    tol_text = F.coalesce(percent_text(tol), F.lit("unset"))
    return (
        F.when(
            s == MISSING_ORDER,
            F.concat(F.lit("No accrued freight exists for this order and seller; reject the billed total of "), total, F.lit(".")),
        )
        .when(
            s == NOT_DELIVERED,
            F.concat(F.lit("Delivery is not confirmed: "), status_text, F.lit("; reject the billed total of "), total, F.lit(".")),
        )
        .when(
            s == DUPLICATE,
            F.concat(
                F.col("ev_n_bill_lines").cast("string"),
                F.lit(" bill lines for one shipment at a unit amount of "),
                unit,
                F.lit("; reject the duplicate amount of "),
                plain_text(F.col("ev_billed_total") - F.col("ev_billed_unit")),
                F.lit("."),
            ),
        )
        .when(
            s == OVERBILLED,
            F.concat(
                F.lit("Billed "),
                unit,
                F.lit(" exceeds the accrual of "),
                sor,
                F.lit(" by more than the "),
                tol_text,
                F.lit(" tolerance; recover the excess of "),
                plain_text(F.col("ev_billed_unit") - F.col("ev_sor_freight")),
                F.lit("."),
            ),
        )
        .when(
            s == UNDERBILLED,
            F.concat(
                F.lit("The accrual of "),
                sor,
                F.lit(" stands "),
                plain_text(F.col("ev_sor_freight") - F.col("ev_billed_unit")),
                F.lit(" above the billed "),
                unit,
                F.lit(", more than the tolerance allows; check the accrued rate before releasing the difference."),
            ),
        )
        .when(
            s == NOT_BILLED,
            F.concat(
                F.lit("No bill line names this delivered shipment; its freight of "),
                sor,
                F.lit(" is still owed, so leave it open until a carrier claims it."),
            ),
        )
        .otherwise(F.lit("The billed amount agrees with the accrual within tolerance."))
    )


def review_rows(evidence: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Review columns for rows of :func:`evidence_totals`, plus carrier and evidence fields."""
    with_tol = evidence.crossJoin(F.broadcast(tolerance(rate_card)))
    return with_tol.select(
        "priority",
        "recon_status",
        "order_id",
        "seller_id",
        F.col("ev_sor_freight").alias("sor_freight"),
        F.col("ev_billed_total").alias("billed_total"),
        "impact_amount",
        _rule_column(0).alias("verdict"),
        _rule_column(1).alias("recommended_action"),
        _rule_column(2).alias("confidence"),
        _rationale(F.col("tol")).alias("rationale"),
        "carrier_id",
        "ev_n_items",
        "ev_n_bill_lines",
        "ev_billed_unit",
        "ev_has_order",
        *[f"ev_{c}" for c in ORDER_FIELDS],
    )


def by_impact(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.abs(F.col("impact_amount")).desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
    )


def exception_review(
    exceptions: DataFrame,
    order_items: DataFrame,
    order_headers: DataFrame,
    carrier_bill: DataFrame,
    rate_card: DataFrame,
) -> DataFrame:
    """Verdict, action, confidence and rationale per exception; largest absolute impact first."""
    ev = evidence_totals(exceptions, order_items, order_headers, carrier_bill)
    return by_impact(review_rows(ev, rate_card).select(*REVIEW_COLUMNS))


def top_exceptions(review: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` reviewed exceptions with the largest absolute impact, priority ignored."""
    return by_impact(review).limit(n)


def review_summary(review: DataFrame) -> DataFrame:
    """Count and signed impact per verdict and recommended action."""
    return (
        review.groupBy("verdict", "recommended_action")
        .agg(F.count(F.lit(1)).alias("n"), money_sum0("impact_amount").alias("impact"))
        .orderBy(F.col("n").desc(), "verdict", "recommended_action")
    )


def recoverable_amount(review: DataFrame) -> DataFrame:
    """One row: absolute impact summed over the reject and recover actions, 0 if none."""
    return review.where(F.col("recommended_action").isin(*RECOVERY_ACTIONS)).agg(
        money_sum0(F.abs(F.col("impact_amount"))).alias("recoverable_amount")
    )


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def _top_with_evidence(
    review: DataFrame,
    n: int | None,
    order_items: DataFrame,
    order_headers: DataFrame,
    carrier_bill: DataFrame,
    rate_card: DataFrame,
) -> DataFrame:
    """The top ``n`` review rows (all when ``n`` is None) with their evidence fields.

    The top rows are picked first, so text is only built for them. They are
    stored, as all evidence lookups start from them.
    """
    top = review
    if n is not None:
        checkpoint_root(review.sparkSession)
        top = top_exceptions(review, n).checkpoint()
    exc = top.select(*KEY, "priority", "recon_status", "impact_amount", F.lit(None).cast("string").alias("carrier_id"))
    ev = evidence_totals(exc, order_items, order_headers, carrier_bill)
    detailed = review_rows(ev, rate_card)
    return detailed


def audit_memos(
    review: DataFrame,
    order_items: DataFrame,
    order_headers: DataFrame,
    carrier_bill: DataFrame,
    rate_card: DataFrame,
    n: int | None = 25,
) -> DataFrame:
    """A five-line audit memo per top exception (all exceptions when ``n`` is None)."""
    d = _top_with_evidence(review, n, order_items, order_headers, carrier_bill, rate_card)
    status = F.when(F.col("ev_has_order"), _text(F.col("ev_order_status"))).otherwise(F.lit("no order record"))
    lines = [
        F.concat(
            F.lit("["),
            _text(F.col("priority")),
            F.lit("] "),
            _text(F.col("recon_status")),
            F.lit(" | order "),
            _text(F.substring(F.col("order_id"), 1, 12)),
            F.lit(" | seller "),
            _text(F.substring(F.col("seller_id"), 1, 8)),
        ),
        F.concat(
            F.lit("Impact "),
            _text(F.col("impact_amount")),
            F.lit(" | accrued "),
            _text(F.col("sor_freight")),
            F.lit(" | billed "),
            _text(F.col("billed_total")),
            F.lit(" on "),
            _text(F.col("ev_n_bill_lines")),
            F.lit(" line(s)"),
        ),
        F.concat(
            F.lit("Documents: "),
            _text(F.col("ev_n_items")),
            F.lit(" item line(s) | order status "),
            status,
            F.lit(" | handed to carrier "),
            _text(F.col("ev_order_delivered_carrier_date")),
            F.lit(" | delivered "),
            _text(F.col("ev_order_delivered_customer_date")),
        ),
        F.concat(
            F.lit("Verdict "),
            _text(F.col("verdict")),
            F.lit(" -> "),
            _text(F.col("recommended_action")),
            F.lit(" (confidence "),
            _text(F.col("confidence")),
            F.lit(")"),
        ),
        F.concat(F.lit("Rationale: "), _text(F.col("rationale"))),
    ]
    return by_impact(d.select(*KEY, "impact_amount", F.concat_ws("\n", *lines).alias("memo")))


def evidence_briefs(
    review: DataFrame,
    order_items: DataFrame,
    order_headers: DataFrame,
    carrier_bill: DataFrame,
    rate_card: DataFrame,
    n: int | None = 25,
) -> DataFrame:
    """A short evidence brief per top exception, the text a second auditor reads."""
    d = _top_with_evidence(review, n, order_items, order_headers, carrier_bill, rate_card)
    status = F.when(F.col("ev_has_order"), _text(F.col("ev_order_status"))).otherwise(F.lit("no order record"))
    brief = F.concat_ws(
        "; ",
        F.concat(F.lit("status "), _text(F.col("recon_status"))),
        F.concat(F.lit("accrued freight "), _text(F.col("sor_freight"))),
        F.concat(F.lit("item lines "), _text(F.col("ev_n_items"))),
        F.concat(F.lit("order status "), status),
        F.concat(F.lit("customer delivery "), _text(F.col("ev_order_delivered_customer_date"))),
        F.concat(F.lit("bill lines "), _text(F.col("ev_n_bill_lines"))),
        F.concat(F.lit("billed total "), _text(F.col("billed_total"))),
        F.concat(F.lit("billed unit "), _text(F.col("ev_billed_unit"))),
    )
    return by_impact(d.select(*KEY, "impact_amount", brief.alias("brief")))


def carrier_recovery_claims(review_with_carrier: DataFrame) -> DataFrame:
    """Per carrier and recovery action: keys and absolute amount to claim back.

    ``review_with_carrier`` is :func:`review_rows` output, which keeps each
    exception's carrier from the match.
    """
    return (
        review_with_carrier.where(F.col("recommended_action").isin(*RECOVERY_ACTIONS))
        .groupBy("carrier_id", "recommended_action")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            money_sum0(F.abs(F.col("impact_amount"))).alias("claim_amount"),
        )
        .orderBy(F.col("claim_amount").desc(), F.col("carrier_id").asc_nulls_last(), "recommended_action")
    )
