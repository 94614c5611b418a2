"""Declared column types of the input tables and the saved reports.

Tables are always bound by column name and cast to these types, never by
position, so a wider or reordered file cannot shift values into the wrong
column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)

# Identifying columns per input table: a row missing any of them cannot be
# settled and is set aside at ingest.
IDENTIFYING_COLUMNS = {
    "order_items": ["order_id", "seller_id"],
    "order_headers": ["order_id"],
    "sellers": ["seller_id"],
    "carrier_bill": ["bill_line_id", "order_id", "seller_id"],
    "ar_invoices": ["invoice_id", "client_id", "invoice_date"],
    "rate_card": ["rule"],
    "ecl_matrix": ["aging_bucket"],
}


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS, B, DBL = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
    T.DoubleType(),
)

TABLES: dict[str, T.StructType] = {
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_headers": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "carrier_bill": _schema(
        ("bill_line_id", S),
        ("order_id", S),
        ("seller_id", S),
        ("billed_freight", MONEY),
        ("carrier_id", S),
        ("bill_date", D),
        ("received_at", TS),
        ("service_desc", S),
    ),
    "labelled_bill": _schema(
        ("bill_line_id", S),
        ("order_id", S),
        ("seller_id", S),
        ("billed_freight", MONEY),
        ("carrier_id", S),
        ("bill_date", D),
        ("_injected_type", S),
    ),
    "ar_invoices": _schema(
        ("invoice_id", S),
        ("client_id", S),
        ("client_state", S),
        ("invoice_date", D),
        ("credit_terms_days", I),
        ("due_date", D),
        ("invoice_amount", MONEY),
        ("paid_date", D),
        ("writeoff_date", D),
    ),
    "rate_card": _schema(("rule", S), ("value", RATE), ("note", S)),
    "ecl_matrix": _schema(("aging_bucket", S), ("ecl_rate", RATE)),
}

# Saved reports, so that a report written as delimited text loads back with
# its own types.
REPORTS: dict[str, T.StructType] = {
    "recon_summary": _schema(
        ("recon_status", S),
        ("n_records", L),
        ("pct_records", T.DecimalType(5, 2)),
        ("total_sor", MONEY),
        ("total_billed", MONEY),
        ("total_variance", MONEY),
    ),
    "recon_exceptions": _schema(
        ("order_id", S),
        ("seller_id", S),
        ("carrier_id", S),
        ("sor_freight", MONEY),
        ("billed_unit", MONEY),
        ("billed_total", MONEY),
        ("bill_line_count", L),
        ("order_status", S),
        ("recon_status", S),
        ("priority", S),
        ("priority_rank", I),
        ("impact_amount", MONEY),
    ),
    "ar_aging_summary": _schema(
        ("aging_bucket", S),
        ("n_invoices", L),
        ("open_amount", MONEY),
        ("pct_of_ar", T.DecimalType(5, 2)),
        ("ecl_rate", RATE),
        ("ecl_provision", MONEY),
    ),
    "ar_kpi": _schema(
        ("total_open_ar", MONEY),
        ("total_ecl_provision", MONEY),
        ("weighted_ecl_rate_pct", T.DecimalType(9, 2)),
        ("credit_sales_365d", MONEY),
        ("dso_days", T.DecimalType(9, 1)),
        ("written_off_365d", MONEY),
    ),
    "bad_debt_candidates": _schema(
        ("invoice_id", S),
        ("client_id", S),
        ("client_state", S),
        ("invoice_date", D),
        ("due_date", D),
        ("invoice_amount", MONEY),
        ("days_past_due", I),
    ),
    "ar_by_client": _schema(
        ("client_id", S),
        ("client_state", S),
        ("open_ar", MONEY),
        ("open_invoices", L),
        ("ar_90plus", MONEY),
        ("pct_90plus", T.DecimalType(5, 1)),
    ),
    "exception_review": _schema(
        ("priority", S),
        ("recon_status", S),
        ("order_id", S),
        ("seller_id", S),
        ("sor_freight", MONEY),
        ("billed_total", MONEY),
        ("impact_amount", MONEY),
        ("verdict", S),
        ("recommended_action", S),
        ("confidence", S),
        ("rationale", S),
    ),
    "audit_memos": _schema(
        ("order_id", S), ("seller_id", S), ("impact_amount", MONEY), ("memo", S)
    ),
    "review_summary": _schema(
        ("verdict", S), ("recommended_action", S), ("n", L), ("impact", MONEY)
    ),
    "recoverable_amount": _schema(("recoverable_amount", MONEY)),
    "recall_by_type": _schema(
        ("injected", S), ("n", L), ("hits", L), ("recall_pct", T.DecimalType(4, 1))
    ),
    "recall_overall": _schema(
        ("n", L), ("caught", L), ("recall_pct", T.DecimalType(4, 1))
    ),
}


def schema_for(name: str) -> T.StructType:
    """Declared schema of an input table or saved report (a copy, safe to extend)."""
    if name in TABLES:
        return T.StructType(list(TABLES[name].fields))
    if name in REPORTS:
        return T.StructType(list(REPORTS[name].fields))
    raise KeyError(f"no declared schema for table or report {name!r}")
