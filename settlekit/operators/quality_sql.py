"""Reference SQL (DuckDB) for the data quality profile and bill-line jobs."""

from __future__ import annotations

from settlekit.functions.sql_text import draw_sql

DATA_QUALITY_PROFILE = """
SELECT 'items_without_order' AS check_name,
       (SELECT COUNT(*) FROM order_items i
        WHERE i.order_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)) AS n_rows
UNION ALL SELECT 'delivered_without_proof',
       (SELECT COUNT(*) FROM order_headers
        WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
UNION ALL SELECT 'status_not_lowercase_trimmed',
       (SELECT COUNT(*) FROM order_headers WHERE order_status <> lower(trim(order_status)))
UNION ALL SELECT 'repeated_item_rows',
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'repeated_bill_lines',
       (SELECT COUNT(*) - COUNT(DISTINCT bill_line_id) FROM carrier_bill)
UNION ALL SELECT 'bill_amount_null', (SELECT COUNT(*) FROM carrier_bill WHERE billed_freight IS NULL)
UNION ALL SELECT 'bill_key_not_exact',
       (SELECT COUNT(*) FROM carrier_bill
        WHERE order_id <> lower(trim(order_id)) OR seller_id <> lower(trim(seller_id)))
UNION ALL SELECT 'invoice_due_null', (SELECT COUNT(*) FROM ar_invoices WHERE due_date IS NULL)
UNION ALL SELECT 'invoice_paid_before_invoice',
       (SELECT COUNT(*) FROM ar_invoices WHERE paid_date < invoice_date)
UNION ALL SELECT 'seller_state_null', (SELECT COUNT(*) FROM sellers WHERE seller_state IS NULL)"""

BILL_COLUMNS = "bill_line_id, order_id, seller_id, billed_freight, carrier_id, bill_date, received_at, service_desc"

BILL_INTAKE_DEDUP = f"""
WITH versions AS (SELECT DISTINCT {BILL_COLUMNS} FROM carrier_bill),
clean_ids AS (SELECT bill_line_id FROM versions GROUP BY bill_line_id HAVING COUNT(*) = 1)
SELECT v.* FROM versions v WHERE v.bill_line_id IN (SELECT bill_line_id FROM clean_ids)"""

LOAD_TABLE = f"SELECT {BILL_COLUMNS} FROM carrier_bill"

BILL_AUDIT_SAMPLE = f"""
SELECT DISTINCT {BILL_COLUMNS} FROM carrier_bill
WHERE {draw_sql(7, "audit", "bill_line_id")} / 4294967296.0 < 0.01"""

RAW_TABLE_INGEST = """
SELECT 'order_items' AS table_name, COUNT(*) AS n_read,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND seller_id IS NOT NULL) AS n_valid,
       COUNT(*) FILTER (WHERE order_id IS NULL OR seller_id IS NULL) AS n_quarantined FROM order_items
UNION ALL SELECT 'order_headers', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NOT NULL),
       COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_headers
UNION ALL SELECT 'sellers', COUNT(*), COUNT(*) FILTER (WHERE seller_id IS NOT NULL),
       COUNT(*) FILTER (WHERE seller_id IS NULL) FROM sellers
UNION ALL SELECT 'carrier_bill', COUNT(*),
       COUNT(*) FILTER (WHERE bill_line_id IS NOT NULL AND order_id IS NOT NULL AND seller_id IS NOT NULL),
       COUNT(*) FILTER (WHERE bill_line_id IS NULL OR order_id IS NULL OR seller_id IS NULL) FROM carrier_bill
UNION ALL SELECT 'ar_invoices', COUNT(*),
       COUNT(*) FILTER (WHERE invoice_id IS NOT NULL AND client_id IS NOT NULL AND invoice_date IS NOT NULL),
       COUNT(*) FILTER (WHERE invoice_id IS NULL OR client_id IS NULL OR invoice_date IS NULL) FROM ar_invoices
UNION ALL SELECT 'rate_card', COUNT(*), COUNT(*) FILTER (WHERE rule IS NOT NULL),
       COUNT(*) FILTER (WHERE rule IS NULL) FROM rate_card
UNION ALL SELECT 'ecl_matrix', COUNT(*), COUNT(*) FILTER (WHERE aging_bucket IS NOT NULL),
       COUNT(*) FILTER (WHERE aging_bucket IS NULL) FROM ecl_matrix"""
