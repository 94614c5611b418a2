"""Reference SQL (DuckDB) for the invoicing jobs."""

from __future__ import annotations

FACTS_CTE = """
facts AS (
    SELECT f.order_id, f.seller_id, f.sor_freight, f.gmv, f.n_items,
           h.order_status, h.order_purchase_timestamp, h.order_delivered_customer_date, s.seller_state
    FROM (
        SELECT order_id, seller_id,
               CAST(COALESCE(SUM(freight_value), 0) AS DECIMAL(18,2)) AS sor_freight,
               CAST(COALESCE(SUM(price), 0) AS DECIMAL(18,2)) AS gmv,
               COUNT(order_item_id) AS n_items
        FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
        GROUP BY order_id, seller_id
    ) f
    LEFT JOIN order_headers h ON f.order_id = h.order_id
    LEFT JOIN sellers s ON f.seller_id = s.seller_id
)"""

INVOICE_CTES = f"""{FACTS_CTE},
monthly AS (
    SELECT g.seller_id, g.seller_state, g.ym, g.freight, g.gmv, g.n_orders,
           CAST(ROUND(g.freight + g.gmv * c.commission, 2) AS DECIMAL(18,2)) AS invoice_amount,
           CAST(g.ym + INTERVAL 1 MONTH AS DATE) AS invoice_date
    FROM (
        SELECT seller_id, seller_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS ym,
               CAST(SUM(sor_freight) AS DECIMAL(18,2)) AS freight,
               CAST(SUM(gmv) AS DECIMAL(18,2)) AS gmv,
               COUNT(*) AS n_orders
        FROM facts
        WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND seller_state IS NOT NULL
        GROUP BY 1, 2, 3
    ) g
    CROSS JOIN (SELECT MAX(value) AS commission FROM rate_card WHERE rule = 'commission_rate') c
),
seller_totals AS (
    SELECT seller_id, CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS seller_total FROM monthly GROUP BY seller_id
),
cuts AS (
    SELECT quantile_cont(CAST(t.seller_total AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(t.seller_total AS DOUBLE), 0.9) AS p90
    FROM monthly m JOIN seller_totals t ON m.seller_id = t.seller_id
),
termed AS (
    SELECT m.*,
           CAST(CASE WHEN CAST(t.seller_total AS DOUBLE) >= c.p90 THEN 50
                     WHEN CAST(t.seller_total AS DOUBLE) >= c.p50 THEN 35
                     ELSE 20 END AS INTEGER) AS credit_terms_days
    FROM monthly m JOIN seller_totals t ON m.seller_id = t.seller_id CROSS JOIN cuts c
)"""

ORDER_SELLER_FACTS = f"WITH {FACTS_CTE} SELECT * FROM facts"

MONTHLY_INVOICES = f"WITH {INVOICE_CTES} SELECT * FROM monthly"

CREDIT_TERMS = f"""WITH {INVOICE_CTES}
SELECT seller_id, seller_state, ym, freight, gmv, n_orders, invoice_amount, invoice_date, credit_terms_days,
       CAST(invoice_date + credit_terms_days AS DATE) AS due_date
FROM termed"""

LEDGER_VS_FACTS_CHECK = f"""WITH {INVOICE_CTES},
l AS (SELECT client_id, invoice_date, invoice_id, invoice_amount, credit_terms_days FROM ar_invoices),
paired AS (
    SELECT l.client_id AS l_client, l.invoice_date AS l_date, l.invoice_id,
           l.invoice_amount AS ledger_amount, l.credit_terms_days AS ledger_terms,
           f.seller_id AS f_client, f.invoice_date AS f_date,
           f.invoice_amount AS facts_amount, f.credit_terms_days AS facts_terms,
           l.client_id IS NOT NULL OR l.invoice_id IS NOT NULL AS has_l,
           f.seller_id IS NOT NULL OR f.invoice_date IS NOT NULL AS has_f
    FROM l FULL OUTER JOIN termed f ON l.client_id = f.seller_id AND l.invoice_date = f.invoice_date
),
judged AS (
    SELECT *, CASE
        WHEN NOT has_f THEN 'LEDGER_ONLY'
        WHEN NOT has_l THEN 'FACTS_ONLY'
        WHEN ledger_amount IS DISTINCT FROM facts_amount THEN 'AMOUNT_DIFF'
        WHEN ledger_terms IS DISTINCT FROM facts_terms THEN 'TERMS_DIFF'
    END AS check_status
    FROM paired
)
SELECT COALESCE(l_client, f_client) AS client_id, COALESCE(l_date, f_date) AS invoice_date, invoice_id,
       ledger_amount, facts_amount, ledger_terms, facts_terms, check_status
FROM judged WHERE check_status IS NOT NULL"""
