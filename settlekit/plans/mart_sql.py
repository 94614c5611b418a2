"""Reference SQL for the dashboard's tables."""

from settlekit.operators.recon_sql import match_ctes

DASHBOARD_MART_TABLES = f"""WITH {match_ctes()},
freight AS (
    SELECT r.*, date_trunc('month', h.order_purchase_timestamp) AS month
    FROM recon r LEFT JOIN order_headers h ON r.order_id = h.order_id
),
sellers_named AS (
    SELECT seller_id AS id FROM sellers UNION SELECT seller_id FROM freight UNION SELECT client_id FROM ar_invoices
),
months AS (
    SELECT month FROM freight UNION SELECT date_trunc('month', invoice_date) FROM ar_invoices
)
SELECT 'fact_freight' AS table_name, COUNT(*) AS n_rows, CAST(SUM(billed_total) AS DECIMAL(18,2)) AS total_amount FROM freight
UNION ALL SELECT 'fact_invoices', COUNT(*), CAST(SUM(invoice_amount) AS DECIMAL(18,2)) FROM ar_invoices
UNION ALL SELECT 'dim_seller', COUNT(id) + 1, NULL FROM sellers_named
UNION ALL SELECT 'dim_carrier', COUNT(DISTINCT carrier_id) + 1, NULL FROM freight
UNION ALL SELECT 'dim_month', COUNT(month) + 1, NULL FROM months"""
