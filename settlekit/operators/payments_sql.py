"""Reference SQL (DuckDB) for the carrier payment proposal."""

from __future__ import annotations

from settlekit.operators.recon_sql import match_ctes

CARRIER_PAYMENT_LINES = f"""WITH lines AS (
    SELECT DISTINCT bill_line_id, carrier_id, order_id, seller_id, billed_freight FROM carrier_bill
),
{match_ctes("lines")},
placed AS (
    SELECT *, COALESCE(billed_freight, 0) AS billed,
           ROW_NUMBER() OVER (PARTITION BY order_id, seller_id
                              ORDER BY billed_freight DESC NULLS LAST, bill_line_id) AS place
    FROM lines
),
decided AS (
    SELECT p.*, COALESCE(r.recon_status, 'MISSING_ORDER') AS status, r.sor_freight
    FROM placed p LEFT JOIN recon r ON p.order_id = r.order_id AND p.seller_id = r.seller_id
)
SELECT bill_line_id, carrier_id, order_id, seller_id, billed_freight, status AS recon_status,
       CAST(CASE WHEN status = 'MATCH' OR (status = 'DUPLICATE' AND place = 1) THEN billed
                 WHEN status = 'OVERBILLED' THEN sor_freight ELSE 0 END AS DECIMAL(18,2)) AS pay_amount,
       CAST(CASE WHEN status IN ('MISSING_ORDER', 'NOT_DELIVERED') OR (status = 'DUPLICATE' AND place > 1) THEN billed
                 WHEN status = 'OVERBILLED' THEN billed - sor_freight ELSE 0 END AS DECIMAL(18,2)) AS reject_amount,
       CAST(CASE WHEN status = 'UNDERBILLED' THEN billed ELSE 0 END AS DECIMAL(18,2)) AS hold_amount
FROM decided"""
