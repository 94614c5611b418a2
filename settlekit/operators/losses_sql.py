"""Reference SQL (DuckDB) for the checks of expected credit losses."""

from __future__ import annotations

from settlekit.operators.receivables_sql import AGING_ROLL_RATES, AR_AGING_SUMMARY

PROVISION_BACKTEST = """WITH dates AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', MIN(invoice_date)), date_trunc('month', MAX(invoice_date)),
                                       INTERVAL 1 MONTH)) AS DATE) AS d
    FROM ar_invoices
),
open_rows AS (
    SELECT d, (SELECT MAX(d) FROM dates) AS s, i.*,
           CASE WHEN due_date > d THEN 'Current' WHEN d - due_date <= 30 THEN '1-30' WHEN d - due_date <= 60 THEN '31-60'
                WHEN d - due_date <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket
    FROM dates JOIN ar_invoices i
      ON invoice_date <= d AND (paid_date IS NULL OR paid_date > d) AND (writeoff_date IS NULL OR writeoff_date > d)
),
ended AS (
    SELECT *, CASE WHEN writeoff_date <= s THEN 'lost' WHEN paid_date <= s THEN 'paid' ELSE 'open' END AS ending FROM open_rows
),
totals AS (
    SELECT d AS as_of_date, aging_bucket, CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS open_amount,
           CAST(COALESCE(SUM(invoice_amount) FILTER (WHERE ending = 'lost'), 0) AS DECIMAL(18,2)) AS written_off_later,
           CAST(COALESCE(SUM(invoice_amount) FILTER (WHERE ending = 'paid'), 0) AS DECIMAL(18,2)) AS paid_later,
           CAST(COALESCE(SUM(invoice_amount) FILTER (WHERE ending = 'open'), 0) AS DECIMAL(18,2)) AS still_open
    FROM ended GROUP BY ALL
)
SELECT as_of_date, aging_bucket, open_amount, CAST(ROUND(open_amount * ecl_rate, 2) AS DECIMAL(18,2)) AS ecl_provision,
       written_off_later, paid_later, still_open
FROM totals LEFT JOIN ecl_matrix USING (aging_bucket)"""

# Follows the money month by month until next to nothing is left, instead of solving equations.
LIFETIME_CREDIT_LOSS = f"""WITH RECURSIVE rates AS ({AGING_ROLL_RATES}),
summary AS ({AR_AGING_SUMMARY}),
money AS (
    SELECT 0 AS month, from_bucket AS aging_bucket, from_bucket AS state, CAST(1 AS DOUBLE) AS share
    FROM (SELECT DISTINCT from_bucket FROM rates)
    UNION ALL
    SELECT month + 1, aging_bucket, to_state, SUM(share * roll_rate)
    FROM money JOIN rates ON state = from_bucket WHERE month < 500 GROUP BY month, aging_bucket, to_state
),
chances AS (
    SELECT aging_bucket, COALESCE(SUM(share) FILTER (WHERE state = 'Paid'), 0) AS p_paid,
           COALESCE(SUM(share) FILTER (WHERE state = 'Written off'), 0) AS p_written_off
    FROM money GROUP BY aging_bucket
)
SELECT aging_bucket, COALESCE(p_paid, 0) AS p_paid, COALESCE(p_written_off, 0) AS p_written_off, m.ecl_rate,
       CAST(COALESCE(open_amount, 0) AS DECIMAL(18,2)) AS open_amount,
       CAST(COALESCE(open_amount, 0) AS DOUBLE) * COALESCE(p_written_off, 0) AS expected_loss
FROM chances FULL JOIN summary USING (aging_bucket) LEFT JOIN ecl_matrix m USING (aging_bucket)"""
