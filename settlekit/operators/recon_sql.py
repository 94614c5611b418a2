"""Reference SQL (DuckDB) for the reconciliation jobs.

Each constant is a complete query over the tables registered as views under
their own names. Tests run it next to the Spark job on the same folder and
compare the rows.
"""

from __future__ import annotations

from settlekit.functions.sql_text import ratio_sql


def match_ctes(
    bill: str = "carrier_bill", tol: str | None = None, items: str = "order_items", headers: str = "order_headers"
) -> str:
    """CTEs ``accrual``, ``bill_rollup`` and ``recon`` over tables or CTEs of the given names."""
    tol_cte = (
        f"tol AS (SELECT CAST({tol} AS DECIMAL(9,6)) AS tol)"
        if tol is not None
        else "tol AS (SELECT MAX(value) AS tol FROM rate_card WHERE rule = 'freight_tolerance_pct')"
    )
    return f"""
accrued AS (
    SELECT order_id, seller_id, CAST(SUM(freight_value) AS DECIMAL(18,2)) AS sor_freight
    FROM {items} GROUP BY order_id, seller_id
),
accrual AS (
    SELECT a.order_id, a.seller_id, a.sor_freight, h.order_status,
           COALESCE(h.order_status = 'delivered' AND h.order_delivered_customer_date IS NOT NULL, FALSE)
               AS is_delivered
    FROM accrued a LEFT JOIN {headers} h ON a.order_id = h.order_id
),
bill_rollup AS (
    SELECT order_id, seller_id, COUNT(*) AS bill_line_count,
           CAST(SUM(billed_freight) AS DECIMAL(18,2)) AS billed_total,
           CAST(MAX(billed_freight) AS DECIMAL(18,2)) AS billed_unit,
           MIN(carrier_id) AS carrier_id
    FROM {bill} GROUP BY order_id, seller_id
),
{tol_cte},
paired AS (
    SELECT b.order_id AS b_order_id, b.seller_id AS b_seller_id,
           a.order_id AS a_order_id, a.seller_id AS a_seller_id,
           b.carrier_id, a.sor_freight, b.billed_unit, b.billed_total, b.bill_line_count,
           a.order_status, a.is_delivered, tol.tol
    FROM bill_rollup b
    FULL OUTER JOIN accrual a ON b.order_id = a.order_id AND b.seller_id = a.seller_id
    CROSS JOIN tol
),
classified AS (
    SELECT COALESCE(b_order_id, a_order_id) AS order_id,
           COALESCE(b_seller_id, a_seller_id) AS seller_id,
           carrier_id, sor_freight, billed_unit, billed_total, bill_line_count, order_status, is_delivered,
           CAST(COALESCE(billed_unit, 0) - COALESCE(sor_freight, 0) AS DECIMAL(18,2)) AS variance_amount,
           CASE
               WHEN a_order_id IS NULL THEN 'MISSING_ORDER'
               WHEN b_order_id IS NULL AND is_delivered THEN 'NOT_BILLED'
               WHEN b_order_id IS NULL THEN 'NO_ACTIVITY'
               WHEN bill_line_count > 1 THEN 'DUPLICATE'
               WHEN NOT COALESCE(is_delivered, FALSE) THEN 'NOT_DELIVERED'
               WHEN ABS(billed_unit - sor_freight) > sor_freight * tol
                   THEN CASE WHEN billed_unit > sor_freight THEN 'OVERBILLED' ELSE 'UNDERBILLED' END
               ELSE 'MATCH'
           END AS recon_status,
           tol
    FROM paired
),
recon AS (
    SELECT order_id, seller_id, carrier_id, sor_freight, billed_unit, billed_total, bill_line_count,
           order_status, is_delivered, variance_amount, recon_status,
           CASE recon_status
               WHEN 'MISSING_ORDER' THEN 'P1' WHEN 'NOT_DELIVERED' THEN 'P1' WHEN 'DUPLICATE' THEN 'P1'
               WHEN 'OVERBILLED' THEN 'P2' WHEN 'UNDERBILLED' THEN 'P2' WHEN 'NOT_BILLED' THEN 'P3'
               ELSE 'P0' END AS priority,
           CAST(CASE recon_status
               WHEN 'MISSING_ORDER' THEN 1 WHEN 'NOT_DELIVERED' THEN 2 WHEN 'DUPLICATE' THEN 3
               WHEN 'OVERBILLED' THEN 4 WHEN 'UNDERBILLED' THEN 4 WHEN 'NOT_BILLED' THEN 5
               ELSE 0 END AS INTEGER) AS priority_rank,
           tol
    FROM classified
),
exceptions AS (
    SELECT order_id, seller_id, carrier_id, sor_freight, billed_unit, billed_total, bill_line_count,
           order_status, recon_status, priority, priority_rank,
           CAST(CASE recon_status
               WHEN 'MISSING_ORDER' THEN billed_total
               WHEN 'NOT_DELIVERED' THEN billed_total
               WHEN 'DUPLICATE' THEN billed_total - billed_unit
               WHEN 'OVERBILLED' THEN variance_amount
               WHEN 'UNDERBILLED' THEN variance_amount
               WHEN 'NOT_BILLED' THEN -sor_freight
               ELSE 0 END AS DECIMAL(18,2)) AS impact_amount
    FROM recon WHERE recon_status NOT IN ('MATCH', 'NO_ACTIVITY')
)"""


MATCH_SELECT = """
SELECT order_id, seller_id, carrier_id, sor_freight, billed_unit, billed_total, bill_line_count,
       order_status, is_delivered, variance_amount, recon_status, priority, priority_rank
FROM recon"""

FREIGHT_ACCRUAL = f"WITH {match_ctes()} SELECT * FROM accrual"

BILL_ROLLUP = f"WITH {match_ctes()} SELECT * FROM bill_rollup"

THREE_WAY_MATCH = f"WITH {match_ctes()} {MATCH_SELECT}"

RECON_EXCEPTIONS = f"""WITH {match_ctes()}
SELECT * FROM exceptions ORDER BY priority_rank, ABS(impact_amount) DESC"""


def summary_select(source: str = "recon") -> str:
    pct = ratio_sql("n_records", "SUM(n_records) OVER ()", 2, "DECIMAL(5,2)", cents=False)
    return f"""
SELECT recon_status, n_records, {pct} AS pct_records, total_sor, total_billed, total_variance
FROM (
    SELECT recon_status, COUNT(*) AS n_records,
           CAST(COALESCE(SUM(COALESCE(sor_freight, 0)), 0) AS DECIMAL(18,2)) AS total_sor,
           CAST(COALESCE(SUM(COALESCE(billed_total, 0)), 0) AS DECIMAL(18,2)) AS total_billed,
           CAST(COALESCE(SUM(variance_amount), 0) AS DECIMAL(18,2)) AS total_variance
    FROM {source} GROUP BY recon_status
) s
ORDER BY n_records DESC, recon_status"""


RECON_SUMMARY = f"WITH {match_ctes()} {summary_select()}"

DUPLICATE_BILL_LINES = """
WITH keyed AS (
    SELECT * FROM carrier_bill WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
),
ranked AS (
    SELECT *,
           COUNT(*) OVER (PARTITION BY order_id, seller_id) AS n_lines,
           ROW_NUMBER() OVER (
               PARTITION BY order_id, seller_id
               ORDER BY billed_freight DESC NULLS LAST,
                        bill_line_id ASC NULLS FIRST, order_id ASC NULLS FIRST, seller_id ASC NULLS FIRST,
                        billed_freight ASC NULLS FIRST, carrier_id ASC NULLS FIRST, bill_date ASC NULLS FIRST,
                        received_at ASC NULLS FIRST, service_desc ASC NULLS FIRST
           ) AS rn
    FROM keyed
)
SELECT bill_line_id, order_id, seller_id, billed_freight, carrier_id, bill_date, received_at, service_desc
FROM ranked WHERE n_lines > 1 AND rn > 1"""

PHANTOM_BILL_LINES = """
WITH item_keys AS (
    SELECT DISTINCT order_id, seller_id FROM order_items
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
),
known AS (
    SELECT order_id FROM order_items WHERE order_id IS NOT NULL
    UNION SELECT order_id FROM order_headers WHERE order_id IS NOT NULL
)
SELECT b.bill_line_id, b.order_id, b.seller_id, b.billed_freight, b.carrier_id, b.bill_date,
       b.order_id IN (SELECT order_id FROM known) IS TRUE AS order_known
FROM carrier_bill b
WHERE NOT EXISTS (
    SELECT 1 FROM item_keys k WHERE k.order_id = b.order_id AND k.seller_id = b.seller_id
)"""

UNBILLED_BY_SELLER = f"""WITH {match_ctes()}
SELECT u.seller_id, s.seller_state, u.n_keys, u.unbilled_freight, u.oldest_delivery
FROM (
    SELECT r.seller_id, COUNT(*) AS n_keys,
           CAST(COALESCE(SUM(r.sor_freight), 0) AS DECIMAL(18,2)) AS unbilled_freight,
           MIN(h.order_delivered_customer_date) AS oldest_delivery
    FROM recon r LEFT JOIN order_headers h ON r.order_id = h.order_id
    WHERE r.recon_status = 'NOT_BILLED'
    GROUP BY r.seller_id
) u LEFT JOIN sellers s ON u.seller_id = s.seller_id
ORDER BY u.unbilled_freight DESC"""


def _tolerance_query(values: tuple[str, ...]) -> str:
    parts = []
    for t in values:
        parts.append(
            f"""SELECT * FROM (WITH {match_ctes(tol=t)}
 SELECT CAST({t} AS DECIMAL(9,6)) AS tolerance, recon_status, COUNT(*) AS n_records,
        CAST(COALESCE(SUM(CASE recon_status
            WHEN 'MISSING_ORDER' THEN billed_total
            WHEN 'NOT_DELIVERED' THEN billed_total
            WHEN 'DUPLICATE' THEN billed_total - billed_unit
            WHEN 'OVERBILLED' THEN variance_amount
            WHEN 'UNDERBILLED' THEN variance_amount
            WHEN 'NOT_BILLED' THEN -sor_freight
            ELSE 0 END), 0) AS DECIMAL(18,2)) AS total_impact
 FROM recon GROUP BY recon_status)"""
        )
    return "\nUNION ALL\n".join(parts)


TOLERANCE_SENSITIVITY = _tolerance_query(("0", "0.01", "0.02", "0.05", "0.10"))

EXCEPTIONS_BY_CARRIER = f"""WITH {match_ctes()},
carrier_billed AS (
    SELECT carrier_id, SUM(billed_total) AS billed FROM recon WHERE carrier_id IS NOT NULL GROUP BY carrier_id
),
grouped AS (
    SELECT carrier_id, recon_status, COUNT(*) AS n_keys,
           CAST(COALESCE(SUM(billed_total), 0) AS DECIMAL(18,2)) AS billed_total,
           CAST(COALESCE(SUM(impact_amount), 0) AS DECIMAL(18,2)) AS impact
    FROM exceptions GROUP BY carrier_id, recon_status
)
SELECT g.carrier_id, g.recon_status, g.n_keys, g.billed_total, g.impact,
       {ratio_sql("g.impact", "c.billed", 2, "DECIMAL(9,2)")} AS share_of_billed_pct
FROM grouped g LEFT JOIN carrier_billed c ON g.carrier_id = c.carrier_id"""

EXCEPTIONS_BY_SELLER_STATE = f"""WITH {match_ctes()}
SELECT s.seller_state, e.recon_status, COUNT(*) AS n_keys,
       CAST(COALESCE(SUM(e.impact_amount), 0) AS DECIMAL(18,2)) AS impact
FROM exceptions e LEFT JOIN sellers s ON e.seller_id = s.seller_id
GROUP BY s.seller_state, e.recon_status"""

MONTHLY_FREIGHT_VARIANCE = f"""WITH {match_ctes()}
SELECT CAST(date_trunc('month', h.order_purchase_timestamp) AS DATE) AS purchase_month,
       COUNT(*) AS n_keys,
       COUNT(*) FILTER (WHERE r.recon_status NOT IN ('MATCH', 'NO_ACTIVITY')) AS n_exceptions,
       CAST(COALESCE(SUM(COALESCE(r.sor_freight, 0)), 0) AS DECIMAL(18,2)) AS total_sor,
       CAST(COALESCE(SUM(COALESCE(r.billed_total, 0)), 0) AS DECIMAL(18,2)) AS total_billed,
       CAST(COALESCE(SUM(COALESCE(r.variance_amount, 0)), 0) AS DECIMAL(18,2)) AS total_variance
FROM recon r LEFT JOIN order_headers h ON r.order_id = h.order_id
GROUP BY 1 ORDER BY 1 NULLS LAST"""

LATE_LINES_BY_CARRIER = f"""
WITH lines AS (
    SELECT DISTINCT ON (bill_line_id) bill_line_id, carrier_id, bill_date, received_at FROM carrier_bill
),
flagged AS (
    SELECT carrier_id,
           COALESCE(received_at >= CAST(bill_date + 31 AS TIMESTAMP), FALSE) AS late,
           date_diff('day', bill_date, CAST(received_at AS DATE)) AS days
    FROM lines
),
grouped AS (
    SELECT carrier_id, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE late) AS n_late,
           SUM(days) FILTER (WHERE late) AS total_days,
           CAST(MAX(days) FILTER (WHERE late) AS INTEGER) AS max_days_late
    FROM flagged GROUP BY carrier_id
)
SELECT carrier_id, n_lines, n_late,
       {ratio_sql("n_late", "n_lines", 1, "DECIMAL(5,1)", cents=False)} AS pct_late,
       {ratio_sql("total_days", "n_late", 1, "DECIMAL(9,1)", scale=1, cents=False)} AS avg_days_late,
       max_days_late
FROM grouped ORDER BY n_late DESC"""

UNBILLED_ACCRUAL_AGING = f"""WITH {match_ctes()},
cutoff AS (SELECT MAX(bill_date) AS cutoff FROM carrier_bill),
dated AS (
    SELECT r.sor_freight, h.order_delivered_customer_date AS delivered,
           date_diff('day', CAST(h.order_delivered_customer_date AS DATE), c.cutoff) AS age
    FROM recon r LEFT JOIN order_headers h ON r.order_id = h.order_id CROSS JOIN cutoff c
    WHERE r.recon_status = 'NOT_BILLED'
)
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '90+' END
           AS age_bucket,
       COUNT(*) AS n_keys,
       CAST(COALESCE(SUM(sor_freight), 0) AS DECIMAL(18,2)) AS unbilled_freight,
       MIN(delivered) AS oldest_delivery
FROM dated GROUP BY 1 ORDER BY 1"""

CARRIER_RATE_DRIFT = f"""WITH {match_ctes()},
grouped AS (
    SELECT r.carrier_id, CAST(date_trunc('month', h.order_purchase_timestamp) AS DATE) AS purchase_month,
           COUNT(*) AS n_keys,
           CAST(COALESCE(SUM(r.sor_freight), 0) AS DECIMAL(18,2)) AS accrued,
           CAST(COALESCE(SUM(r.billed_unit), 0) AS DECIMAL(18,2)) AS billed
    FROM recon r LEFT JOIN order_headers h ON r.order_id = h.order_id
    WHERE r.recon_status IN ('MATCH', 'OVERBILLED', 'UNDERBILLED') AND r.sor_freight > 0 AND r.billed_unit IS NOT NULL
    GROUP BY 1, 2
)
SELECT carrier_id, purchase_month, n_keys, accrued, billed,
       {ratio_sql("billed", "accrued", 4, "DECIMAL(9,4)", scale=1)} AS billed_to_accrued
FROM grouped ORDER BY carrier_id, purchase_month"""


#: The match as known at the end of 2018-06-30.
RECON_AS_OF = f"""WITH bill_then AS (
    SELECT * FROM carrier_bill WHERE received_at < TIMESTAMP '2018-07-01'
),
headers_then AS (
    SELECT order_id, order_status,
           CASE WHEN order_delivered_customer_date < TIMESTAMP '2018-07-01' THEN order_delivered_customer_date END
               AS order_delivered_customer_date
    FROM order_headers
),
items_then AS (
    SELECT i.* FROM order_items i
    WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id
                      AND h.order_purchase_timestamp >= TIMESTAMP '2018-07-01')
),
{match_ctes("bill_then", items="items_then", headers="headers_then")} {MATCH_SELECT}"""

CARRIER_BILL_CYCLE_TIMES = """WITH lines AS (
    SELECT DISTINCT bill_line_id, order_id, carrier_id, bill_date, received_at FROM carrier_bill
),
delays AS (
    SELECT l.carrier_id, CAST(date_trunc('month', l.bill_date) AS DATE) AS bill_month,
           l.bill_date - CAST(h.order_delivered_customer_date AS DATE) AS billing,
           CAST(l.received_at AS DATE) - l.bill_date AS receipt
    FROM lines l LEFT JOIN order_headers h ON l.order_id = h.order_id
)
SELECT carrier_id, bill_month, COUNT(*) AS n_lines, COUNT(billing) AS n_delivered,
       quantile_cont(CAST(billing AS DOUBLE), 0.5) AS median_delivery_to_bill,
       quantile_cont(CAST(billing AS DOUBLE), 0.9) AS p90_delivery_to_bill,
       quantile_cont(CAST(receipt AS DOUBLE), 0.5) AS median_bill_to_receipt,
       quantile_cont(CAST(receipt AS DOUBLE), 0.9) AS p90_bill_to_receipt
FROM delays GROUP BY carrier_id, bill_month"""

PHANTOM_LINE_REMATCH = """WITH keys AS (
    SELECT order_id, seller_id, CAST(SUM(freight_value) AS DECIMAL(18,2)) AS sor_freight
    FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY order_id, seller_id
),
candidates AS (
    SELECT k.*, EXISTS (SELECT 1 FROM carrier_bill b WHERE b.order_id = k.order_id AND b.seller_id = k.seller_id)
               AS already_billed
    FROM keys k
),
unmatched AS (
    SELECT DISTINCT bill_line_id, order_id, seller_id, billed_freight FROM carrier_bill b
    WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE b.order_id = k.order_id AND b.seller_id = k.seller_id)
),
proposals AS (
    SELECT u.*, c.order_id AS proposed_order_id, c.seller_id AS proposed_seller_id, c.sor_freight AS proposed_freight,
           c.already_billed, COALESCE(lower(trim(u.seller_id)) = lower(trim(c.seller_id)), FALSE) AS same_seller
    FROM unmatched u LEFT JOIN candidates c ON lower(trim(u.order_id)) = lower(trim(c.order_id))
)
SELECT bill_line_id, order_id, seller_id, billed_freight,
       CASE WHEN proposed_order_id IS NULL THEN 'NONE' WHEN same_seller THEN 'ID_FORM' ELSE 'OTHER_SELLER' END AS match_kind,
       proposed_order_id, proposed_seller_id, proposed_freight, already_billed
FROM proposals
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY bill_line_id
    ORDER BY same_seller DESC, already_billed, ABS(billed_freight - proposed_freight) NULLS LAST,
             proposed_order_id, proposed_seller_id) = 1"""
