"""Reference SQL (DuckDB) for the exception review jobs."""

from __future__ import annotations

from settlekit.operators.recon_sql import match_ctes

EVIDENCE_CTES = """
ev_items AS (
    SELECT i.order_id, i.seller_id,
           CAST(COALESCE(SUM(i.freight_value), 0) AS DECIMAL(18,2)) AS ev_sor_freight,
           COUNT(*) AS ev_n_items
    FROM order_items i
    GROUP BY i.order_id, i.seller_id
),
ev_bills AS (
    SELECT b.order_id, b.seller_id,
           CAST(COALESCE(SUM(b.billed_freight), 0) AS DECIMAL(18,2)) AS ev_billed_total,
           CAST(COALESCE(MAX(b.billed_freight), 0) AS DECIMAL(18,2)) AS ev_billed_unit,
           COUNT(*) AS ev_n_bill_lines
    FROM carrier_bill b
    GROUP BY b.order_id, b.seller_id
),
evidence AS (
    SELECT e.*,
           COALESCE(i.ev_sor_freight, 0) AS ev_sor_freight,
           COALESCE(i.ev_n_items, 0) AS ev_n_items,
           COALESCE(b.ev_billed_total, 0) AS ev_billed_total,
           COALESCE(b.ev_billed_unit, 0) AS ev_billed_unit,
           COALESCE(b.ev_n_bill_lines, 0) AS ev_n_bill_lines,
           h.order_id IS NOT NULL AS ev_has_order,
           h.order_status AS ev_order_status
    FROM exceptions e
    LEFT JOIN ev_items i ON e.order_id = i.order_id AND e.seller_id = i.seller_id
    LEFT JOIN ev_bills b ON e.order_id = b.order_id AND e.seller_id = b.seller_id
    LEFT JOIN order_headers h ON e.order_id = h.order_id
),
tol_text AS (
    SELECT COALESCE(
        regexp_replace(CAST(CAST(MAX(value) * 100 AS DECIMAL(12,4)) AS VARCHAR), '(\\.\\d*?[1-9])0+$|\\.0+$', '\\1') || '%',
        'unset') AS tol_pct
    FROM rate_card WHERE rule = 'freight_tolerance_pct'
),
reviewed AS (
    SELECT e.priority, e.recon_status, e.order_id, e.seller_id,
           CAST(e.ev_sor_freight AS DECIMAL(18,2)) AS sor_freight,
           CAST(e.ev_billed_total AS DECIMAL(18,2)) AS billed_total,
           e.impact_amount,
           CASE e.recon_status
               WHEN 'MISSING_ORDER' THEN 'CONFIRMED' WHEN 'NOT_DELIVERED' THEN 'CONFIRMED'
               WHEN 'DUPLICATE' THEN 'CONFIRMED' WHEN 'OVERBILLED' THEN 'CONFIRMED'
               WHEN 'UNDERBILLED' THEN 'SUSPECT' WHEN 'NOT_BILLED' THEN 'SUSPECT' ELSE 'PASS' END AS verdict,
           CASE e.recon_status
               WHEN 'MISSING_ORDER' THEN 'REJECT_FULL' WHEN 'NOT_DELIVERED' THEN 'REJECT_FULL'
               WHEN 'DUPLICATE' THEN 'REJECT_DUPLICATE' WHEN 'OVERBILLED' THEN 'RECOVER_DIFFERENCE'
               WHEN 'UNDERBILLED' THEN 'MANUAL_REVIEW' WHEN 'NOT_BILLED' THEN 'REQUEST_INVOICE'
               ELSE 'NO_ACTION' END AS recommended_action,
           CASE e.recon_status
               WHEN 'OVERBILLED' THEN 'MEDIUM' WHEN 'UNDERBILLED' THEN 'MEDIUM' WHEN 'NOT_BILLED' THEN 'MEDIUM'
               ELSE 'HIGH' END AS confidence,
           CASE e.recon_status
               WHEN 'MISSING_ORDER' THEN
                   'No accrued freight exists for this order and seller; reject the billed total of '
                   || CAST(e.ev_billed_total AS VARCHAR) || '.'
               WHEN 'NOT_DELIVERED' THEN
                   'Delivery is not confirmed: '
                   || CASE WHEN e.ev_has_order
                           THEN 'the order status is ''' || COALESCE(e.ev_order_status, 'n/a') || ''''
                           ELSE 'no order record exists' END
                   || '; reject the billed total of ' || CAST(e.ev_billed_total AS VARCHAR) || '.'
               WHEN 'DUPLICATE' THEN
                   CAST(e.ev_n_bill_lines AS VARCHAR) || ' bill lines for one shipment at a unit amount of '
                   || CAST(e.ev_billed_unit AS VARCHAR) || '; reject the duplicate amount of '
                   || CAST(e.ev_billed_total - e.ev_billed_unit AS VARCHAR) || '.'
               WHEN 'OVERBILLED' THEN
                   'Billed ' || CAST(e.ev_billed_unit AS VARCHAR) || ' exceeds the accrual of '
                   || CAST(e.ev_sor_freight AS VARCHAR) || ' by more than the ' || t.tol_pct
                   || ' tolerance; recover the excess of ' || CAST(e.ev_billed_unit - e.ev_sor_freight AS VARCHAR) || '.'
               WHEN 'UNDERBILLED' THEN
                   'The accrual of ' || CAST(e.ev_sor_freight AS VARCHAR) || ' stands '
                   || CAST(e.ev_sor_freight - e.ev_billed_unit AS VARCHAR) || ' above the billed '
                   || CAST(e.ev_billed_unit AS VARCHAR)
                   || ', more than the tolerance allows; check the accrued rate before releasing the difference.'
               WHEN 'NOT_BILLED' THEN
                   'No bill line names this delivered shipment; its freight of ' || CAST(e.ev_sor_freight AS VARCHAR)
                   || ' is still owed, so leave it open until a carrier claims it.'
               ELSE 'The billed amount agrees with the accrual within tolerance.'
           END AS rationale,
           e.carrier_id
    FROM evidence e CROSS JOIN tol_text t
)"""

REVIEW_CTES = f"{match_ctes()},{EVIDENCE_CTES}"

REVIEW_COLUMNS = """priority, recon_status, order_id, seller_id, sor_freight, billed_total, impact_amount,
       verdict, recommended_action, confidence, rationale"""

EXCEPTION_REVIEW = f"""WITH {REVIEW_CTES}
SELECT {REVIEW_COLUMNS} FROM reviewed ORDER BY ABS(impact_amount) DESC"""

REVIEW_SUMMARY = f"""WITH {REVIEW_CTES}
SELECT verdict, recommended_action, COUNT(*) AS n,
       CAST(COALESCE(SUM(impact_amount), 0) AS DECIMAL(18,2)) AS impact
FROM reviewed GROUP BY verdict, recommended_action"""

RECOVERABLE_AMOUNT = f"""WITH {REVIEW_CTES}
SELECT CAST(COALESCE(SUM(ABS(impact_amount)), 0) AS DECIMAL(18,2)) AS recoverable_amount
FROM reviewed WHERE recommended_action IN ('REJECT_FULL', 'REJECT_DUPLICATE', 'RECOVER_DIFFERENCE')"""

CARRIER_RECOVERY_CLAIMS = f"""WITH {REVIEW_CTES}
SELECT carrier_id, recommended_action, COUNT(*) AS n_keys,
       CAST(COALESCE(SUM(ABS(impact_amount)), 0) AS DECIMAL(18,2)) AS claim_amount
FROM reviewed WHERE recommended_action IN ('REJECT_FULL', 'REJECT_DUPLICATE', 'RECOVER_DIFFERENCE')
GROUP BY carrier_id, recommended_action"""

SELLER_SETTLEMENT_SCORECARD_TEMPLATE = """WITH {ctes},
parts AS (
    SELECT seller_id, 1 AS n_exceptions, impact_amount AS exception_impact,
           CAST(0 AS DECIMAL(18,2)) AS recoverable, CAST(0 AS DECIMAL(18,2)) AS open_ar,
           CAST(0 AS DECIMAL(18,2)) AS ar_90plus
    FROM exceptions
    UNION ALL
    SELECT seller_id, 0, 0, ABS(impact_amount), 0, 0 FROM reviewed
    WHERE recommended_action IN ('REJECT_FULL', 'REJECT_DUPLICATE', 'RECOVER_DIFFERENCE')
    UNION ALL
    SELECT client_id, 0, 0, 0, invoice_amount, CASE WHEN aging_bucket = '90+' THEN invoice_amount ELSE 0 END
    FROM aging
),
per_seller AS (
    SELECT seller_id, SUM(n_exceptions) AS n_exceptions, SUM(exception_impact) AS exception_impact,
           SUM(recoverable) AS recoverable, SUM(open_ar) AS open_ar, SUM(ar_90plus) AS ar_90plus
    FROM parts WHERE seller_id IS NOT NULL GROUP BY seller_id
)
SELECT s.seller_id, s.seller_state,
       CAST(COALESCE(p.n_exceptions, 0) AS BIGINT) AS n_exceptions,
       CAST(COALESCE(p.exception_impact, 0) AS DECIMAL(18,2)) AS exception_impact,
       CAST(COALESCE(p.recoverable, 0) AS DECIMAL(18,2)) AS recoverable,
       CAST(COALESCE(p.open_ar, 0) AS DECIMAL(18,2)) AS open_ar,
       CAST(COALESCE(p.ar_90plus, 0) AS DECIMAL(18,2)) AS ar_90plus
FROM sellers s LEFT JOIN per_seller p ON s.seller_id = p.seller_id"""


def _scorecard() -> str:
    from settlekit.operators.receivables_sql import aging_ctes

    return SELLER_SETTLEMENT_SCORECARD_TEMPLATE.format(ctes=f"{REVIEW_CTES},{aging_ctes()}")


SELLER_SETTLEMENT_SCORECARD = _scorecard()


def _carrier_scorecard() -> str:
    from settlekit.functions.sql_text import ratio_sql
    from settlekit.operators.recon_sql import LATE_LINES_BY_CARRIER

    return f"""WITH {REVIEW_CTES},
lines AS (SELECT DISTINCT ON (bill_line_id) bill_line_id, carrier_id, billed_freight FROM carrier_bill),
billed AS (
    SELECT carrier_id, COUNT(*) AS n_lines, CAST(COALESCE(SUM(billed_freight), 0) AS DECIMAL(18,2)) AS billed_total
    FROM lines GROUP BY carrier_id
),
keyed AS (
    SELECT carrier_id, COUNT(*) AS n_keys,
           COUNT(*) FILTER (WHERE recon_status NOT IN ('MATCH', 'NO_ACTIVITY')) AS n_exception_keys
    FROM recon WHERE carrier_id IS NOT NULL GROUP BY carrier_id
),
claims AS (
    SELECT carrier_id, CAST(COALESCE(SUM(ABS(impact_amount)), 0) AS DECIMAL(18,2)) AS recoverable
    FROM reviewed
    WHERE recommended_action IN ('REJECT_FULL', 'REJECT_DUPLICATE', 'RECOVER_DIFFERENCE') AND carrier_id IS NOT NULL
    GROUP BY carrier_id
),
late AS ({LATE_LINES_BY_CARRIER})
SELECT b.carrier_id, b.n_lines, b.billed_total,
       CAST(COALESCE(k.n_keys, 0) AS BIGINT) AS n_keys,
       CAST(COALESCE(k.n_exception_keys, 0) AS BIGINT) AS n_exception_keys,
       {ratio_sql("k.n_exception_keys", "k.n_keys", 1, "DECIMAL(5,1)", cents=False)} AS exception_rate_pct,
       COALESCE(c.recoverable, CAST(0 AS DECIMAL(18,2))) AS recoverable,
       l.pct_late
FROM billed b
LEFT JOIN keyed k ON b.carrier_id IS NOT DISTINCT FROM k.carrier_id
LEFT JOIN claims c ON b.carrier_id IS NOT DISTINCT FROM c.carrier_id
LEFT JOIN late l ON b.carrier_id IS NOT DISTINCT FROM l.carrier_id
ORDER BY recoverable DESC"""


CARRIER_PERFORMANCE_SCORECARD = _carrier_scorecard()
