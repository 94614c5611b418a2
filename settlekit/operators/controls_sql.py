"""Reference SQL (DuckDB) for the control-testing jobs.

The labelled bill is rebuilt here from the same seeded MD5 draws as
:func:`settlekit.operators.controls.inject_discrepancies`.
"""

from __future__ import annotations

from settlekit.functions.sql_text import draw_sql, ratio_sql
from settlekit.operators.invoicing_sql import FACTS_CTE
from settlekit.operators.receivables_sql import aging_ctes
from settlekit.operators.recon_sql import match_ctes, summary_select
from settlekit.operators.review_sql import EVIDENCE_CTES

SEED = 42


def _h(salt: str, key: str) -> str:
    return draw_sql(SEED, salt, key)


LABELLED_BILL_CTES = f"""{FACTS_CTE},
delivered AS (
    SELECT order_id, seller_id, sor_freight, order_id || '|' || seller_id AS k,
           {_h("cat", "order_id || '|' || seller_id")} % 10000 AS cat,
           {_h("noise", "order_id || '|' || seller_id")} % 10 AS noise,
           {_h("factor", "order_id || '|' || seller_id")} % 3500 AS u,
           {_h("dir", "order_id || '|' || seller_id")} % 10 AS dir
    FROM facts WHERE order_status = 'delivered'
),
delivered_lines AS (
    SELECT order_id, seller_id, label,
           CAST(ROUND(CASE
               WHEN label = 'MATCH' THEN sor_freight
                    + CASE noise WHEN 8 THEN 0.01 WHEN 9 THEN -0.01 ELSE 0 END
               WHEN label = 'AMOUNT_MISMATCH'
                    THEN sor_freight * (CASE WHEN dir < 6 THEN 11000 + u ELSE 5500 + u END * 0.0001)
               ELSE sor_freight END, 2) AS DECIMAL(18,2)) AS billed_freight,
           copy
    FROM (
        SELECT *, CASE WHEN cat < 8800 THEN 'MATCH' WHEN cat < 9400 THEN 'AMOUNT_MISMATCH'
                       WHEN cat < 9700 THEN 'DUPLICATE' END AS label
        FROM delivered
    ) d, generate_series(1, CASE WHEN label = 'DUPLICATE' THEN 2 ELSE 1 END) AS c(copy)
    WHERE label IS NOT NULL
),
undelivered_lines AS (
    SELECT order_id, seller_id, 'NOT_DELIVERED' AS label, sor_freight AS billed_freight, 1 AS copy
    FROM facts WHERE order_status IS DISTINCT FROM 'delivered'
    ORDER BY {_h("nd", "order_id || '|' || seller_id")}, order_id, seller_id
    LIMIT 400
),
pool AS (
    SELECT seller_id, ROW_NUMBER() OVER (ORDER BY h, seller_id) - 1 AS slot
    FROM (
        SELECT seller_id, {_h("pool", "seller_id")} AS h
        FROM (SELECT DISTINCT seller_id FROM facts)
        ORDER BY h, seller_id LIMIT 1200
    )
),
phantom_lines AS (
    SELECT md5('phantom{SEED}-' || CAST(i AS VARCHAR)) AS order_id, p.seller_id, 'MISSING_ORDER' AS label,
           CAST((500 + {_h("amt", "i")} % 5500) * 0.01 AS DECIMAL(18,2)) AS billed_freight, 1 AS copy
    FROM generate_series(0, 1199) AS g(i)
    JOIN pool p ON p.slot = {_h("pick", "i")} % (SELECT COUNT(*) FROM pool)
),
all_lines AS (
    SELECT * FROM delivered_lines
    UNION ALL SELECT * FROM undelivered_lines
    UNION ALL SELECT * FROM phantom_lines
),
labelled AS (
    SELECT 'BL-' || order_id || '-' || seller_id || '-' || CAST(copy AS VARCHAR) AS bill_line_id,
           order_id, seller_id, billed_freight,
           'CR' || lpad(CAST(1 + {_h("carrier", "'BL-' || order_id || '-' || seller_id || '-' || CAST(copy AS VARCHAR)")} % 8 AS VARCHAR), 2, '0')
               AS carrier_id,
           DATE '2018-10-31' AS bill_date,
           label AS _injected_type
    FROM all_lines
),
labelled_input AS (
    SELECT bill_line_id, order_id, seller_id, billed_freight, carrier_id, bill_date FROM labelled
)"""

SCORED_CTES = f"""{LABELLED_BILL_CTES},{match_ctes(bill="labelled_input")},
truth AS (
    SELECT order_id, seller_id, MIN(_injected_type) AS injected FROM labelled GROUP BY order_id, seller_id
    UNION ALL
    SELECT a.order_id, a.seller_id, 'DROP_NOT_BILLED'
    FROM accrual a
    WHERE a.is_delivered
      AND NOT EXISTS (SELECT 1 FROM labelled l WHERE l.order_id = a.order_id AND l.seller_id = a.seller_id)
),
scored AS (
    SELECT t.order_id, t.seller_id, t.injected, r.recon_status,
           COALESCE(CASE t.injected
               WHEN 'MATCH' THEN r.recon_status = 'MATCH'
               WHEN 'AMOUNT_MISMATCH' THEN r.recon_status IN ('OVERBILLED', 'UNDERBILLED')
               WHEN 'DUPLICATE' THEN r.recon_status = 'DUPLICATE'
               WHEN 'MISSING_ORDER' THEN r.recon_status = 'MISSING_ORDER'
               WHEN 'NOT_DELIVERED' THEN r.recon_status = 'NOT_DELIVERED'
               WHEN 'DROP_NOT_BILLED' THEN r.recon_status = 'NOT_BILLED'
           END, FALSE) AS hit
    FROM truth t LEFT JOIN recon r
      ON t.order_id IS NOT DISTINCT FROM r.order_id AND t.seller_id IS NOT DISTINCT FROM r.seller_id
)"""

INJECT_DISCREPANCIES = f"WITH {LABELLED_BILL_CTES} SELECT * FROM labelled"

LABEL_COUNTS = f"""WITH {LABELLED_BILL_CTES}
SELECT _injected_type AS injected, COUNT(*) AS n_lines FROM labelled GROUP BY 1 ORDER BY 2 DESC"""

TRUTH_LABELS = f"WITH {SCORED_CTES} SELECT order_id, seller_id, injected FROM truth"

LABELLED_BILL_RECON_SUMMARY = f"WITH {LABELLED_BILL_CTES},{match_ctes(bill='labelled_input')} {summary_select()}"

RECALL_BY_TYPE = f"""WITH {SCORED_CTES}
SELECT injected, COUNT(*) AS n, COUNT(*) FILTER (WHERE hit) AS hits,
       {ratio_sql("COUNT(*) FILTER (WHERE hit)", "COUNT(*)", 1, "DECIMAL(4,1)", cents=False)} AS recall_pct
FROM scored GROUP BY injected"""

RECALL_OVERALL_SELECT = f"""
SELECT n, caught, {ratio_sql("caught", "n", 1, "DECIMAL(4,1)", cents=False)} AS recall_pct
FROM (
    SELECT COUNT(*) AS n,
           COUNT(*) FILTER (WHERE recon_status IS NOT NULL AND recon_status NOT IN ('MATCH', 'NO_ACTIVITY'))
               AS caught
    FROM scored WHERE injected <> 'MATCH'
)"""

RECALL_OVERALL = f"WITH {SCORED_CTES} {RECALL_OVERALL_SELECT}"

PRECISION_BY_STATUS = f"""WITH {SCORED_CTES},
judged AS (
    SELECT r.recon_status,
           COALESCE(CASE t.injected
               WHEN 'MATCH' THEN r.recon_status = 'MATCH'
               WHEN 'AMOUNT_MISMATCH' THEN r.recon_status IN ('OVERBILLED', 'UNDERBILLED')
               WHEN 'DUPLICATE' THEN r.recon_status = 'DUPLICATE'
               WHEN 'MISSING_ORDER' THEN r.recon_status = 'MISSING_ORDER'
               WHEN 'NOT_DELIVERED' THEN r.recon_status = 'NOT_DELIVERED'
               WHEN 'DROP_NOT_BILLED' THEN r.recon_status = 'NOT_BILLED'
           END, FALSE) AS ok
    FROM recon r LEFT JOIN truth t
      ON t.order_id IS NOT DISTINCT FROM r.order_id AND t.seller_id IS NOT DISTINCT FROM r.seller_id
    WHERE r.recon_status <> 'NO_ACTIVITY'
)
SELECT recon_status, COUNT(*) AS n, COUNT(*) FILTER (WHERE ok) AS correct,
       {ratio_sql("COUNT(*) FILTER (WHERE ok)", "COUNT(*)", 1, "DECIMAL(4,1)", cents=False)} AS precision_pct
FROM judged GROUP BY recon_status"""

CONTROL_TOTALS_SELECT = """
SELECT f.n_keys, f.n_delivered_keys, b.n_bill_lines, a.n_invoices, a.n_unpaid, a.total_invoiced
FROM (SELECT COUNT(*) AS n_keys, COUNT(*) FILTER (WHERE order_status = 'delivered') AS n_delivered_keys
      FROM facts) f
CROSS JOIN (SELECT COUNT(*) AS n_bill_lines FROM carrier_bill) b
CROSS JOIN (SELECT COUNT(*) AS n_invoices, COUNT(*) FILTER (WHERE paid_date IS NULL) AS n_unpaid,
                   CAST(COALESCE(SUM(invoice_amount), 0) AS DECIMAL(18,2)) AS total_invoiced
            FROM ar_invoices) a"""

CONTROL_TOTALS = f"WITH {FACTS_CTE} {CONTROL_TOTALS_SELECT}"


def _kpi_scorecard() -> str:
    # Two matches are needed: the real bill (exceptions, recovery) and the
    # labelled bill (recall). The labelled one is renamed to keep CTE names apart.
    real = match_ctes()
    labelled = (
        match_ctes(bill="labelled_input")
        .replace("accrued AS", "l_accrued AS")
        .replace("FROM accrued a", "FROM l_accrued a")
        .replace("accrual AS", "l_accrual AS")
        .replace("JOIN accrual a", "JOIN l_accrual a")
        .replace("bill_rollup AS", "l_bill_rollup AS")
        .replace("FROM bill_rollup b", "FROM l_bill_rollup b")
        .replace("tol AS", "l_tol AS")
        .replace("CROSS JOIN tol", "CROSS JOIN l_tol tol")
        .replace("paired AS", "l_paired AS")
        .replace("FROM paired", "FROM l_paired")
        .replace("classified AS", "l_classified AS")
        .replace("FROM classified", "FROM l_classified")
        .replace("recon AS", "l_recon AS")
        .replace("FROM recon WHERE", "FROM l_recon WHERE")
        .replace("exceptions AS", "l_exceptions AS")
    )
    return f"""WITH {real},{EVIDENCE_CTES},{aging_ctes()},{LABELLED_BILL_CTES},{labelled},
truth AS (
    SELECT order_id, seller_id, MIN(_injected_type) AS injected FROM labelled GROUP BY order_id, seller_id
    UNION ALL
    SELECT a.order_id, a.seller_id, 'DROP_NOT_BILLED'
    FROM l_accrual a
    WHERE a.is_delivered
      AND NOT EXISTS (SELECT 1 FROM labelled l WHERE l.order_id = a.order_id AND l.seller_id = a.seller_id)
),
scored AS (
    SELECT t.injected, r.recon_status
    FROM truth t LEFT JOIN l_recon r
      ON t.order_id IS NOT DISTINCT FROM r.order_id AND t.seller_id IS NOT DISTINCT FROM r.seller_id
),
recall AS ({RECALL_OVERALL_SELECT}),
totals AS ({CONTROL_TOTALS_SELECT}),
recoverable AS (
    SELECT CAST(COALESCE(SUM(ABS(impact_amount)), 0) AS DECIMAL(18,2)) AS recoverable_amount
    FROM reviewed WHERE recommended_action IN ('REJECT_FULL', 'REJECT_DUPLICATE', 'RECOVER_DIFFERENCE')
),
over90 AS (
    SELECT CAST(COALESCE(SUM(open_amount) FILTER (WHERE aging_bucket = '90+'), 0) AS DECIMAL(18,2)) AS ar_90plus,
           CAST(COALESCE(SUM(n_invoices) FILTER (WHERE aging_bucket = '90+'), 0) AS BIGINT) AS n_90plus
    FROM summary
)
SELECT totals.n_bill_lines, (SELECT COUNT(*) FROM exceptions) AS n_exceptions,
       recoverable.recoverable_amount, recall.recall_pct, kpi.dso_days, kpi.weighted_ecl_rate_pct,
       over90.ar_90plus, over90.n_90plus,
       {ratio_sql("over90.ar_90plus", "kpi.total_open_ar", 2, "DECIMAL(5,2)")} AS pct_90plus
FROM totals, recoverable, recall, kpi, over90"""


KPI_SCORECARD = _kpi_scorecard()
