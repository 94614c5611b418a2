"""Reference SQL (DuckDB) for the receivables jobs."""

from __future__ import annotations

from settlekit.functions.sql_text import ratio_sql


def aging_ctes(ledger: str = "ar_invoices") -> str:
    """CTEs ``snap``, ``aging``, ``summary`` and ``kpi`` over a ledger table or CTE."""
    pct = ratio_sql("open_amount", "SUM(open_amount) OVER ()", 2, "DECIMAL(5,2)")
    rate = ratio_sql("a.total_ecl", "a.total_ar", 2, "DECIMAL(9,2)")
    dso = ratio_sql("a.total_ar", "s.sales", 1, "DECIMAL(9,1)", scale=365)
    return f"""
snap AS (SELECT MAX(invoice_date) AS as_of_date FROM {ledger}),
aging AS (
    SELECT i.invoice_id, i.client_id, i.client_state, i.invoice_date, i.due_date, i.credit_terms_days,
           i.invoice_amount, i.paid_date, p.as_of_date,
           CAST(date_diff('day', i.due_date, p.as_of_date) AS INTEGER) AS days_past_due,
           CASE
               WHEN i.due_date > p.as_of_date THEN 'Current'
               WHEN date_diff('day', i.due_date, p.as_of_date) <= 30 THEN '1-30'
               WHEN date_diff('day', i.due_date, p.as_of_date) <= 60 THEN '31-60'
               WHEN date_diff('day', i.due_date, p.as_of_date) <= 90 THEN '61-90'
               ELSE '90+'
           END AS aging_bucket
    FROM {ledger} i CROSS JOIN snap p
    WHERE i.invoice_date <= p.as_of_date
      AND (i.paid_date IS NULL OR i.paid_date > p.as_of_date)
      AND (i.writeoff_date IS NULL OR i.writeoff_date > p.as_of_date)
),
bucketed AS (
    SELECT aging_bucket, COUNT(*) AS n_invoices, CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS open_amount
    FROM aging GROUP BY aging_bucket
),
summary AS (
    SELECT b.aging_bucket, b.n_invoices, b.open_amount, {pct} AS pct_of_ar,
           CAST(m.ecl_rate AS DECIMAL(9,6)) AS ecl_rate,
           CAST(ROUND(b.open_amount * m.ecl_rate, 2) AS DECIMAL(18,2)) AS ecl_provision
    FROM bucketed b LEFT JOIN ecl_matrix m ON b.aging_bucket = m.aging_bucket
),
kpi AS (
    SELECT a.total_ar AS total_open_ar, a.total_ecl AS total_ecl_provision,
           {rate} AS weighted_ecl_rate_pct,
           s.sales AS credit_sales_365d,
           {dso} AS dso_days,
           w.written_off AS written_off_365d
    FROM (SELECT CAST(SUM(open_amount) AS DECIMAL(18,2)) AS total_ar,
                 CAST(SUM(ecl_provision) AS DECIMAL(18,2)) AS total_ecl FROM summary) a
    CROSS JOIN (
        SELECT CAST(SUM(i.invoice_amount) AS DECIMAL(18,2)) AS sales
        FROM {ledger} i CROSS JOIN snap p
        WHERE i.invoice_date > p.as_of_date - INTERVAL 365 DAY AND i.invoice_date <= p.as_of_date
    ) s
    CROSS JOIN (
        SELECT CAST(COALESCE(SUM(i.invoice_amount), 0) AS DECIMAL(18,2)) AS written_off
        FROM {ledger} i CROSS JOIN snap p
        WHERE i.writeoff_date > p.as_of_date - INTERVAL 365 DAY AND i.writeoff_date <= p.as_of_date
    ) w
)"""


BUCKET_ORDER_SQL = """CASE aging_bucket WHEN 'Current' THEN 0 WHEN '1-30' THEN 1 WHEN '31-60' THEN 2
    WHEN '61-90' THEN 3 WHEN '90+' THEN 4 ELSE 5 END"""

AR_SNAPSHOT_DATE = f"WITH {aging_ctes()} SELECT as_of_date FROM snap"

AR_AGING = f"WITH {aging_ctes()} SELECT * FROM aging"

AR_AGING_SUMMARY = f"WITH {aging_ctes()} SELECT * FROM summary ORDER BY {BUCKET_ORDER_SQL}"

AR_KPI = f"WITH {aging_ctes()} SELECT * FROM kpi"

BAD_DEBT_CANDIDATES = f"""WITH {aging_ctes()}
SELECT invoice_id, client_id, client_state, invoice_date, due_date, invoice_amount, days_past_due
FROM aging WHERE aging_bucket = '90+' ORDER BY invoice_amount DESC"""

AR_BY_CLIENT = f"""WITH {aging_ctes()}
SELECT client_id, client_state, open_ar, open_invoices, ar_90plus,
       {ratio_sql("ar_90plus", "open_ar", 1, "DECIMAL(5,1)")} AS pct_90plus
FROM (
    SELECT client_id, client_state, CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS open_ar,
           COUNT(*) AS open_invoices,
           CAST(SUM(CASE WHEN aging_bucket = '90+' THEN invoice_amount ELSE 0 END) AS DECIMAL(18,2)) AS ar_90plus
    FROM aging GROUP BY client_id, client_state
) g ORDER BY open_ar DESC"""

AGING_BY_STATE = f"""WITH {aging_ctes()}
SELECT g.client_state, g.aging_bucket, g.n_invoices, g.open_amount,
       CAST(ROUND(g.open_amount * m.ecl_rate, 2) AS DECIMAL(18,2)) AS ecl_provision
FROM (
    SELECT client_state, aging_bucket, COUNT(*) AS n_invoices,
           CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS open_amount
    FROM aging GROUP BY client_state, aging_bucket
) g LEFT JOIN ecl_matrix m ON g.aging_bucket = m.aging_bucket"""

CLIENT_DSO = f"""WITH {aging_ctes()},
parts AS (
    SELECT client_id, invoice_amount AS open_ar, CAST(0 AS DECIMAL(18,2)) AS sales FROM aging
    UNION ALL
    SELECT i.client_id, CAST(0 AS DECIMAL(18,2)), i.invoice_amount
    FROM ar_invoices i CROSS JOIN snap p
    WHERE i.invoice_date > p.as_of_date - INTERVAL 365 DAY AND i.invoice_date <= p.as_of_date
)
SELECT client_id, open_ar, credit_sales_365d,
       {ratio_sql("open_ar", "credit_sales_365d", 1, "DECIMAL(9,1)", scale=365)} AS dso_days
FROM (
    SELECT client_id, CAST(SUM(open_ar) AS DECIMAL(18,2)) AS open_ar,
           CAST(SUM(sales) AS DECIMAL(18,2)) AS credit_sales_365d
    FROM parts GROUP BY client_id
) g"""

COLLECTIONS_WORKLIST = f"""WITH {aging_ctes()}
SELECT client_id,
       CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS overdue_amount,
       COUNT(*) AS overdue_invoices,
       MIN(due_date) AS oldest_due_date,
       CAST(MAX(days_past_due) AS INTEGER) AS max_days_past_due,
       CASE MAX({BUCKET_ORDER_SQL}) WHEN 1 THEN '1-30' WHEN 2 THEN '31-60' WHEN 3 THEN '61-90' WHEN 4 THEN '90+' END
           AS worst_bucket,
       CAST(SUM(CASE WHEN aging_bucket = '90+' THEN invoice_amount ELSE 0 END) AS DECIMAL(18,2)) AS ar_90plus
FROM aging WHERE aging_bucket <> 'Current'
GROUP BY client_id
ORDER BY ar_90plus DESC, overdue_amount DESC"""


def _snapshot_dates() -> str:
    return """
dates AS (
    SELECT CAST(d AS DATE) AS as_of_date
    FROM (SELECT date_trunc('month', MIN(invoice_date)) AS lo, date_trunc('month', MAX(invoice_date)) AS hi
          FROM ar_invoices) b,
         generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS t(d)
    WHERE b.lo IS NOT NULL
)"""


def _bucket_at(due: str, at: str) -> str:
    return f"""CASE
        WHEN {due} > {at} THEN 'Current'
        WHEN date_diff('day', {due}, {at}) <= 30 THEN '1-30'
        WHEN date_diff('day', {due}, {at}) <= 60 THEN '31-60'
        WHEN date_diff('day', {due}, {at}) <= 90 THEN '61-90'
        ELSE '90+' END"""


MONTHLY_AR_KPI_SERIES = f"""WITH {_snapshot_dates()},
open_rows AS (
    SELECT d.as_of_date, i.invoice_amount, {_bucket_at("i.due_date", "d.as_of_date")} AS aging_bucket
    FROM dates d JOIN ar_invoices i
      ON i.invoice_date <= d.as_of_date
     AND (i.paid_date IS NULL OR i.paid_date > d.as_of_date)
     AND (i.writeoff_date IS NULL OR i.writeoff_date > d.as_of_date)
),
per_bucket AS (
    SELECT o.as_of_date, o.aging_bucket, CAST(SUM(o.invoice_amount) AS DECIMAL(18,2)) AS open_amount
    FROM open_rows o GROUP BY o.as_of_date, o.aging_bucket
),
per_date AS (
    SELECT p.as_of_date, CAST(SUM(p.open_amount) AS DECIMAL(18,2)) AS total_ar,
           CAST(SUM(ROUND(p.open_amount * m.ecl_rate, 2)) AS DECIMAL(18,2)) AS total_ecl
    FROM per_bucket p LEFT JOIN ecl_matrix m ON p.aging_bucket = m.aging_bucket
    GROUP BY p.as_of_date
),
sales AS (
    SELECT d.as_of_date, CAST(SUM(i.invoice_amount) AS DECIMAL(18,2)) AS sales
    FROM dates d JOIN ar_invoices i
      ON i.invoice_date > d.as_of_date - INTERVAL 365 DAY AND i.invoice_date <= d.as_of_date
    GROUP BY d.as_of_date
),
written AS (
    SELECT d.as_of_date, CAST(SUM(i.invoice_amount) AS DECIMAL(18,2)) AS written_off
    FROM dates d JOIN ar_invoices i
      ON i.writeoff_date > d.as_of_date - INTERVAL 365 DAY AND i.writeoff_date <= d.as_of_date
    GROUP BY d.as_of_date
),
joined AS (
    SELECT d.as_of_date,
           COALESCE(o.total_ar, 0) AS total_ar, COALESCE(o.total_ecl, 0) AS total_ecl,
           s.sales, COALESCE(w.written_off, 0) AS written_off
    FROM dates d
    LEFT JOIN per_date o ON d.as_of_date = o.as_of_date
    LEFT JOIN sales s ON d.as_of_date = s.as_of_date
    LEFT JOIN written w ON d.as_of_date = w.as_of_date
)
SELECT as_of_date,
       CAST(total_ar AS DECIMAL(18,2)) AS total_open_ar,
       CAST(total_ecl AS DECIMAL(18,2)) AS total_ecl_provision,
       {ratio_sql("total_ecl", "total_ar", 2, "DECIMAL(9,2)")} AS weighted_ecl_rate_pct,
       CAST(sales AS DECIMAL(18,2)) AS credit_sales_365d,
       {ratio_sql("total_ar", "sales", 1, "DECIMAL(9,1)", scale=365)} AS dso_days,
       CAST(written_off AS DECIMAL(18,2)) AS written_off_365d
FROM joined ORDER BY as_of_date"""

AGING_ROLL_RATES = f"""WITH {_snapshot_dates()},
pairs AS (
    SELECT as_of_date AS d, CAST(as_of_date + INTERVAL 1 MONTH AS DATE) AS e
    FROM dates WHERE as_of_date < (SELECT MAX(as_of_date) FROM dates)
),
moves AS (
    SELECT {_bucket_at("i.due_date", "p.d")} AS from_bucket,
           CASE WHEN i.writeoff_date <= p.e THEN 'Written off'
                WHEN i.paid_date <= p.e THEN 'Paid'
                ELSE {_bucket_at("i.due_date", "p.e")} END AS to_state,
           i.invoice_amount
    FROM pairs p JOIN ar_invoices i
      ON i.invoice_date <= p.d
     AND (i.paid_date IS NULL OR i.paid_date > p.d)
     AND (i.writeoff_date IS NULL OR i.writeoff_date > p.d)
),
grouped AS (
    SELECT from_bucket, to_state, COUNT(*) AS n_moves, CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS amount
    FROM moves GROUP BY from_bucket, to_state
)
SELECT from_bucket, to_state, n_moves, amount,
       CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY from_bucket) AS DOUBLE), 0) AS roll_rate
FROM grouped"""

DSO_BY_STATE_SERIES = f"""WITH {_snapshot_dates()},
parts AS (
    SELECT d.as_of_date, i.client_state, i.invoice_amount AS open_ar, CAST(0 AS DECIMAL(18,2)) AS sales
    FROM dates d JOIN ar_invoices i
      ON i.invoice_date <= d.as_of_date
     AND (i.paid_date IS NULL OR i.paid_date > d.as_of_date)
     AND (i.writeoff_date IS NULL OR i.writeoff_date > d.as_of_date)
    UNION ALL
    SELECT d.as_of_date, i.client_state, CAST(0 AS DECIMAL(18,2)), i.invoice_amount
    FROM dates d JOIN ar_invoices i
      ON i.invoice_date > d.as_of_date - INTERVAL 365 DAY AND i.invoice_date <= d.as_of_date
),
grouped AS (
    SELECT as_of_date, client_state, CAST(SUM(open_ar) AS DECIMAL(18,2)) AS open_ar,
           CAST(SUM(sales) AS DECIMAL(18,2)) AS credit_sales_365d
    FROM parts GROUP BY as_of_date, client_state
)
SELECT as_of_date, client_state, open_ar, credit_sales_365d,
       {ratio_sql("open_ar", "credit_sales_365d", 1, "DECIMAL(9,1)", scale=365)} AS dso_days
FROM grouped ORDER BY as_of_date, client_state NULLS LAST"""

SELLER_CREDIT_LIMIT_REVIEW = f"""WITH {aging_ctes()},
per_client AS (
    SELECT i.client_id,
           CAST(COALESCE(SUM(i.invoice_amount) FILTER (
               WHERE i.invoice_date > p.as_of_date - INTERVAL 365 DAY AND i.invoice_date <= p.as_of_date), 0)
               AS DECIMAL(18,2)) AS trailing_invoiced,
           COUNT(*) FILTER (
               WHERE i.invoice_date > p.as_of_date - INTERVAL 365 DAY AND i.invoice_date <= p.as_of_date) AS n_recent,
           CAST(COALESCE(SUM(i.invoice_amount) FILTER (
               WHERE i.writeoff_date > p.as_of_date - INTERVAL 365 DAY AND i.writeoff_date <= p.as_of_date), 0)
               AS DECIMAL(18,2)) AS written_off_365d,
           arg_max(i.credit_terms_days, (i.invoice_date, i.invoice_id)) AS current_terms
    FROM ar_invoices i CROSS JOIN snap p
    GROUP BY i.client_id
    HAVING COUNT(*) FILTER (
        WHERE i.invoice_date > p.as_of_date - INTERVAL 365 DAY AND i.invoice_date <= p.as_of_date) > 0
),
expanded AS (
    SELECT CAST(trailing_invoiced AS DOUBLE) AS v FROM per_client, generate_series(1, n_recent)
),
cuts AS (SELECT quantile_cont(v, 0.5) AS q0, quantile_cont(v, 0.9) AS q1 FROM expanded),
proposed AS (
    SELECT c.*, CAST(CASE
        WHEN c.written_off_365d > 0 THEN 20
        WHEN CAST(c.trailing_invoiced AS DOUBLE) >= q.q1 THEN 50
        WHEN CAST(c.trailing_invoiced AS DOUBLE) >= q.q0 THEN 35
        ELSE 20 END AS INTEGER) AS proposed_terms
    FROM per_client c CROSS JOIN cuts q
)
SELECT client_id, CAST(current_terms AS INTEGER) AS current_terms, trailing_invoiced, written_off_365d,
       proposed_terms,
       CASE WHEN current_terms IS NULL THEN 'SET'
            WHEN proposed_terms > current_terms THEN 'EXTEND'
            WHEN proposed_terms < current_terms THEN 'REDUCE'
            ELSE 'KEEP' END AS change
FROM proposed ORDER BY trailing_invoiced DESC, client_id"""


AR_ROLLFORWARD = f"""WITH {_snapshot_dates()},
periods AS (SELECT as_of_date AS e, LAG(as_of_date) OVER (ORDER BY as_of_date) AS p FROM dates),
closing AS (
    SELECT client_id, invoice_date, COALESCE(invoice_amount, 0) AS amount,
           CASE WHEN paid_date IS NULL AND writeoff_date IS NULL THEN NULL
                ELSE GREATEST(invoice_date, LEAST(COALESCE(paid_date, writeoff_date), COALESCE(writeoff_date, paid_date)))
           END AS closed,
           writeoff_date IS NOT NULL AND (paid_date IS NULL OR writeoff_date <= paid_date) AS lost
    FROM ar_invoices
),
parts AS (
    SELECT e AS period_end, client_id,
           CASE WHEN invoice_date <= p THEN amount ELSE 0 END AS opening,
           CASE WHEN p IS NULL OR invoice_date > p THEN amount ELSE 0 END AS issued,
           CASE WHEN closed <= e AND NOT lost THEN amount ELSE 0 END AS paid,
           CASE WHEN closed <= e AND lost THEN amount ELSE 0 END AS written
    FROM periods JOIN closing ON invoice_date <= e AND (p IS NULL OR closed IS NULL OR closed > p)
)
SELECT period_end, client_id,
       CAST(SUM(opening) AS DECIMAL(18,2)) AS opening_ar, CAST(SUM(issued) AS DECIMAL(18,2)) AS invoiced,
       CAST(SUM(paid) AS DECIMAL(18,2)) AS collected, CAST(SUM(written) AS DECIMAL(18,2)) AS written_off,
       CAST(SUM(opening + issued - paid - written) AS DECIMAL(18,2)) AS closing_ar
FROM parts GROUP BY period_end, client_id"""
