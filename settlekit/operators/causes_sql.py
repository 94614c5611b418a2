"""Reference SQL (DuckDB) for the patterns in which exceptions pile up."""

from __future__ import annotations

from settlekit.operators.recon_sql import match_ctes

EXCEPTION_ROOT_CAUSES = f"""WITH {match_ctes()},
input AS (
    SELECT r.recon_status, r.carrier_id, s.seller_state,
           CAST(date_trunc('month', h.order_purchase_timestamp) AS DATE) AS purchase_month
    FROM recon r LEFT JOIN sellers s ON r.seller_id = s.seller_id LEFT JOIN order_headers h ON r.order_id = h.order_id
    WHERE r.recon_status <> 'NO_ACTIVITY'
),
chosen AS (
    SELECT c, s, m FROM (VALUES (TRUE), (FALSE)) a(c), (VALUES (TRUE), (FALSE)) b(s), (VALUES (TRUE), (FALSE)) d(m)
    WHERE c OR s OR m
),
fitting AS (
    SELECT CASE WHEN c THEN carrier_id END AS carrier_id, CASE WHEN s THEN seller_state END AS seller_state,
           CASE WHEN m THEN purchase_month END AS purchase_month, recon_status
    FROM input, chosen
    WHERE (NOT c OR carrier_id IS NOT NULL) AND (NOT s OR seller_state IS NOT NULL) AND (NOT m OR purchase_month IS NOT NULL)
),
per_status AS (SELECT carrier_id, seller_state, purchase_month, recon_status, COUNT(*) AS n FROM fitting GROUP BY ALL),
patterns AS (
    SELECT *, CAST(SUM(n) OVER (PARTITION BY carrier_id, seller_state, purchase_month) AS BIGINT) AS n_keys FROM per_status
),
overall AS (
    SELECT recon_status, COUNT(*) AS n_status, (SELECT COUNT(*) FROM input) AS n_all FROM input GROUP BY recon_status
)
SELECT carrier_id, seller_state, purchase_month, recon_status, n_keys, n AS n_exceptions,
       n / n_keys AS exception_rate, n / n_keys / (n_status / n_all) AS lift
FROM patterns JOIN overall USING (recon_status)
WHERE recon_status <> 'MATCH' AND n >= 10 AND n * 1000 >= n_all"""
