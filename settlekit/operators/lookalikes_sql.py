"""Reference SQL for look-alike bill lines: every line against every other."""

NEAR_DUPLICATE_BILL_LINES = """WITH lines AS (
    SELECT DISTINCT b.bill_line_id, b.order_id, b.seller_id, b.billed_freight, b.bill_date, b.received_at,
           lower(trim(b.order_id)) AS order_text, lower(trim(b.service_desc)) AS description,
           EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = b.order_id AND i.seller_id = b.seller_id) AS in_items
    FROM carrier_bill b WHERE b.order_id IS NOT NULL AND b.billed_freight IS NOT NULL
),
pairs AS (
    SELECT x.*, y.bill_line_id AS original_line_id, y.billed_freight AS original_freight,
           x.description = y.description AS same_description,
           row_number() OVER (PARTITION BY x.bill_line_id ORDER BY y.received_at, y.bill_line_id) AS place
    FROM lines x JOIN lines y
      ON x.bill_date BETWEEN y.bill_date - 31 AND y.bill_date + 31
     AND (y.received_at < x.received_at OR (y.received_at = x.received_at AND y.bill_line_id < x.bill_line_id))
    WHERE abs(x.billed_freight - y.billed_freight) <= greatest(abs(x.billed_freight), abs(y.billed_freight))
              * (SELECT MAX(value) FROM rate_card WHERE rule = 'freight_tolerance_pct')
      AND (x.order_id <> y.order_id OR x.seller_id IS DISTINCT FROM y.seller_id)
      AND NOT (x.in_items AND y.in_items)
      AND (x.order_text = y.order_text
           OR (length(x.order_text) >= 8 AND length(y.order_text) >= 8 AND levenshtein(x.order_text, y.order_text) = 1))
)
SELECT bill_line_id, order_id, seller_id, billed_freight, original_line_id, original_freight, same_description
FROM pairs WHERE place = 1"""
