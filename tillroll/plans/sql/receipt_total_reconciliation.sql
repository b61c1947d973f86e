-- Printed total of each receipt's latest upload against the sum of its distinct lines.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
        user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
        store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
        store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
        consumer_user_agent DESC NULLS LAST) AS rn FROM receipts) WHERE rn = 1),
lines AS (SELECT rewards_receipt_id, count(*) AS line_count, sum(final_price) AS line_total
          FROM (SELECT DISTINCT * FROM receipt_items) WHERE rewards_receipt_id IS NOT NULL GROUP BY 1),
j AS (SELECT l0.receipt_id, l0.receipt_total AS header_total, coalesce(l.line_count, 0) AS line_count,
             l.line_total, l0.receipt_total - l.line_total AS diff
      FROM latest l0 LEFT JOIN lines l ON l.rewards_receipt_id = l0.receipt_id)
SELECT receipt_id, header_total, line_count, line_total, diff,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN header_total IS NULL THEN 'no_total'
            WHEN line_total IS NULL THEN 'no_prices'
            WHEN abs(diff) <= 0.15 * abs(line_total) + 0.01 THEN 'match'
            ELSE 'mismatch' END AS status
FROM j
