-- Spend per month, department and chain that rests on ten consumers or more.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
      user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
      store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
      store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
      consumer_user_agent DESC NULLS LAST) AS n FROM receipts) WHERE n = 1),
bought AS (
  SELECT receipt_id, user_id, nullif(lower(trim(split_part(store_name, '#', 1))), '') AS chain, date_trunc('month',
    CASE WHEN regexp_full_match(receipt_purchase_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_cast(receipt_purchase_date AS TIMESTAMP) END)::DATE AS month
  FROM latest WHERE user_id IS NOT NULL),
spent AS (
  SELECT month, lower(trim(split_part(category, '|', 1))) AS department, chain, user_id, final_price
  FROM bought JOIN (SELECT DISTINCT * FROM receipt_items WHERE final_price IS NOT NULL) ON rewards_receipt_id = receipt_id
  WHERE month IS NOT NULL AND lower(trim(split_part(category, '|', 1))) <> ''),
large AS (
  SELECT month, department, chain AS large FROM spent WHERE chain IS NOT NULL GROUP BY ALL HAVING count(DISTINCT user_id) >= 10)
SELECT s.month, s.department, large, count(DISTINCT user_id), sum(final_price)
FROM spent s LEFT JOIN large l ON s.month = l.month AND s.department = l.department AND s.chain = l.large
GROUP BY ALL HAVING count(DISTINCT user_id) >= 10
