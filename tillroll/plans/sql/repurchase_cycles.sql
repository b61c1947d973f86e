-- Days between a consumer's purchases of one product.
WITH days AS (
  SELECT DISTINCT user_id, barcode,
    (CASE WHEN regexp_full_match(receipt_purchase_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_cast(receipt_purchase_date AS TIMESTAMP) END)::DATE AS day
  FROM receipts JOIN receipt_items ON rewards_receipt_id = receipt_id WHERE user_id IS NOT NULL AND barcode IS NOT NULL),
gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY user_id, barcode ORDER BY day) AS gap FROM days WHERE day < '2027-01-01')
SELECT user_id, barcode, count(*), max(day), median(gap), max(day) + ceil(median(gap))::INT
FROM gaps GROUP BY user_id, barcode HAVING count(*) >= 3
