-- Moves from each purchase of a consumer to the next one, by retail chain.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
      user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
      store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
      store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
      consumer_user_agent DESC NULLS LAST) AS n FROM receipts) WHERE n = 1),
purchases AS (
  SELECT user_id, receipt_id, nullif(lower(trim(split_part(store_name, '#', 1))), '') AS chain,
    CASE WHEN regexp_full_match(receipt_purchase_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_cast(receipt_purchase_date AS TIMESTAMP) END AS t
  FROM latest WHERE user_id IS NOT NULL),
moves AS (
  SELECT chain, lead(chain) OVER w AS next, epoch_us(lead(t) OVER w) - epoch_us(t) AS waited
  FROM purchases WHERE chain IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t, receipt_id))
SELECT chain, next, count(*), count(*) / sum(count(*)) OVER (PARTITION BY chain), avg(waited) / 86400e6
FROM moves WHERE next IS NOT NULL GROUP BY chain, next
