-- Each chain's part of a month's spend and active consumers.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
      user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
      store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
      store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
      consumer_user_agent DESC NULLS LAST) AS n FROM receipts) WHERE n = 1),
bought AS (
  SELECT nullif(lower(trim(split_part(store_name, '#', 1))), '') AS chain, user_id, receipt_total, date_trunc('month',
    CASE WHEN regexp_full_match(receipt_purchase_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_cast(receipt_purchase_date AS TIMESTAMP) END)::DATE AS month
  FROM latest),
months AS (
  SELECT month, sum(receipt_total) AS spend, count(DISTINCT user_id) AS buyers
  FROM bought WHERE chain IS NOT NULL AND month IS NOT NULL GROUP BY month)
SELECT b.month, chain, count(*), sum(receipt_total)::DOUBLE, sum(receipt_total)::DOUBLE / nullif(any_value(m.spend), 0)::DOUBLE,
  count(DISTINCT user_id), count(DISTINCT user_id) / nullif(any_value(m.buyers), 0)
FROM bought b JOIN months m ON b.month = m.month WHERE chain IS NOT NULL GROUP BY b.month, chain
