-- Per consumer over the latest upload of each receipt id.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
        user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
        store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
        store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
        consumer_user_agent DESC NULLS LAST) AS rn FROM receipts) WHERE rn = 1)
SELECT user_id, count(*) AS receipts, CAST(sum(receipt_total) AS DOUBLE) AS spend,
       count(DISTINCT coalesce(store_address, store_number, store_phone)) AS stores,
       min(CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS first_purchase, max(CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS last_purchase
FROM latest WHERE user_id IS NOT NULL GROUP BY 1
