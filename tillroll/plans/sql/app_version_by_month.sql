-- Receipts and distinct consumers per app version and purchase month.
WITH parsed AS (SELECT user_id, consumer_user_agent AS a, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts)
SELECT CAST(date_trunc('month', pt) AS DATE) AS month,
       CASE WHEN a IS NULL THEN 'unknown'
            WHEN starts_with(a, 'Fetch/') THEN regexp_extract(a, '^Fetch/([^ ]*)', 1)
            ELSE 'other' END AS app_version,
       count(*) AS receipts, count(DISTINCT user_id) AS users
FROM parsed WHERE pt IS NOT NULL GROUP BY 1, 2
