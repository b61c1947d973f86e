-- First and last purchase, active days and receipts per store, all time.
WITH parsed AS (SELECT receipt_id, coalesce(store_address, store_number, store_phone) AS store_id, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
                FROM receipts)
SELECT store_id, min(pt) AS first_purchase, max(pt) AS last_purchase,
       count(DISTINCT CAST(pt AS DATE)) AS active_days, count(*) AS receipts,
       count(DISTINCT receipt_id) AS distinct_receipts
FROM parsed WHERE store_id IS NOT NULL AND pt IS NOT NULL GROUP BY 1
