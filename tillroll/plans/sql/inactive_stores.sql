-- Stores with purchases before 2026-10-03 but none from then until 2027-01-01.
WITH parsed AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts)
SELECT store_id, max(pt) AS last_purchase, count(*) AS receipts
FROM parsed WHERE store_id IS NOT NULL AND pt < TIMESTAMP '2027-01-01 00:00:00'
GROUP BY 1 HAVING max(pt) < TIMESTAMP '2026-10-03 00:00:00'
