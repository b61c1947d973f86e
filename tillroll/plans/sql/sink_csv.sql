-- The daily spend report written as CSV and read back.
-- a key holding several of the ten slots is joined, and so counted, once per slot.
WITH parsed AS (
  SELECT coalesce(store_address, store_number, store_phone) AS store_id, store_name, receipt_total,
         CASE WHEN regexp_full_match(receipt_purchase_date,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
  FROM receipts),
eligible AS (SELECT * FROM parsed WHERE store_id IS NOT NULL AND pt >= TIMESTAMP '2026-01-01 00:00:00'),
sums AS (SELECT store_id, store_name, sum(receipt_total) AS total FROM eligible GROUP BY store_id, store_name),
top_ten AS (SELECT store_id FROM sums
            ORDER BY total DESC NULLS LAST, store_id ASC NULLS FIRST, store_name ASC NULLS FIRST LIMIT 10)
SELECT e.store_id, CAST(e.pt AS DATE) AS receipt_purchase_date,
       CAST(sum(e.receipt_total) AS DOUBLE) AS daily_total
FROM eligible e JOIN top_ten t ON e.store_id = t.store_id
GROUP BY 1, 2
