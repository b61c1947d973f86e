-- Average and largest number of distinct lines per receipt, per store and month.
WITH heads AS (SELECT DISTINCT receipt_id, coalesce(store_address, store_number, store_phone) AS store_id,
                      CAST(date_trunc('month', CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS month
               FROM receipts
               WHERE coalesce(store_address, store_number, store_phone) IS NOT NULL AND CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END IS NOT NULL),
lines AS (SELECT rewards_receipt_id, count(*) AS n FROM (SELECT DISTINCT * FROM receipt_items)
          WHERE rewards_receipt_id IS NOT NULL GROUP BY 1)
SELECT h.store_id, h.month, count(*) AS receipts, avg(coalesce(l.n, 0)) AS avg_lines,
       max(coalesce(l.n, 0)) AS max_lines
FROM heads h LEFT JOIN lines l ON l.rewards_receipt_id = h.receipt_id GROUP BY 1, 2
