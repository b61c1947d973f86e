-- Unit price statistics per barcode and purchase month.
WITH rm AS (SELECT DISTINCT receipt_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS month
            FROM receipts WHERE CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END IS NOT NULL),
l AS (SELECT rewards_receipt_id, barcode, CAST(final_price AS DOUBLE) / quantity AS u
      FROM receipt_items WHERE barcode IS NOT NULL AND final_price > 0 AND quantity > 0)
SELECT l.barcode, rm.month, count(*) AS lines, avg(u) AS avg_unit_price, min(u) AS min_unit_price,
       max(u) AS max_unit_price
FROM l JOIN rm ON rm.receipt_id = l.rewards_receipt_id GROUP BY 1, 2
