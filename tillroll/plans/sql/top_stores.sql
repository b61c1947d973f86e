-- The ten highest-grossing (store key, name) pairs since 2026-01-01 with their rank.
WITH parsed AS (
  SELECT coalesce(store_address, store_number, store_phone) AS store_id, store_name, receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
  FROM receipts),
sums AS (SELECT store_id, store_name, sum(receipt_total) AS total FROM parsed
         WHERE store_id IS NOT NULL AND pt >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, store_id, store_name NULLS FIRST) AS INTEGER) AS rank,
       store_id, store_name, CAST(total AS DOUBLE) AS total
FROM sums ORDER BY total DESC NULLS LAST, store_id, store_name NULLS FIRST LIMIT 10
