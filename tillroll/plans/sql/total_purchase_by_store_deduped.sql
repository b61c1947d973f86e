-- Daily spend of the ten highest-grossing store keys (names ignored) since 2026-01-01.
WITH parsed AS (
  SELECT coalesce(store_address, store_number, store_phone) AS store_id, receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
  FROM receipts),
eligible AS (SELECT * FROM parsed WHERE store_id IS NOT NULL AND pt >= TIMESTAMP '2026-01-01 00:00:00'),
top_ten AS (SELECT store_id FROM eligible GROUP BY store_id
            ORDER BY sum(receipt_total) DESC NULLS LAST, store_id LIMIT 10)
SELECT store_id, CAST(pt AS DATE) AS receipt_purchase_date, CAST(sum(receipt_total) AS DOUBLE) AS daily_total
FROM eligible WHERE store_id IN (SELECT store_id FROM top_ten)
GROUP BY 1, 2
