-- Eligible receipts joined on the store key to the ten highest-grossing (key, name) pairs.
WITH e AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id, receipt_id, store_name,
                  receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts),
el AS (SELECT * FROM e WHERE store_id IS NOT NULL AND pt >= TIMESTAMP '2026-01-01 00:00:00'),
t AS (SELECT store_id FROM (SELECT store_id, store_name, sum(receipt_total) AS total FROM el GROUP BY 1, 2)
      ORDER BY total DESC NULLS LAST, store_id, store_name NULLS FIRST LIMIT 10)
SELECT el.store_id, el.receipt_id, el.store_name, el.receipt_total, el.pt AS purchase_time
FROM el JOIN t ON el.store_id = t.store_id
