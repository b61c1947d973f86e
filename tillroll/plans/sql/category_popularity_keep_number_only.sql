-- Leaf categories ranked per store and day since 2026-01-01, any store identifier accepted.
WITH heads AS (
  SELECT receipt_id, coalesce(store_address, store_number, store_phone) AS store_id, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
  FROM receipts),
lines AS (SELECT rewards_receipt_id, string_split(category, '|')[-1] AS last_elm
          FROM receipt_items WHERE category IS NOT NULL),
counts AS (SELECT h.store_id, l.last_elm, CAST(h.pt AS DATE) AS purchase_date, count(*) AS count
           FROM heads h JOIN lines l ON h.receipt_id = l.rewards_receipt_id
           WHERE h.store_id IS NOT NULL AND h.pt >= TIMESTAMP '2026-01-01 00:00:00'
           GROUP BY 1, 2, 3)
SELECT store_id, last_elm, purchase_date, count,
       CAST(rank() OVER (PARTITION BY store_id, purchase_date ORDER BY count DESC) AS INTEGER) AS rank
FROM counts ORDER BY store_id, purchase_date, rank
