-- Every (cleaned receipt since 2026-01-01, line) pair on the exact receipt id.
WITH h AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id, receipt_id, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
           FROM receipts WHERE store_address IS NOT NULL OR store_phone IS NOT NULL)
SELECT h.store_id, h.receipt_id, CAST(h.pt AS DATE) AS purchase_date, i.item_index, i.category,
       CASE WHEN i.category IS NULL THEN NULL ELSE string_split(i.category, '|')[-1] END AS last_elm
FROM h JOIN receipt_items i ON i.rewards_receipt_id = h.receipt_id
WHERE h.pt >= TIMESTAMP '2026-01-01 00:00:00'
