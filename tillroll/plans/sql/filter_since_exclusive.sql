-- Receipts bought strictly after 2026-01-01, with parsed purchase time and store key.
SELECT *, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS purchase_time, coalesce(store_address, store_number, store_phone) AS store_id
FROM receipts WHERE CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END > TIMESTAMP '2026-01-01 00:00:00'
