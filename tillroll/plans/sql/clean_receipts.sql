-- Receipts carrying an address or a phone, with store key and purchase time.
SELECT receipt_id, coalesce(store_address, store_number, store_phone) AS store_id, store_name,
       receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS purchase_time, consumer_user_agent
FROM receipts WHERE store_address IS NOT NULL OR store_phone IS NOT NULL
