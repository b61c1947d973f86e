-- Typed receipts with strictly parsed purchase time and derived store key.
SELECT receipt_id, user_id, store_name, store_address, store_number, store_phone, receipt_total,
       CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS purchase_time, receipt_scanned_at, consumer_user_agent,
       coalesce(store_address, store_number, store_phone) AS store_id
FROM receipts
