-- One row per receipt row and failed check.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts)
SELECT receipt_id, receipt_scanned_at, 'bad_purchase_time' AS reason, receipt_purchase_date AS raw_purchase_date
FROM parsed WHERE pt IS NULL
UNION ALL
SELECT receipt_id, receipt_scanned_at, 'no_store', receipt_purchase_date
FROM parsed WHERE store_address IS NULL AND store_number IS NULL AND store_phone IS NULL
UNION ALL
SELECT receipt_id, receipt_scanned_at, 'no_total', receipt_purchase_date
FROM parsed WHERE receipt_total IS NULL
