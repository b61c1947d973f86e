-- Receipt ids with more than one row, their distinct versions and upload time span.
WITH versions AS (SELECT DISTINCT * FROM receipts)
SELECT r.receipt_id, count(*) AS rows,
       (SELECT count(*) FROM versions v WHERE v.receipt_id = r.receipt_id) AS versions,
       min(receipt_scanned_at) AS first_scanned_at, max(receipt_scanned_at) AS last_scanned_at
FROM receipts r GROUP BY r.receipt_id HAVING count(*) > 1
