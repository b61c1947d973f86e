-- The ten barcodes on most lines per purchase month, ties by barcode.
WITH rm AS (SELECT DISTINCT receipt_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS month
            FROM receipts WHERE CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END IS NOT NULL),
c AS (SELECT rm.month, i.barcode, count(*) AS lines
      FROM receipt_items i JOIN rm ON rm.receipt_id = i.rewards_receipt_id
      WHERE i.barcode IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY lines DESC, barcode) AS INTEGER) AS rank FROM c)
SELECT month, barcode, lines, rank FROM r WHERE rank <= 10
