-- One row per correction row and failed check.
WITH c AS (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY changed_at) AS copy FROM receipt_changes),
ties AS (SELECT receipt_id, changed_at FROM (SELECT DISTINCT change_id, receipt_id, changed_at FROM receipt_changes)
         GROUP BY 1, 2 HAVING count(*) > 1)
SELECT change_id, receipt_id, changed_at, 'redelivered' AS reason FROM c WHERE copy > 1
UNION ALL
SELECT change_id, receipt_id, changed_at, 'unknown_receipt' FROM c
WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.receipt_id = c.receipt_id)
UNION ALL
SELECT c.change_id, c.receipt_id, c.changed_at, 'tied' FROM c
JOIN ties t ON t.receipt_id = c.receipt_id AND t.changed_at = c.changed_at
UNION ALL
SELECT change_id, receipt_id, changed_at, 'bad_type' FROM c WHERE change_type NOT IN ('update', 'delete')
