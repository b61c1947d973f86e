-- Rows of the three tables before a purge of consumers silent since 2025-01-01, removed by it and kept.
WITH users AS (SELECT user_id, max(receipt_scanned_at) < TIMESTAMP '2025-01-01' AS expired
               FROM receipts WHERE user_id IS NOT NULL GROUP BY user_id),
purged AS (SELECT receipt_id FROM receipts JOIN users USING (user_id) GROUP BY receipt_id HAVING bool_and(expired)),
flags AS (
  SELECT 'receipts' AS table_name, receipt_id IN (FROM purged)
      OR coalesce(user_id IN (SELECT user_id FROM users WHERE expired), false) AS gone FROM receipts
  UNION ALL SELECT 'receipt_items', coalesce(rewards_receipt_id IN (FROM purged), false) FROM receipt_items
  UNION ALL SELECT 'receipt_changes', receipt_id IN (FROM purged) FROM receipt_changes)
SELECT table_name, count(*), count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM flags GROUP BY table_name
