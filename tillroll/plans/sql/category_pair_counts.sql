-- Receipts containing both leaves, for every pair of distinct leaves.
WITH leaves AS (SELECT DISTINCT rewards_receipt_id AS rid, string_split(category, '|')[-1] AS leaf
                FROM receipt_items WHERE rewards_receipt_id IS NOT NULL AND category IS NOT NULL)
SELECT a.leaf AS leaf_a, b.leaf AS leaf_b, count(*) AS receipts
FROM leaves a JOIN leaves b ON a.rid = b.rid AND a.leaf < b.leaf
GROUP BY 1, 2
