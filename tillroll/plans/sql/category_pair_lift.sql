-- Support, confidence and lift of leaf pairs on at least five receipts.
WITH leaves AS (SELECT DISTINCT rewards_receipt_id AS rid, string_split(category, '|')[-1] AS leaf
                FROM receipt_items WHERE rewards_receipt_id IS NOT NULL AND category IS NOT NULL),
n AS (SELECT leaf, count(*) AS n FROM leaves GROUP BY 1),
total AS (SELECT count(DISTINCT rid) AS t FROM leaves),
pairs AS (SELECT a.leaf AS leaf_a, b.leaf AS leaf_b, count(*) AS receipts
          FROM leaves a JOIN leaves b ON a.rid = b.rid AND a.leaf < b.leaf GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.leaf_a, p.leaf_b, p.receipts, p.receipts / total.t AS support,
       p.receipts / na.n AS confidence_a_b, p.receipts / nb.n AS confidence_b_a,
       p.receipts * total.t / (na.n * nb.n) AS lift
FROM pairs p JOIN n na ON na.leaf = p.leaf_a JOIN n nb ON nb.leaf = p.leaf_b, total
