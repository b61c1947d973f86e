-- Distinct receipts, consumers and returning consumers per store since 2026-01-01.
WITH e AS (SELECT receipt_id, user_id, coalesce(store_address, store_number, store_phone) AS store_id
           FROM receipts
           WHERE coalesce(store_address, store_number, store_phone) IS NOT NULL
             AND CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END >= TIMESTAMP '2026-01-01 00:00:00'),
u AS (SELECT store_id, user_id, count(DISTINCT receipt_id) AS v FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2),
us AS (SELECT store_id, count(*) AS users, count(*) FILTER (WHERE v >= 2) AS repeat_users FROM u GROUP BY 1)
SELECT r.store_id, r.receipts, coalesce(us.users, 0) AS users, coalesce(us.repeat_users, 0) AS repeat_users,
       CASE WHEN coalesce(us.users, 0) > 0 THEN us.repeat_users / us.users END AS repeat_share
FROM (SELECT store_id, count(DISTINCT receipt_id) AS receipts FROM e GROUP BY 1) r
LEFT JOIN us USING (store_id)
