-- Store keys printed under at least two distinct names, with the commonest name.
WITH k AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id, store_name FROM receipts),
n AS (SELECT store_id, store_name, count(*) AS c FROM k WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, count(store_name) AS names, coalesce(sum(c) FILTER (WHERE store_name IS NULL), 0) AS null_names,
       sum(c) AS receipts,
       (SELECT n2.store_name FROM n n2 WHERE n2.store_id = n.store_id AND n2.store_name IS NOT NULL
        ORDER BY n2.c DESC, n2.store_name LIMIT 1) AS top_name
FROM n GROUP BY store_id HAVING count(store_name) >= 2
