-- Pairs of receipt ids from one consumer, store and total bought at most ten minutes apart.
WITH c AS (SELECT DISTINCT receipt_id, user_id, coalesce(store_address, store_number, store_phone) AS store_id,
                  receipt_total, epoch_us(CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS t
           FROM receipts),
v AS (SELECT * FROM c WHERE user_id IS NOT NULL AND store_id IS NOT NULL AND receipt_total IS NOT NULL
                            AND t IS NOT NULL),
p AS (SELECT a.receipt_id AS receipt_id_a, b.receipt_id AS receipt_id_b, a.user_id, a.store_id,
             abs(a.t - b.t) / 1e6 AS seconds_apart
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.store_id = b.store_id
                       AND a.receipt_total = b.receipt_total AND a.receipt_id < b.receipt_id
                       AND abs(a.t - b.t) <= 600000000)
SELECT receipt_id_a, receipt_id_b, arg_min(user_id, seconds_apart) AS user_id,
       arg_min(store_id, seconds_apart) AS store_id, min(seconds_apart) AS seconds_apart
FROM p GROUP BY 1, 2
