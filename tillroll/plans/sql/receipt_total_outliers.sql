-- Receipts more than four population standard deviations above their store's mean total.
WITH parsed AS (SELECT receipt_id, coalesce(store_address, store_number, store_phone) AS store_id,
                       CAST(receipt_total AS DOUBLE) AS t, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts),
e AS (SELECT * FROM parsed WHERE store_id IS NOT NULL AND t IS NOT NULL AND pt >= TIMESTAMP '2026-01-01 00:00:00'),
s AS (SELECT store_id, avg(t) AS m, stddev_pop(t) AS sd FROM e GROUP BY 1 HAVING count(*) >= 30)
SELECT e.receipt_id, e.store_id, e.t AS receipt_total, s.m AS store_mean, s.sd AS store_std,
       (e.t - s.m) / s.sd AS z
FROM e JOIN s USING (store_id) WHERE s.sd > 0 AND e.t > s.m + 4 * s.sd
