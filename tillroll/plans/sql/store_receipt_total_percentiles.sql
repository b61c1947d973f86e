-- Exact median and 90th percentile (linear interpolation) of totals per store since 2026-01-01.
WITH parsed AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id,
                       CAST(receipt_total AS DOUBLE) AS t, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts)
SELECT store_id, count(*) AS n, quantile_cont(t, 0.5) AS median_total, quantile_cont(t, 0.9) AS p90_total
FROM parsed WHERE store_id IS NOT NULL AND t IS NOT NULL AND pt >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1
