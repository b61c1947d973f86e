-- Spend since 2026-01-01 by printed state and city, with state subtotals and a grand total.
WITH parsed AS (SELECT store_state, store_city, receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts)
SELECT CASE grouping(store_state, store_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       store_state, store_city, CAST(sum(receipt_total) AS DOUBLE) AS revenue, count(*) AS receipts
FROM parsed WHERE pt >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY ROLLUP (store_state, store_city)
