-- Trailing seven calendar days of spend per store, for days with receipts since 2026-01-01.
WITH parsed AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id, receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
                FROM receipts),
d AS (SELECT store_id, CAST(pt AS DATE) AS purchase_date, sum(receipt_total) AS s, count(*) AS n
      FROM parsed WHERE store_id IS NOT NULL AND pt >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1, 2)
SELECT store_id, purchase_date, CAST(s AS DOUBLE) AS daily_total,
       CAST(sum(s) OVER w AS DOUBLE) AS rolling_7d, sum(n) OVER w AS receipts_7d
FROM d WINDOW w AS (PARTITION BY store_id ORDER BY purchase_date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
