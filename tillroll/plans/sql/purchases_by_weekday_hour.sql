-- Receipts and spend by ISO weekday and hour since 2026-01-01.
WITH parsed AS (SELECT receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt FROM receipts)
SELECT CAST(isodow(pt) AS INTEGER) AS weekday, CAST(hour(pt) AS INTEGER) AS hour, count(*) AS receipts,
       CAST(sum(receipt_total) AS DOUBLE) AS total, avg(CAST(receipt_total AS DOUBLE)) AS avg_total
FROM parsed WHERE pt >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1, 2
