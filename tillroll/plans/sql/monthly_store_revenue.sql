-- Monthly spend per store with the previous calendar month and the change in percent.
WITH parsed AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id, receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
                FROM receipts),
m AS (SELECT store_id, CAST(date_trunc('month', pt) AS DATE) AS month,
             CAST(sum(receipt_total) AS DOUBLE) AS revenue, count(*) AS receipts
      FROM parsed WHERE store_id IS NOT NULL AND pt IS NOT NULL GROUP BY 1, 2)
SELECT m.store_id, m.month, m.revenue, m.receipts, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN 100.0 * (m.revenue - p.revenue) / p.revenue END AS change_pct
FROM m LEFT JOIN m p ON p.store_id = m.store_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
