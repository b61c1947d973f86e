-- Total variation distance between each store's leaf mix and its mix in the previous month.
WITH heads AS (SELECT receipt_id, coalesce(store_address, store_number, store_phone) AS store_id,
                      CAST(date_trunc('month', CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS month
               FROM receipts WHERE (store_address IS NOT NULL OR store_phone IS NOT NULL) AND CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END IS NOT NULL),
lines AS (SELECT rewards_receipt_id, string_split(category, '|')[-1] AS last_elm FROM receipt_items
          WHERE category IS NOT NULL),
c AS (SELECT h.store_id, h.month, l.last_elm, count(*) AS n
      FROM heads h JOIN lines l ON l.rewards_receipt_id = h.receipt_id GROUP BY 1, 2, 3),
t AS (SELECT store_id, month, sum(n) AS lines FROM c GROUP BY 1, 2),
s AS (SELECT c.store_id, c.month, c.last_elm, c.n / t.lines AS share FROM c JOIN t USING (store_id, month)),
p AS (SELECT store_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, last_elm, share AS prev FROM s),
j AS (SELECT coalesce(s.store_id, p.store_id) AS store_id, coalesce(s.month, p.month) AS month,
             abs(coalesce(s.share, 0) - coalesce(p.prev, 0)) AS d
      FROM s FULL OUTER JOIN p ON s.store_id = p.store_id AND s.month = p.month AND s.last_elm = p.last_elm),
dr AS (SELECT store_id, month, sum(d) / 2 AS drift FROM j GROUP BY 1, 2)
SELECT dr.store_id, dr.month, t.lines, tp.lines AS prev_lines, dr.drift
FROM dr JOIN t ON t.store_id = dr.store_id AND t.month = dr.month
JOIN t tp ON tp.store_id = dr.store_id AND tp.month = CAST(dr.month - INTERVAL 1 MONTH AS DATE)
