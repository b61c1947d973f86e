-- Negative-total receipts per store and month with their amount and share.
WITH parsed AS (SELECT coalesce(store_address, store_number, store_phone) AS store_id, receipt_total, CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
                FROM receipts),
m AS (SELECT store_id, CAST(date_trunc('month', pt) AS DATE) AS month,
             count(*) FILTER (WHERE receipt_total < 0) AS refunds,
             CAST(sum(receipt_total) FILTER (WHERE receipt_total < 0) AS DOUBLE) AS refund_amount,
             count(*) AS receipts
      FROM parsed WHERE store_id IS NOT NULL AND pt IS NOT NULL GROUP BY 1, 2)
SELECT store_id, month, refunds, refund_amount, receipts, refunds / receipts AS refund_share
FROM m WHERE refunds > 0
