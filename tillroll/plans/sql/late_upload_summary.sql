-- Per upload day: uploads, unreadable, late (> 3 days), early and the longest delay in hours.
WITH parsed AS (SELECT CAST(receipt_scanned_at AS DATE) AS scan_day,
                       epoch_us(CAST(receipt_scanned_at AS TIMESTAMP)) - epoch_us(CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS d
                FROM receipts)
SELECT scan_day, count(*) AS uploads, count(*) FILTER (WHERE d IS NULL) AS unreadable,
       count(*) FILTER (WHERE d > 3 * 86400 * 1000000::BIGINT) AS late,
       count(*) FILTER (WHERE d < 0) AS early, max(d) / 3600000000.0 AS max_delay_hours
FROM parsed GROUP BY 1
