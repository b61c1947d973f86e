-- Distinct (purchase time, agent) pairs after 2026-01-01 counted per purchase year and device.
WITH parsed AS (
  SELECT consumer_user_agent,
         CASE WHEN regexp_full_match(receipt_purchase_date,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END AS pt
  FROM receipts),
pairs AS (SELECT DISTINCT pt, consumer_user_agent FROM parsed
          WHERE pt > TIMESTAMP '2026-01-01 00:00:00')
SELECT CAST(year(pt) AS INTEGER) AS year,
       regexp_replace(regexp_replace(consumer_user_agent, 'Fetch.*\(', '', 's'), ';.*', '', 's') AS device,
       count(*) AS count
FROM pairs GROUP BY 1, 2 ORDER BY count DESC
