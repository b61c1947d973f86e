-- Monthly consumer cohorts by first purchase month over the latest upload of each receipt.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
        user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
        store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
        store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
        consumer_user_agent DESC NULLS LAST) AS rn FROM receipts) WHERE rn = 1),
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END) AS DATE) AS month FROM latest
      WHERE user_id IS NOT NULL AND CASE WHEN regexp_full_match(receipt_purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(receipt_purchase_date, '%Y-%m-%d %H:%M:%S.%g') END IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
             count(*) AS active_users
      FROM m JOIN f USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_users, a.active_users / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
