-- Recent store days scaled by the share of receipts uploaded within their age.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
      user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
      store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
      store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
      consumer_user_agent DESC NULLS LAST) AS n FROM receipts WHERE receipt_scanned_at < TIMESTAMPTZ '2027-01-01 00:00:00+00') WHERE n = 1),
first AS (
  SELECT receipt_id, min(receipt_scanned_at)::DATE AS uploaded FROM receipts
  WHERE receipt_scanned_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY receipt_id),
bought AS (
  SELECT coalesce(store_address, store_number, store_phone) AS store_id, receipt_total, uploaded,
    (CASE WHEN regexp_full_match(receipt_purchase_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_cast(receipt_purchase_date AS TIMESTAMP) END)::DATE AS day
  FROM latest JOIN first USING (receipt_id)),
delays AS (SELECT uploaded - day AS delay FROM bought WHERE day BETWEEN '2025-10-03' AND '2026-10-02'),
recent AS (
  SELECT store_id, day, count(*) AS receipts, sum(receipt_total)::DOUBLE AS spend,
    (SELECT avg((delay < DATE '2027-01-01' - day)::INT) FROM delays) AS completeness
  FROM bought WHERE store_id IS NOT NULL AND day BETWEEN '2026-10-03' AND '2026-12-31' GROUP BY store_id, day)
SELECT *, spend / nullif(completeness, 0) FROM recent
