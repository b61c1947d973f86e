-- Chained monthly price index per department over barcodes sold in two neighbouring months.
WITH months AS (
  SELECT DISTINCT receipt_id, date_trunc('month', try_cast(receipt_purchase_date AS TIMESTAMP))::DATE AS month FROM receipts
  WHERE regexp_full_match(receipt_purchase_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')),
prices AS (
  SELECT lower(trim(split_part(category, '|', 1))) AS department, barcode, month,
    sum(final_price)::DOUBLE / sum(quantity) AS price
  FROM receipt_items JOIN months ON receipt_id = rewards_receipt_id
  WHERE barcode IS NOT NULL AND final_price > 0 AND quantity > 0 AND isfinite(quantity)
    AND month BETWEEN DATE '2024-01-01' AND DATE '2026-12-01' AND trim(split_part(category, '|', 1)) <> ''
  GROUP BY 1, 2, 3),
ratios AS (
  SELECT a.department, a.month, count(*) AS matched, avg(ln(a.price / b.price)) AS change
  FROM prices a JOIN prices b ON a.department = b.department AND a.barcode = b.barcode
    AND a.month = b.month + INTERVAL 1 MONTH GROUP BY ALL),
calendar AS (
  SELECT department, unnest(generate_series(min(month), DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month
  FROM prices GROUP BY department)
SELECT department, month, coalesce(matched, 0),
  100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY department ORDER BY month))
FROM calendar LEFT JOIN ratios USING (department, month)
