-- Gaps, repeated values and text layouts of every column of three tables.
WITH cells AS (
  SELECT 'receipts' AS t, unnest(['receipt_id', 'user_id', 'store_name', 'store_address', 'store_city', 'store_state', 'store_number', 'store_phone', 'receipt_purchase_date', 'consumer_user_agent', 'receipt_total', 'receipt_scanned_at']) AS c,
    unnest([receipt_id, user_id, store_name, store_address, store_city, store_state, store_number, store_phone, receipt_purchase_date, consumer_user_agent, receipt_total::VARCHAR, receipt_scanned_at::VARCHAR]) AS v,
    unnest([true, true, true, true, true, true, true, true, true, true, false, false]) AS is_text FROM receipts
  UNION ALL
  SELECT 'receipt_items' AS t, unnest(['rewards_receipt_id', 'barcode', 'description', 'category', 'item_index', 'quantity', 'final_price']) AS c,
    unnest([rewards_receipt_id, barcode, description, category, item_index::VARCHAR, quantity::VARCHAR, final_price::VARCHAR]) AS v,
    unnest([true, true, true, true, false, false, false]) AS is_text FROM receipt_items
  UNION ALL
  SELECT 'receipt_changes' AS t, unnest(['receipt_id', 'change_type', 'store_name', 'store_address', 'store_number', 'store_phone', 'receipt_purchase_date', 'change_id', 'changed_at', 'receipt_total']) AS c,
    unnest([receipt_id, change_type, store_name, store_address, store_number, store_phone, receipt_purchase_date, change_id::VARCHAR, changed_at::VARCHAR, receipt_total::VARCHAR]) AS v,
    unnest([true, true, true, true, true, true, true, false, false, false]) AS is_text FROM receipt_changes),
counted AS (
  SELECT t, c, is_text, v, count(*) AS n,
    CASE WHEN is_text THEN regexp_replace(regexp_replace(v, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') END AS layout
  FROM cells GROUP BY ALL),
layouts AS (SELECT t, c, layout, sum(n) AS n FROM counted WHERE layout IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY t, c ORDER BY n DESC, layout) AS place FROM layouts) WHERE place = 1)
SELECT t, c, sum(counted.n), coalesce(sum(counted.n) FILTER (v IS NULL), 0), count(v), coalesce(max(counted.n) FILTER (v IS NOT NULL), 0),
  CASE WHEN is_text THEN coalesce(sum(counted.n) FILTER (trim(v, ' ') = ''), 0) END,
  CASE WHEN is_text THEN count(DISTINCT counted.layout) END, any_value(top.layout),
  CASE WHEN is_text THEN coalesce(any_value(top.n), 0) END
FROM counted LEFT JOIN (SELECT t, c, layout, n FROM top) AS top USING (t, c) GROUP BY t, c, is_text
