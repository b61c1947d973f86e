-- Distinct lines of current receipts, corrections applied.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY receipt_scanned_at DESC,
      user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
      store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
      store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
      consumer_user_agent DESC NULLS LAST) AS n FROM receipts) WHERE n = 1),
last_change AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY changed_at DESC, change_id DESC) AS n
    FROM receipt_changes WHERE change_type IN ('update', 'delete')) WHERE n = 1),
current AS (
  SELECT b.receipt_id, b.user_id, if(c.change_type = 'update', c.store_name, b.store_name) AS store_name,
    if(c.change_type = 'update', c.store_address, b.store_address) AS store_address,
    if(c.change_type = 'update', c.store_number, b.store_number) AS store_number,
    if(c.change_type = 'update', c.store_phone, b.store_phone) AS store_phone,
    if(c.change_type = 'update', c.receipt_total, b.receipt_total) AS receipt_total,
    if(c.change_type = 'update', c.receipt_purchase_date, b.receipt_purchase_date) AS receipt_purchase_date
  FROM latest b LEFT JOIN last_change c USING (receipt_id) WHERE c.change_type IS DISTINCT FROM 'delete')
SELECT receipt_id, item_index, user_id, coalesce(store_address, store_number, store_phone), store_name,
    CASE WHEN regexp_full_match(receipt_purchase_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_cast(receipt_purchase_date AS TIMESTAMP) END,
  barcode, description, category, split_part(category, '|', -1), quantity, final_price
FROM current JOIN (SELECT DISTINCT * FROM receipt_items) ON rewards_receipt_id = receipt_id
