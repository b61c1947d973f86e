-- Lines without a receipt id or whose id no receipt has.
SELECT rewards_receipt_id, item_index, barcode, category, final_price,
       CASE WHEN rewards_receipt_id IS NULL THEN 'no_receipt_id' ELSE 'unknown_receipt' END AS reason
FROM receipt_items i
WHERE rewards_receipt_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM receipts r WHERE r.receipt_id = i.rewards_receipt_id)
