-- Identifier combinations on receipts and which reports can see them.
SELECT store_address IS NOT NULL AS has_address, store_number IS NOT NULL AS has_number,
       store_phone IS NOT NULL AS has_phone, count(*) AS receipts,
       (store_address IS NOT NULL OR store_number IS NOT NULL OR store_phone IS NOT NULL) AS in_total_report,
       (store_address IS NOT NULL OR store_phone IS NOT NULL) AS in_category_report
FROM receipts GROUP BY 1, 2, 3
