-- Usual description, path and exact median unit price per barcode.
WITH rows AS (
  SELECT barcode, description,
    nullif(array_to_string(list_filter(list_transform(string_split(category, '|'), lambda p: lower(trim(p))),
                                       lambda p: p <> ''), '|'), '') AS path,
    CASE WHEN final_price > 0 AND quantity > 0 AND isfinite(quantity) THEN final_price::DOUBLE / quantity END AS unit
  FROM receipt_items WHERE barcode IS NOT NULL),
descriptions AS (
  SELECT barcode, arg_min(description, (-n, description)) AS description FROM (
    SELECT barcode, description, count(*) AS n FROM rows WHERE description IS NOT NULL GROUP BY ALL) GROUP BY barcode),
paths AS (
  SELECT barcode, arg_min(path, (-n, path)) AS path, max(n) / sum(n) AS share FROM (
    SELECT barcode, path, count(*) AS n FROM rows WHERE path IS NOT NULL GROUP BY ALL) GROUP BY barcode),
prices AS (SELECT barcode, count(*) AS lines, quantile_cont(unit, 0.5) AS median FROM rows GROUP BY barcode)
SELECT barcode, lines, description, path, share, median
FROM prices LEFT JOIN descriptions USING (barcode) LEFT JOIN paths USING (barcode)
