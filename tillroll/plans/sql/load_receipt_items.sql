-- Typed receipt lines with their leaf category.
SELECT *, CASE WHEN category IS NULL THEN NULL ELSE string_split(category, '|')[-1] END AS last_elm
FROM receipt_items
