-- Leaves whose trimmed lower-case form is shared with another leaf.
WITH leaves AS (SELECT string_split(category, '|')[-1] AS leaf, count(*) AS lines
                FROM receipt_items WHERE category IS NOT NULL GROUP BY 1),
normed AS (SELECT lower(regexp_replace(leaf, '^\s+|\s+$', '', 'g')) AS norm, leaf, lines FROM leaves)
SELECT norm, leaf, lines, count(*) OVER (PARTITION BY norm) AS variants
FROM normed QUALIFY count(*) OVER (PARTITION BY norm) >= 2
