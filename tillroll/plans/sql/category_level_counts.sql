-- Line counts at every prefix level of the category path.
WITH parts AS (SELECT string_split(category, '|') AS p FROM receipt_items WHERE category IS NOT NULL),
levels AS (SELECT p, unnest(generate_series(1, len(p))) AS level FROM parts)
SELECT CAST(level AS INTEGER) AS level, array_to_string(p[1:level], '|') AS path, count(*) AS lines
FROM levels GROUP BY 1, 2
