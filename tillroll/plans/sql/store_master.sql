-- One record per store: keys connected through receipts, with the usual value of each printed field.
WITH RECURSIVE rows AS (
  SELECT *, 'address:' || nullif(lower(trim(store_address)), '') AS a,
    'phone:' || nullif(regexp_replace(store_phone, '[^0-9]', '', 'g'), '') AS p FROM receipts),
edges AS (SELECT DISTINCT a AS x, p AS y FROM rows WHERE a IS NOT NULL AND p IS NOT NULL
          UNION SELECT DISTINCT p, a FROM rows WHERE a IS NOT NULL AND p IS NOT NULL),
nodes AS (SELECT a AS x FROM rows WHERE a IS NOT NULL UNION SELECT p FROM rows WHERE p IS NOT NULL),
reach AS (SELECT x, x AS y FROM nodes UNION SELECT reach.x, edges.y FROM reach JOIN edges ON reach.y = edges.x),
labels AS (SELECT x, min(y) AS store FROM reach GROUP BY x),
owned AS (SELECT store, rows.* FROM rows JOIN labels ON x = coalesce(a, p)),
fields AS (
  UNPIVOT (SELECT store, store_name, store_address, store_number, store_phone, store_city, store_state FROM owned)
  ON store_name, store_address, store_number, store_phone, store_city, store_state INTO NAME field VALUE v),
usual AS (SELECT store, field, arg_min(v, (-n, v)) AS v FROM (
  SELECT store, field, v, count(*) AS n FROM fields GROUP BY ALL) GROUP BY store, field)
SELECT store, max(v) FILTER (field = 'store_name'), max(v) FILTER (field = 'store_address'),
  max(v) FILTER (field = 'store_number'), max(v) FILTER (field = 'store_phone'), max(v) FILTER (field = 'store_city'),
  max(v) FILTER (field = 'store_state'), (SELECT count(*) FROM owned o WHERE o.store = s.store),
  (SELECT count(*) FROM labels l WHERE l.store = s.store)
FROM (SELECT DISTINCT store FROM labels) s LEFT JOIN usual USING (store) GROUP BY store
