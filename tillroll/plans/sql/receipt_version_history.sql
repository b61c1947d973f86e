-- The state of each receipt at each of its event times, equal neighbours merged.
WITH uploads AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, receipt_scanned_at ORDER BY
      user_id DESC NULLS LAST, store_name DESC NULLS LAST, store_address DESC NULLS LAST,
      store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_number DESC NULLS LAST,
      store_phone DESC NULLS LAST, receipt_total DESC NULLS LAST, receipt_purchase_date DESC NULLS LAST,
      consumer_user_agent DESC NULLS LAST) AS n FROM receipts) WHERE n = 1),
corrections AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, changed_at ORDER BY change_id DESC) AS n
    FROM receipt_changes WHERE change_type IN ('update', 'delete')) WHERE n = 1),
instants AS (SELECT receipt_id, receipt_scanned_at AS t FROM uploads UNION SELECT receipt_id, changed_at FROM corrections),
states AS (
  SELECT i.receipt_id, i.t, c.change_type IS DISTINCT FROM 'delete' AS present,
    CASE WHEN c.change_id IS NULL THEN
      {'a': u.store_name, 'b': u.store_address, 'c': u.store_number, 'd': u.store_phone, 'e': u.receipt_total,
       'f': u.receipt_purchase_date}
    ELSE {'a': c.store_name, 'b': c.store_address, 'c': c.store_number, 'd': c.store_phone, 'e': c.receipt_total,
       'f': c.receipt_purchase_date} END AS v
  FROM instants i
  ASOF JOIN uploads u ON i.receipt_id = u.receipt_id AND i.t >= u.receipt_scanned_at
  ASOF LEFT JOIN corrections c ON i.receipt_id = c.receipt_id AND i.t >= c.changed_at),
turns AS (
  SELECT *, lag(present) OVER w AS present_before, lag(v::VARCHAR) OVER w AS v_before FROM states
  WINDOW w AS (PARTITION BY receipt_id ORDER BY t)),
periods AS (
  SELECT *, lead(t) OVER (PARTITION BY receipt_id ORDER BY t) AS until FROM turns
  WHERE present_before IS NULL OR present <> present_before OR (present AND v::VARCHAR IS DISTINCT FROM v_before))
SELECT receipt_id, t AS valid_from, until AS valid_to, v.a, v.b, v.c, v.d, v.e, v.f FROM periods WHERE present
