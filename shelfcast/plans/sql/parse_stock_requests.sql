-- Deduplicated requests with a valid yyyy-MM-dd day and both keys; missing stock is 0.
WITH req AS (
  SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trim(date), '%Y-%m-%d')::DATE END AS day
  FROM (SELECT DISTINCT * FROM stock_requests)
), parsed AS (
  SELECT request_id, day AS date, store, item, coalesce(current_stock, 0) AS current_stock, received_at
  FROM req WHERE day IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
)
SELECT * FROM parsed
