-- The reorder rule for each request with the stored p98 of the latest run on or before its day.
WITH req AS (
  SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trim(date), '%Y-%m-%d')::DATE END AS day
  FROM (SELECT DISTINCT * FROM stock_requests)
), parsed AS (
  SELECT request_id, day AS date, store, item, coalesce(current_stock, 0) AS current_stock, received_at
  FROM req WHERE day IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
), f AS (
  SELECT store, item, date, arg_max({'v': CASE WHEN isnan(p98) THEN NULL ELSE p98 END}, run_date).v AS p98
  FROM (SELECT DISTINCT * FROM demand_forecasts) WHERE run_date <= date GROUP BY store, item, date
)
SELECT p.request_id, p.store, p.item, p.date, p.current_stock, f.p98,
  CASE WHEN p.current_stock < 3 * f.p98 THEN 'REPLENISHMENT REQUIRED' ELSE 'OK' END AS status,
  CAST(CASE WHEN p.current_stock < 3 * f.p98 THEN greatest(0, trunc(7 * f.p98 - p.current_stock)) ELSE 0 END AS BIGINT) AS suggested_order_quantity
FROM parsed p JOIN f USING (store, item, date)
WHERE f.p98 IS NOT NULL
