-- Requests that cannot be answered, with the first reason that applies.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), req AS (
  SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trim(date), '%Y-%m-%d')::DATE END AS day
  FROM (SELECT DISTINCT * FROM stock_requests)
), parsed AS (
  SELECT request_id, day AS date, store, item, coalesce(current_stock, 0) AS current_stock, received_at
  FROM req WHERE day IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
),
first_day AS (SELECT store, min(date) AS first_date FROM clean GROUP BY store)
SELECT request_id, date AS date_text, store, item,
  CASE WHEN day IS NULL THEN 'bad_date' WHEN store IS NULL OR item IS NULL THEN 'missing_key' ELSE 'no_history' END AS reason
FROM req LEFT JOIN first_day USING (store)
WHERE day IS NULL OR store IS NULL OR item IS NULL OR first_date IS NULL OR first_date >= day
